"""Jobs that turn messages into hashed and TF-IDF feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlearn.functions.hashing import bucket_of, md5_signed_hash
from streamlearn.operators.features import document_frequency, smoothed_idf, tfidf
from streamlearn.operators.ordinal import ordinal_within
from streamlearn.plans.inputs import (
    clean_token_columns,
    english_stop_words,
    labelled_messages,
    message_features,
    message_term_counts,
)


def hash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length signed MD5-hashed clean tokens of subject and body."""
    _, feats = message_features(spark, data_dir, carry=(), reuse=False)
    return feats


def murmur_hash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``hash_features`` with signed 32-bit MurmurHash3 buckets."""
    _, feats = message_features(spark, data_dir, hash_name="murmur3", carry=(), reuse=False)
    return feats


def hash_bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buckets that two or more distinct clean tokens share."""
    stop = english_stop_words(spark, data_dir)
    tokens = clean_token_columns(labelled_messages(spark, data_dir), stop)
    distinct = tokens.select(
        F.explode(F.concat("subject_tokens", "body_tokens")).alias("token")
    ).distinct()
    buckets = distinct.select("token", bucket_of(md5_signed_hash(F.col("token"))).alias("feature"))
    return (
        buckets.groupBy("feature")
        .agg(F.count(F.lit(1)).alias("n_tokens"), F.array_sort(F.collect_list("token")).alias("tokens"))
        .where(F.col("n_tokens") >= 2)
    )


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each TF-IDF term in each labelled message's body."""
    _, counts = message_term_counts(spark, data_dir, carry=(), reuse=False)
    return counts


def _training_idf(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(term counts of all messages with split, idf over the training rows)."""
    messages, counts = message_term_counts(spark, data_dir, carry=("split",))
    n_train = messages.where(F.col("split") == "train").count()
    train_counts = counts.where(F.col("split") == "train")
    idf = smoothed_idf(document_frequency(train_counts, "msg_id"), n_train)
    return counts, idf


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct training terms indexed 0..n-1 in code-point order."""
    _, counts = message_term_counts(spark, data_dir, carry=("split",))
    terms = counts.where(F.col("split") == "train").select("term").distinct()
    indexed = ordinal_within(terms, [], ["term"], name="_ord")
    return indexed.select("term", (F.col("_ord") - 1).alias("term_index"))


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """df and smoothed idf of every training vocabulary term."""
    _, idf = _training_idf(spark, data_dir)
    return idf.select("term", "df", "idf")


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length TF-IDF vectors of all labelled messages over the training vocabulary."""
    counts, idf = _training_idf(spark, data_dir)
    return tfidf(counts, idf, "msg_id").select("msg_id", "term", "weight")
