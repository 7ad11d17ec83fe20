"""Jobs that clean, code and tokenize message text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlearn.functions.labels import encode_label
from streamlearn.functions.text import (
    strip_punctuation as strip_punctuation_expr,
    whitespace_tokens as whitespace_tokens_expr,
    word_tokens as word_tokens_expr,
)
from streamlearn.operators.stop_words import remove_words
from streamlearn.plans.inputs import (
    clean_token_columns,
    english_stop_words,
    labelled_messages,
)
from streamlearn.sources.tables import read_table


def clean_labelled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spam-dataset messages with normalised labels and missing text as ''."""
    return labelled_messages(spark, data_dir)


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message's label coded 0 (exactly 'spam' or '0') or 1."""
    messages = read_table(spark, data_dir, "messages")
    return messages.select("msg_id", encode_label("label").alias("label_code"))


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each body with ASCII punctuation replaced by spaces."""
    return labelled_messages(spark, data_dir).select(
        "msg_id", strip_punctuation_expr("body").alias("text")
    )


def whitespace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body split at Unicode white space, case and punctuation kept."""
    return labelled_messages(spark, data_dir).select(
        "msg_id", whitespace_tokens_expr("body").alias("tokens")
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """White-space tokens of the body without English stop words."""
    stop = english_stop_words(spark, data_dir)
    messages = labelled_messages(spark, data_dir)
    return remove_words(messages, "msg_id", {"tokens": whitespace_tokens_expr("body")}, stop).select(
        "msg_id", "tokens"
    )


def clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean-analyzer tokens of subject and body."""
    stop = english_stop_words(spark, data_dir)
    return clean_token_columns(labelled_messages(spark, data_dir), stop).select(
        "msg_id", "subject_tokens", "body_tokens"
    )


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word tokens of the body (the TF-IDF tokenizer)."""
    return labelled_messages(spark, data_dir).select(
        "msg_id", word_tokens_expr("body").alias("tokens")
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct body word tokens per dataset, one pass."""
    messages = read_table(spark, data_dir, "messages")
    # explode_outer keeps datasets whose bodies hold no token (estimate 0).
    tokens = messages.select("dataset", F.explode_outer(word_tokens_expr("body")).alias("token"))
    return tokens.groupBy("dataset").agg(
        F.approx_count_distinct("token", rsd).cast("double").alias("approx_terms")
    )
