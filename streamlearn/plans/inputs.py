"""Shared inputs of the jobs: cleaned messages, stop list, tokens, features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlearn.functions.text import analyze_text, unpunctuated_tokens, word_tokens
from streamlearn.operators.features import by_document, hash_features, term_counts
from streamlearn.sources.messages import clean_labelled_messages
from streamlearn.operators.stop_words import remove_words
from streamlearn.sources.stop_words import StopList, load_stop_list
from streamlearn.session import materialize, new_work_path
from streamlearn.sources.tables import read_table


def labelled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, labelled messages of the spam dataset."""
    return clean_labelled_messages(read_table(spark, data_dir, "messages"))


def english_stop_words(spark: SparkSession, data_dir: str) -> StopList:
    """The English stop list: inlined when small, joined when large."""
    return load_stop_list(read_table(spark, data_dir, "stop_words"), "en")


def clean_token_columns(
    messages: DataFrame, stop_words: StopList | list[str], analyzer="clean", id_col: str = "msg_id"
) -> DataFrame:
    """Messages with ``subject_tokens`` and ``body_tokens``.

    ``analyzer`` is ``clean`` (punctuation to spaces, white-space split, stop
    words removed), ``literal`` (white-space split only) or a callable from a
    text column to a token-array column.
    """
    if analyzer == "clean":
        return remove_words(
            messages,
            id_col,
            {f"{f}_tokens": unpunctuated_tokens(f) for f in ("subject", "body")},
            stop_words,
        )
    return messages.withColumn("subject_tokens", analyze_text("subject", analyzer)).withColumn(
        "body_tokens", analyze_text("body", analyzer)
    )


def message_features(
    spark: SparkSession,
    data_dir: str,
    fields: tuple[str, ...] = ("subject", "body"),
    hash_name: str = "md5",
    carry: tuple[str, ...] = ("split", "label"),
    analyzer="clean",
    reuse: bool = True,
    messages: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(messages, hashed features) for the chosen fields of every message.

    ``messages`` are those of the spam dataset unless given.

    With ``reuse`` the feature table is written once to the work folder and
    read back: model fitting, the variance floor, the broadcast size check
    and scoring all reuse it, and tokenizing the corpus once is the expensive
    part. A caller that reads the features once passes ``reuse=False``.
    """
    stop = english_stop_words(spark, data_dir)
    messages = labelled_messages(spark, data_dir) if messages is None else messages
    tokens = clean_token_columns(by_document(messages, "msg_id"), stop, analyzer)
    feats = hash_features(
        tokens,
        "msg_id",
        {f: F.col(f"{f}_tokens") for f in fields},
        hash_name=hash_name,
        carry=carry,
        partitioned=True,
    )
    return messages, (materialize(feats, new_work_path(spark, "features")) if reuse else feats)


def with_terms(docs: DataFrame, stop_words: StopList | list[str], id_col: str = "msg_id") -> DataFrame:
    """Add ``terms``: the body's word tokens without stop words."""
    return remove_words(docs, id_col, {"terms": word_tokens("body")}, stop_words)


def message_term_counts(
    spark: SparkSession, data_dir: str, carry: tuple[str, ...] = ("split",), reuse: bool = True
) -> tuple[DataFrame, DataFrame]:
    """(messages, term counts) for every labelled message.

    With ``reuse`` the counts are written once and read back: document
    frequencies, the vocabulary size check and the TF-IDF join all reuse them.
    """
    stop = english_stop_words(spark, data_dir)
    messages = labelled_messages(spark, data_dir)
    part = with_terms(by_document(messages, "msg_id"), stop)
    counts = term_counts(part, "msg_id", F.col("terms"), carry=carry, partitioned=True)
    return messages, (materialize(counts, new_work_path(spark, "term-counts")) if reuse else counts)
