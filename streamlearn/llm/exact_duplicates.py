"""Exact duplicates by sorting documents on their content.

The texts are range-partitioned at sampled splitters and sorted, which puts
equal texts next to each other; neighbours are compared in full. One text may
make up much of the corpus, so a text that occurs very often is cut into slices
of bounded size. The splitters are samples of the texts' first characters and a
hash, not of whole texts, which would fill the driver. Slices are sorted like texts of their own, and only their
results, one row each, are merged afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlearn.session import materialize, new_work_path

SLICE_ROWS = 1_000
SPLITTER_CHARS = 32
MOST_FREQUENT_TEXTS = 100_000
"""At most so many texts can be frequent, which bounds the broadcast list of them."""


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row, the row with the same text that stays.

    A null text counts as empty. Of equal texts the row with the largest id
    stays; a null id counts as smaller than any other, and of rows that repeat
    the id that stays, one stays. Returns one row per input row: the id,
    ``keep_id``, ``group_size`` (rows with this text), ``kept`` and
    ``text_sha256`` (lowercase hex of the UTF-8 text). Other columns of ``docs``
    are not read.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    runs = materialize(_sorted_runs(_sliced(docs)), new_work_path(docs.sparkSession, "exact-duplicates"))
    heads = runs.where("slices > 1 and place = 1")
    same_text = Window.partitionBy("head_text")
    # One row per slice: the slice with the largest id decides for all slices of its text.
    merged = heads.select(
        "text_sha256",
        "slice",
        F.max("keep_id").over(same_text).alias("all_keep_id"),
        F.sum("group_size").over(same_text).alias("all_size"),
        F.row_number().over(same_text.orderBy(F.desc_nulls_last("keep_id"), "slice")).alias("slice_place"),
    )
    found = runs.join(merged, ["text_sha256", "slice"], "left")
    return found.select(
        F.col("id").alias(id_col),
        F.when(F.col("slices") > 1, F.col("all_keep_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("all_size", "group_size").alias("group_size"),
        ((F.col("place") == 1) & (F.coalesce("slice_place", F.lit(1)) == 1)).alias("kept"),
        "text_sha256",
    )


def _sliced(docs: DataFrame) -> DataFrame:
    """Add ``slices`` and ``slice``: 1 and 0 except for texts that occur very often."""
    frequent = max(SLICE_ROWS, docs.count() // MOST_FREQUENT_TEXTS)
    text_hash = F.xxhash64("text")
    often = (
        docs.groupBy(text_hash.alias("text_hash"))
        .agg(F.count("*").alias("rows"))
        .where(F.col("rows") > frequent)
        .select("text_hash", F.ceil(F.col("rows") / frequent).alias("slices"))
    )
    slices = F.coalesce("slices", F.lit(1))
    return (
        docs.withColumn("text_hash", text_hash)
        .join(F.broadcast(often), "text_hash", "left")
        .select("id", "text", "text_hash", slices.alias("slices"), F.pmod(F.xxhash64("id"), slices).alias("slice"))
    )


def _sorted_runs(docs: DataFrame) -> DataFrame:
    """Sort by text and slice and number each run of equal neighbours from its largest id.

    The hash after the first characters only spreads different texts that start alike.
    """
    splitter = ["start", "text_hash", "slice"]
    run = Window.partitionBy(*splitter, "text")
    place = F.row_number().over(run.orderBy(F.desc_nulls_last("id")))
    return (
        docs.withColumn("start", F.substring("text", 1, SPLITTER_CHARS))
        .repartitionByRange(*splitter)
        .select(
            "*",
            place.alias("place"),
            F.max("id").over(run).alias("keep_id"),
            F.count("*").over(run).alias("group_size"),
        )
        .select(
            "id", "slices", "slice", "place", "keep_id", "group_size",
            F.sha2("text", 256).alias("text_sha256"),
            F.when((F.col("slices") > 1) & (F.col("place") == 1), F.col("text")).alias("head_text"),
        )
    )
