"""Removing stop words from token arrays, for stop lists of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlearn.functions.text import drop_words
from streamlearn.sources.stop_words import StopList


def remove_words(
    df: DataFrame, id_col: str, columns: Mapping[str, Column], stop: StopList | Sequence[str]
) -> DataFrame:
    """Add each token column of ``columns`` with stop words removed (case-insensitive).

    A small stop list is applied in place, inside the row. A large one is a
    table: tokens are exploded with their positions, anti-joined against it
    (a shuffle on the token; adaptive execution splits very frequent tokens)
    and collected back in order per document, a group bounded by the
    document's length. Order and repeats of kept tokens are preserved.
    """
    if not isinstance(stop, StopList):
        stop = StopList(words=tuple(stop))
    if stop.words is not None:
        for name, tokens in columns.items():
            df = df.withColumn(name, drop_words(tokens, stop.words))
        return df
    words = stop.table.select(F.col("word").alias("_w"))
    for name, tokens in columns.items():
        df = df.withColumn(name, tokens)
        exploded = df.select(id_col, F.posexplode(name).alias("_pos", "_tok"))
        kept = exploded.join(words, F.lower(F.col("_tok")) == F.col("_w"), "left_anti")
        regrouped = kept.groupBy(id_col).agg(
            F.sort_array(F.collect_list(F.struct("_pos", "_tok"))).alias("_kept")
        )
        df = df.drop(name).join(regrouped, id_col, "left").withColumn(
            name, F.coalesce(F.transform("_kept", lambda x: x["_tok"]), F.array().cast("array<string>"))
        ).drop("_kept")
    return df
