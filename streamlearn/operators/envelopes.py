"""Packing rows into envelopes: columnar, keyed and line envelopes.

Where a whole batch already sits in one row (a file's lines or records, a
shard's images) batches are cut in place with array slicing, so no shuffle
happens. Rows spread over the table (messages) are grouped by their batch
key; a batch holds at most ``size`` rows, so every group stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_KEEP_NULLS = {"ignoreNullFields": "false"}


def in_row_batches(arr: Column, size: int) -> Column:
    """Array of (batch_no, items): ``arr`` cut into slices of ``size``."""
    n = F.coalesce(F.size(arr), F.lit(0))
    count = F.floor((n + size - 1) / size).cast("int")
    ids = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(
        ids,
        lambda b: F.struct(
            b.cast("bigint").alias("batch_no"), F.slice(arr, b * size + 1, size).alias("items")
        ),
    )


def columnar_envelope(items: Column, fields: dict[str, str]) -> Column:
    """JSON object of parallel arrays: ``{out_name: [item.field, ...]}``."""

    def field_of(name: str):
        return lambda x: x[name]

    return F.to_json(
        F.struct(*[F.transform(items, field_of(f)).alias(name) for name, f in fields.items()]),
        JSON_KEEP_NULLS,
    )


def keyed_envelope(items: Column, value: "callable") -> Column:
    """JSON object mapping position-in-batch ('0', '1', ...) to ``value(item)``."""
    keys = F.transform(items, lambda x, i: i.cast("string"))
    return F.to_json(F.map_from_arrays(keys, F.transform(items, value)), JSON_KEEP_NULLS)


def grouped_columnar(
    rows: DataFrame,
    key: Sequence[str],
    order: str,
    fields: dict[str, str],
) -> DataFrame:
    """One columnar envelope per ``key`` group, items in ``order`` order.

    Collects one struct per row so NULL cells stay aligned with their row.
    """
    cols = sorted(set([order, *fields.values()]), key=lambda c: c != order)
    grouped = rows.groupBy(*key).agg(
        F.sort_array(F.collect_list(F.struct(*cols))).alias("_items")
    )
    return grouped.select(
        *key,
        F.size("_items").cast("int").alias("n_records"),
        F.col("_items")[0][order].alias(f"first_{order}"),
        columnar_envelope(F.col("_items"), fields).alias("envelope"),
    )


def write_envelopes(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """One JSON line per envelope, text files below ``path``."""
    writer = df.select(F.col("envelope").alias("value"), *partition_by).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
