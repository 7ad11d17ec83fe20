"""Running totals inside groups without a one-task window.

As in ``ordinal``, rows are range-partitioned on (group, order), so that a group with
most of the rows spreads over many tasks. Each slice adds up its own rows, and a small
table says how much all slices before it hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlearn.operators.ordinal import MAX_BROADCAST_SLICES
from streamlearn.session import bounded_broadcast, materialize, new_work_path


def running_totals(df: DataFrame, keys: Sequence[str], order: str, totals: dict[str, str]) -> DataFrame:
    """Add the sum of all rows of the group up to and including each row.

    ``totals`` maps new columns to the ones they add up. ``keys`` are never null, and
    ``order`` is unique within a group.
    """
    keys = list(keys)
    path = new_work_path(df.sparkSession, "running-totals")
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = materialize(
        df.repartitionByRange(tasks, *keys, order).withColumn("_slice", F.spark_partition_id()), f"{path}/sliced"
    )
    slices = sliced.groupBy("_slice", *keys).agg(*(F.sum(column).alias(f"_{name}") for name, column in totals.items()))
    # One row per slice and group.
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("_slice", *keys, *(F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}") for name in totals))
    offsets = materialize(offsets, f"{path}/offsets")
    within = Window.partitionBy("_slice", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    added = sliced.select("*", *(F.sum(column).over(within).alias(name) for name, column in totals.items()))
    added = added.join(bounded_broadcast(offsets, MAX_BROADCAST_SLICES), ["_slice", *keys])
    return added.withColumns({name: F.col(name) + F.col(f"_{name}") for name in totals}).drop("_slice", *(f"_{name}" for name in totals))
