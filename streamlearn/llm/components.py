"""Connected components of a graph of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlearn.session import materialize, new_work_path


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id.

    ``links`` has the columns ``a`` and ``b``. The result has one row per id
    that occurs in a link to another id: ``id`` and ``component``. Each step
    links every neighbour of a node to the smallest node next to it, first the
    larger neighbours and then the smaller ones, until each component is a star
    around its smallest id. Steps are written tables, so a lost executor repeats
    one step only, and their number grows with the logarithm of a path's length.
    """
    spark = links.sparkSession
    path = new_work_path(spark, "components")
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(edges, f"{path}/0")
    state, step = None, 0
    while True:
        step += 1
        edges = materialize(_small_star(_large_star(edges)), f"{path}/{step}")
        new_state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new_state == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        state = new_state


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node at or next to it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
