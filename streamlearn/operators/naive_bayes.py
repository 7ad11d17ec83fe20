"""Gaussian naive Bayes over sparse feature tables.

State is mergeable: per class the number of documents, and per (class,
feature) the sums of x and x^2. Fitting is one grouped aggregate with map-side
partial sums; merging batches is a union and a re-sum, so any batch split or
order gives the same state. Scoring works on the sparse rows only: the terms
of features a document lacks are folded into a per-class constant.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


VAR_SMOOTHING = 1e-9
# Model rows are bounded by classes x hash width; above this, join by shuffle.
MAX_BROADCAST_MODEL_ROWS = 1 << 22


def class_counts(docs: DataFrame, label_col: str = "label") -> DataFrame:
    """(label, n_docs): documents per class, featureless ones included."""
    return docs.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n_docs"))


def feature_sums(features: DataFrame, label_col: str = "label") -> DataFrame:
    """(label, feature, sum_x, sum_x2) over the non-zero feature rows."""
    return features.groupBy(F.col(label_col).alias("label"), "feature").agg(
        F.sum("value").alias("sum_x"), F.sum(F.col("value") * F.col("value")).alias("sum_x2")
    )


def with_moments(state: DataFrame) -> DataFrame:
    """Add mean and (unsmoothed) variance to a (label, feature, n_docs, sums) table."""
    mean = F.col("sum_x") / F.col("n_docs")
    var = F.greatest(F.col("sum_x2") / F.col("n_docs") - mean * mean, F.lit(0.0))
    return state.withColumn("mean", mean).withColumn("var", var)


def fit(features: DataFrame, docs: DataFrame, label_col: str = "label") -> DataFrame:
    """Moments per class and feature.

    ``features``: (id, label, feature, value) of non-zero values; ``docs``: one
    row per training document with its label. Columns: label, feature, n_docs,
    sum_x, sum_x2, mean, var.
    """
    classes = class_counts(docs, label_col)
    sums = feature_sums(features, label_col)
    # One row per class: a proven-tiny side.
    state = sums.join(F.broadcast(classes), "label")
    return with_moments(
        state.select("label", "feature", "n_docs", "sum_x", "sum_x2")
    )


def partial_fit(state: DataFrame | None, features: DataFrame, docs: DataFrame, label_col: str = "label") -> DataFrame:
    """Merge one batch into a stored state and return the new state.

    State rows: (label, feature, n_docs, sum_x, sum_x2) plus one row per class
    with feature NULL and zero sums, so classes without features keep counts.
    """
    batch_counts = class_counts(docs, label_col).select(
        "label", F.lit(None).cast("bigint").alias("feature"), "n_docs",
        F.lit(0.0).alias("sum_x"), F.lit(0.0).alias("sum_x2"),
    )
    batch_sums = feature_sums(features, label_col).select(
        "label", "feature", F.lit(0).cast("bigint").alias("n_docs"), "sum_x", "sum_x2"
    )
    parts = batch_counts.unionByName(batch_sums)
    if state is not None:
        parts = parts.unionByName(state.select("label", "feature", "n_docs", "sum_x", "sum_x2"))
    merged = parts.groupBy("label", "feature").agg(
        F.sum("n_docs").alias("n_docs"), F.sum("sum_x").alias("sum_x"), F.sum("sum_x2").alias("sum_x2")
    )
    return merged


def state_moments(state: DataFrame) -> DataFrame:
    """Moments (as ``fit`` returns them) from a merged state."""
    counts = state.where(F.col("feature").isNull()).groupBy("label").agg(
        F.sum("n_docs").alias("n_docs")
    )
    sums = state.where(F.col("feature").isNotNull()).groupBy("label", "feature").agg(
        F.sum("sum_x").alias("sum_x"), F.sum("sum_x2").alias("sum_x2")
    )
    return with_moments(
        sums.join(F.broadcast(counts), "label").select("label", "feature", "n_docs", "sum_x", "sum_x2")
    )


def class_totals(model: DataFrame) -> dict[str, int]:
    """Documents per class, from a fitted model (one small row per class)."""
    return {r["label"]: r["n_docs"] for r in model.select("label", "n_docs").distinct().collect()}


def class_sizes(docs: DataFrame, label_col: str = "label") -> dict[str, int]:
    """Training documents per class, those without features included (a few rows)."""
    return {r["label"]: r["n_docs"] for r in class_counts(docs, label_col).collect()}


def epsilon(model: DataFrame, n: int | None = None) -> float:
    """1e-9 x the largest variance of one feature with all classes pooled."""
    if n is None:
        n = sum(class_totals(model).values())
    if not n:
        return VAR_SMOOTHING
    pooled = model.groupBy("feature").agg(
        F.sum("sum_x").alias("sx"), F.sum("sum_x2").alias("sx2")
    )
    mean = F.col("sx") / F.lit(float(n))
    var = F.greatest(F.col("sx2") / F.lit(float(n)) - mean * mean, F.lit(0.0))
    largest = pooled.agg(F.max(var)).first()[0] or 0.0
    return VAR_SMOOTHING * largest if largest > 0 else VAR_SMOOTHING


def predict(
    model: DataFrame,
    features: DataFrame,
    ids: DataFrame,
    id_col: str,
    classes: list[str],
    eps: float | None = None,
    sizes: dict[str, int] | None = None,
) -> DataFrame:
    """Class with the highest joint log-likelihood for every row of ``ids``.

    ``model``: output of ``fit``; ``features``: (id, feature, value); ``ids``:
    the documents to score (featureless ones get the class constant alone).
    ``sizes`` is the result of ``class_sizes``; without it, classes of which no
    training document has a feature are unknown.
    ``classes`` is the sorted class list (bounded, a parameter); ties go to
    the first. Returns ``ids`` with ``prediction``.
    """
    # One row per class: the class totals are a handful of values.
    totals = class_totals(model) if sizes is None else sizes
    n_total = sum(totals.values())
    if eps is None:
        eps = epsilon(model, n_total)
    spark = model.sparkSession
    priors = spark.createDataFrame(
        [(c, math.log(totals[c] / n_total) if totals.get(c) else -math.inf) for c in classes], "label string, log_prior double"
    )
    seen = model.select("feature").distinct()
    grid = (
        seen.select("feature", F.explode(F.array(*[F.lit(c) for c in classes])).alias("label"))
        .join(model.select("label", "feature", "mean", "var"), ["label", "feature"], "left")
        .select(
            "label",
            "feature",
            F.coalesce("mean", F.lit(0.0)).alias("m"),
            (F.coalesce("var", F.lit(0.0)) + F.lit(eps)).alias("v"),
        )
    )
    const = grid.groupBy("label").agg(
        (-0.5 * F.sum(F.log(F.lit(2 * math.pi) * F.col("v")) + F.col("m") * F.col("m") / F.col("v"))).alias("k")
    )
    const = priors.join(const, "label", "left").select("label", (F.col("log_prior") + F.coalesce("k", F.lit(0.0))).alias("k"))
    x = F.col("value")
    # The grid has at most classes x (model rows) rows; a stored model counts
    # from file metadata, so the bound costs no pass over the data.
    small = len(classes) * model.count() <= MAX_BROADCAST_MODEL_ROWS
    partial = (
        features.select(id_col, "feature", "value")
        .join(F.broadcast(grid) if small else grid, "feature")
        .groupBy(id_col, "label")
        .agg(F.sum((x * x - 2 * x * F.col("m")) / (2 * F.col("v"))).alias("_q"))
    )
    index = {c: i for i, c in enumerate(classes)}
    class_rows = F.explode(
        F.array(*[F.struct(F.lit(c).alias("label"), F.lit(-i).alias("_rank")) for c, i in index.items()])
    )
    scored = (
        ids.select(id_col)
        .select(id_col, class_rows.alias("_c"))
        .select(id_col, "_c.label", "_c._rank")
        .join(partial, [id_col, "label"], "left")
        .join(F.broadcast(const), "label")
        .withColumn("score", F.col("k") - F.coalesce("_q", F.lit(0.0)))
    )
    best = scored.groupBy(id_col).agg(
        F.max_by("label", F.struct("score", "_rank")).alias("prediction")
    )
    return ids.join(best, id_col, "left")
