"""Linear classifiers (perceptron and hinge-loss SGD) over sparse features.

Weights are a table (feature, weight) plus an intercept. Scoring joins the
features onto the weights (bounded by the hash width, so broadcast when it
fits) and sums per document.

Two training modes:

* ``minibatch``: every margin uses the previous weights and the mean update is
  applied as one step; purely relational, a few joins and aggregates a step.
* ``mix``: parameter mixing. Documents are hashed into shards; each shard runs
  the sequential rule over its rows in order (Arrow-batched ``applyInPandas``,
  one bounded shard per task) and returns its shrink factor and sparse delta;
  the new weights are the size-weighted average. One shard is the sequential
  algorithm.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlearn.functions.hashing import N_FEATURES
from streamlearn.session import materialize, new_work_path

# Ship this module's code with the shard function so executors need no install step.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALPHA = 1e-4
# Weights are keyed by hash bucket, so a weight table holds at most the hash
# width of rows (2^20 by default); widths up to this bound are broadcast
# without counting, wider ones are joined by shuffle.
MAX_BROADCAST_WEIGHTS = 1 << 21
ROWS_PER_SHARD = 5_000
# Small tables are averaged over shards too, so that the method is the same at every size.
LEAST_SHARDS = 8

SHARD_SCHEMA = "kind string, feature bigint, value double, n bigint"


def default_t0(alpha: float = ALPHA) -> float:
    """Initial step offset of the decaying rate: alpha ** -0.75 (1000 at 1e-4)."""
    return round(alpha ** -0.75)


def weight_side(w: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """The weight table as a join side: broadcast when the hash width bounds it."""
    return F.broadcast(w) if n_features <= MAX_BROADCAST_WEIGHTS else w


def scores(
    weights: DataFrame,
    intercept: float,
    features: DataFrame,
    ids: DataFrame,
    id_col: str,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """``ids`` with ``score`` = intercept + sum of weight * value."""
    w = weights.where(F.col("feature").isNotNull()).select("feature", "weight")
    dots = (
        features.select(id_col, "feature", "value")
        .join(weight_side(w, n_features), "feature")
        .groupBy(id_col)
        .agg(F.sum(F.col("value") * F.col("weight")).alias("_dot"))
    )
    return ids.join(dots, id_col, "left").withColumn(
        "score", F.lit(float(intercept)) + F.coalesce("_dot", F.lit(0.0))
    ).drop("_dot")


def predict_sign(scored: DataFrame, positive: str = "spam", negative: str = "ham") -> DataFrame:
    """``prediction``: positive when score > 0, else negative."""
    return scored.withColumn(
        "prediction", F.when(F.col("score") > 0, F.lit(positive)).otherwise(F.lit(negative))
    )


def rows_with_features(docs: DataFrame, features: DataFrame, id_col: str, how: str = "inner") -> DataFrame:
    """``docs`` joined to their feature rows by shuffle.

    Feature tables pack so well on disk that Spark takes them for small ones and would
    collect all their rows on the driver to broadcast them.
    """
    return docs.join(features.hint("merge"), id_col, how)


def minibatch_train(
    features: DataFrame,
    docs: DataFrame,
    id_col: str,
    rule: str,
    epochs: int = 5,
    alpha: float = ALPHA,
    t0: float | None = None,
) -> tuple[DataFrame, float]:
    """Full-batch steps. ``docs``: (id, y) with y = +1 / -1; returns (weights, b).

    perceptron: mistakes are margins <= 0; w += sum(y x) / N, b += sum(y) / N.
    sgd: eta = 1 / (alpha (t0 + s - 1)); rows with margin <= 1 count;
    w = (1 - eta alpha) w + eta sum(y x) / N, b += eta sum(y) / N.
    """
    spark = features.sparkSession
    if t0 is None:
        t0 = default_t0(alpha)
    n = docs.count()
    weights = spark.createDataFrame([], "feature bigint, weight double")
    b = 0.0
    if n == 0:
        return weights, b
    feats = features.select(id_col, "feature", "value")
    run = new_work_path(spark, f"{rule}-minibatch")
    threshold = 0.0 if rule == "perceptron" else 1.0
    for step in range(1, epochs + 1):
        scored = scores(weights, b, feats, docs.select(id_col, "y"), id_col)
        active = scored.where(F.col("y") * F.col("score") <= threshold).select(id_col, "y")
        grad = (
            rows_with_features(active, feats, id_col)
            .groupBy("feature")
            .agg((F.sum(F.col("y") * F.col("value")) / F.lit(float(n))).alias("g"))
        )
        gb = active.agg(F.sum("y")).first()[0] or 0.0
        if rule == "perceptron":
            keep, eta = 1.0, 1.0
        elif rule == "sgd":
            eta = 1.0 / (alpha * (t0 + step - 1))
            keep = 1.0 - eta * alpha
        else:
            raise ValueError(f"unknown rule {rule!r}")
        merged = weights.join(grad, "feature", "full_outer").select(
            "feature",
            (F.lit(keep) * F.coalesce("weight", F.lit(0.0)) + F.lit(eta) * F.coalesce("g", F.lit(0.0))).alias("weight"),
        ).where(F.col("weight") != 0)
        weights = materialize(merged, f"{run}/step={step}")
        b = b + eta * gb / n
    return weights, b


def _shard_pass(rule: str, n_total: int, alpha: float, t0: float, t_start: int, n_features: int):
    """The per-shard sequential pass, as an ``applyInPandas`` function."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["line_no", "doc", "feature"], na_position="first", kind="stable")
        docs = pdf["doc"].to_numpy()
        starts = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]])
        ends = np.r_[starts[1:], len(docs)]
        feat = pdf["feature"].to_numpy(dtype="float64")
        val = pdf["value"].to_numpy(dtype="float64")
        w0 = pdf["w0"].to_numpy(dtype="float64")
        ys = pdf["y"].to_numpy(dtype="float64")
        b0 = float(pdf["b0"].iloc[0])
        has = ~np.isnan(feat)
        touched = np.unique(feat[has].astype(np.int64))
        v = np.zeros(n_features, dtype="float64")
        v[feat[has].astype(np.int64)] = np.nan_to_num(w0[has])
        s, b, t = 1.0, b0, t_start
        for i0, i1 in zip(starts, ends):
            m = has[i0:i1]
            idx = feat[i0:i1][m].astype(np.int64)
            x = val[i0:i1][m]
            y = ys[i0]
            margin = y * (s * float(v[idx] @ x) + b)
            if rule == "perceptron":
                if margin <= 0:
                    v[idx] += y * x
                    b += y
            else:
                eta = 1.0 / (alpha * (t0 + t - 1))
                s *= 1.0 - eta * alpha
                if margin <= 1:
                    v[idx] += eta * y * x / s
                    b += eta * y
                t += 1
        n_s = len(starts)
        share = n_s / n_total
        w0_touched = np.zeros(n_features, dtype="float64")
        w0_touched[feat[has].astype(np.int64)] = np.nan_to_num(w0[has])
        delta = s * v[touched] - s * w0_touched[touched]
        out = pd.DataFrame(
            {"kind": "delta", "feature": touched, "value": delta * share, "n": n_s}
        )
        extra = pd.DataFrame(
            {
                "kind": ["bias", "shrink"],
                "feature": [None, None],
                "value": [(b - b0) * share, s * share],
                "n": [n_s, n_s],
            }
        )
        return pd.concat([out[out["value"] != 0], extra], ignore_index=True)

    return run


def mix_train(
    features: DataFrame,
    docs: DataFrame,
    id_col: str,
    order_col: str,
    rule: str,
    weights: DataFrame | None = None,
    intercept: float = 0.0,
    t: int = 1,
    shards: int | None = None,
    least_shards: int = LEAST_SHARDS,
    alpha: float = ALPHA,
    t0: float | None = None,
    n_features: int = N_FEATURES,
) -> tuple[DataFrame, float, int]:
    """One parameter-mixing pass; returns (weights, intercept, next t).

    ``docs``: (id, order, y). Each shard runs the rule over its rows in
    ``order_col`` order starting from the given weights; its shrink factor and
    delta are averaged by shard size. Without ``shards`` there are ``least_shards``,
    or more where a shard would get over ``ROWS_PER_SHARD`` rows. ``t`` (the SGD step counter) advances by
    the largest shard's row count.
    """
    spark = features.sparkSession
    if t0 is None:
        t0 = default_t0(alpha)
    n = docs.count()
    if n == 0:
        return (weights if weights is not None else spark.createDataFrame([], "feature bigint, weight double")), intercept, t
    if shards is None:
        shards = max(least_shards, math.ceil(n / ROWS_PER_SHARD))
    if weights is None:
        weights = spark.createDataFrame([], "feature bigint, weight double")
    w = weights.where(F.col("feature").isNotNull()).select("feature", F.col("weight").alias("w0"))
    ordered = docs.select(F.col(id_col).alias("doc"), F.col(order_col).alias("line_no"), "y")
    rows = (
        rows_with_features(ordered, features.select(F.col(id_col).alias("doc"), "feature", "value"), "doc", "left")
        .join(weight_side(w, n_features), "feature", "left")
        .withColumn("b0", F.lit(float(intercept)))
        .withColumn("_shard", F.pmod(F.xxhash64("doc"), F.lit(shards)))
    )
    fn = _shard_pass(rule, n, alpha, t0, t, n_features)
    out = rows.groupBy("_shard").applyInPandas(fn, SHARD_SCHEMA)
    run = new_work_path(spark, f"{rule}-mix")
    out = materialize(out, run)
    stats = out.where(F.col("kind") != "delta").groupBy("kind").agg(
        F.sum("value").alias("v"), F.max("n").alias("n")
    ).collect()
    by_kind = {r["kind"]: r for r in stats}
    avg_z = by_kind["shrink"]["v"]
    new_b = intercept + by_kind["bias"]["v"]
    step = by_kind["shrink"]["n"]
    deltas = out.where(F.col("kind") == "delta").groupBy("feature").agg(F.sum("value").alias("d"))
    new_w = weights.where(F.col("feature").isNotNull()).join(deltas, "feature", "full_outer").select(
        "feature",
        (F.lit(avg_z) * F.coalesce("weight", F.lit(0.0)) + F.coalesce("d", F.lit(0.0))).alias("weight"),
    ).where(F.col("weight") != 0)
    return materialize(new_w, f"{run}-weights"), new_b, t + step


def weights_with_intercept(weights: DataFrame, intercept: float, label: str = "spam") -> DataFrame:
    """(label, feature, weight) with one intercept row whose feature is NULL."""
    spark = weights.sparkSession
    bias = spark.createDataFrame([(label, None, float(intercept))], "label string, feature bigint, weight double")
    return weights.select(F.lit(label).alias("label"), "feature", "weight").unionByName(bias)
