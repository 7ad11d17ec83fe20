"""Linear classifiers for any number of classes.

Every class has weights of its own that tell its rows from all others. They are one
table keyed by class, so each training step moves all classes together, and the
class with the highest score is predicted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlearn.operators.linear import ALPHA, default_t0
from streamlearn.session import bounded_broadcast, materialize, new_work_path

# With few classes and the usual hash width the weights fit; beyond this they are joined by shuffle.
MOST_BROADCAST_WEIGHTS = 1 << 22
DECIMALS = 9


def class_scores(weights: DataFrame, features: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Each row of ``ids`` with the ``score`` of every class, rounded to ``DECIMALS``.

    ``weights``: (class, feature, weight); the row without a feature is the class's
    intercept, and each class has one.
    """
    values = weights.where("feature is not null")
    dots = (
        features.select(id_col, "feature", "value")
        .join(bounded_broadcast(values, MOST_BROADCAST_WEIGHTS), "feature")
        .groupBy(id_col, "class")
        .agg(F.sum(F.col("value") * F.col("weight")).alias("_dot"))
    )
    # One value per class.
    intercepts = [F.struct(F.lit(row["class"]).alias("class"), F.lit(row.weight).alias("at")) for row in weights.where("feature is null").collect()]
    each = ids.select("*", F.explode(F.array(*intercepts)).alias("_c")).select(*ids.columns, "_c.class", "_c.at")
    score = F.round(F.col("at") + F.coalesce("_dot", F.lit(0.0)), DECIMALS)
    return each.join(dots, [id_col, "class"], "left").withColumn("score", score).drop("_dot", "at")


def best_class(scored: DataFrame, id_col: str) -> DataFrame:
    """(id, prediction): the class with the highest score, the first in sorted order on ties."""
    first = F.min_by("class", F.struct(-F.col("score"), F.col("class")))
    return scored.groupBy(id_col).agg(first.alias("prediction"))


def _step(rule: str, step: int, alpha: float) -> tuple[float, float, float]:
    """Margin up to which a row counts as a mistake, share of the weights kept, and learning rate."""
    if rule == "perceptron":
        return 0.0, 1.0, 1.0
    if rule == "sgd":
        rate = 1.0 / (alpha * (default_t0(alpha) + step))
        return 1.0, 1.0 - rate * alpha, rate
    raise ValueError(f"unknown rule {rule!r}")


def fit_classes(
    features: DataFrame, docs: DataFrame, id_col: str, rule: str, epochs: int = 5, alpha: float = ALPHA
) -> DataFrame:
    """Weights after full-batch steps of the perceptron or hinge-loss rule.

    ``docs``: one row per training document with its ``label``, every one of which is a
    class; ``features``: (id, feature, value). In each step all margins use the weights
    of the step before, and the mean of the mistakes moves them. Returns (class, feature,
    weight) with an intercept row, without a feature, for every class.
    """
    spark, path = docs.sparkSession, new_work_path(docs.sparkSession, f"{rule}-classes")
    docs = docs.select(id_col, "label")
    n = float(docs.count())
    nothing = F.lit(None).cast("bigint")
    classes = docs.select(F.col("label").alias("class")).distinct()
    weights = materialize(classes.select("class", nothing.alias("feature"), F.lit(0.0).alias("weight")), f"{path}/0")
    for step in range(epochs):
        threshold, kept, rate = _step(rule, step, alpha)
        sign: Column = F.when(F.col("label") == F.col("class"), 1.0).otherwise(-1.0)
        scored = class_scores(weights, features, docs, id_col).withColumn("y", sign)
        mistakes = scored.where(F.col("y") * F.col("score") <= threshold).select(id_col, "class", "y")
        moves = (
            features.select(id_col, "feature", "value").join(mistakes, id_col)
            .select("class", "feature", (F.col("y") * F.col("value")).alias("move"))
            .unionByName(mistakes.select("class", nothing.alias("feature"), F.col("y").alias("move")))
        )
        shrink = F.when(F.col("feature").isNull(), 1.0).otherwise(kept)
        moved = (
            weights.select("class", "feature", (shrink * F.col("weight")).alias("weight"))
            .unionByName(moves.select("class", "feature", (rate / n * F.col("move")).alias("weight")))
            .groupBy("class", "feature").agg(F.sum("weight").alias("weight"))
        )
        weights = materialize(moved.where("weight <> 0 or feature is null"), f"{path}/{step + 1}")
    return weights
