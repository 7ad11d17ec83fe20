"""Jobs that help people decide: which score blocks a message, and which labels look wrong."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlearn.functions.labels import CLASSES, SPAM
from streamlearn.operators import naive_bayes as nb
from streamlearn.operators.running import running_totals
from streamlearn.operators.skew import salted_join
from streamlearn.plans.classifiers import MODEL_FIELDS, score_with_stored_model
from streamlearn.plans.inputs import labelled_messages, message_features
from streamlearn.session import materialize, new_work_path

FOLDS = 5
HOT_BODY_ROWS = 10_000
"""A body with more suspect messages than this is joined in several tasks."""


def threshold_curve(scored: DataFrame) -> DataFrame:
    """What each score would block if it were the threshold, per model.

    ``scored``: model, label and score. Scores are rounded to 6 decimals. ``auc`` is the
    chance that a spam message scores above a ham one, ties counting half; null if
    there are no such pairs.
    """
    is_spam = F.col("label") == SPAM
    # Adding 0 turns a negative zero into a plain one.
    steps = scored.select("model", (F.round("score", 6) + 0.0).alias("threshold"), is_spam.alias("is_spam")).groupBy("model", "threshold").agg(
        F.count("*").alias("n"), F.count_if("is_spam").alias("spam"), F.count_if(~F.col("is_spam")).alias("ham")
    )
    curve = running_totals(
        steps.withColumn("falling", -F.col("threshold")), ["model"], "falling",
        {"n_blocked": "n", "n_spam_caught": "spam", "n_ham_blocked": "ham"},
    )
    curve = materialize(curve, new_work_path(scored.sparkSession, "threshold-curve"))
    # Spam at this score beats all ham below it and half of the ham beside it.
    wins = F.sum(F.col("spam") * (F.col("all_ham") - F.col("n_ham_blocked") + F.col("ham") / 2))
    sizes = curve.groupBy("model").agg(F.sum("spam").alias("all_spam"), F.sum("ham").alias("all_ham"))
    areas = curve.join(F.broadcast(sizes), "model").groupBy("model", "all_spam", "all_ham").agg(wins.alias("wins"))
    pairs = F.col("all_spam").cast("double") * F.col("all_ham")
    areas = areas.withColumn("auc", F.when(pairs > 0, F.col("wins") / pairs))
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
    # One row per model.
    return curve.join(F.broadcast(areas), "model").select(
        "model", "n_blocked", "threshold", "n_spam_caught", "n_ham_blocked",
        share("n_spam_caught", "all_spam").alias("spam_recall"), share("n_ham_blocked", "all_ham").alias("ham_loss"), "auc",
    )


def spam_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spam caught and ham lost at every threshold of the newest stored linear models, on test messages."""
    _, features = message_features(spark, data_dir)
    features = features.where("split = 'test'")
    scored = [
        score_with_stored_model(spark, data_dir, model, features).where("split = 'test'").select(F.lit(model).alias("model"), "label", "score")
        for model in MODEL_FIELDS
    ]
    return threshold_curve(reduce(DataFrame.unionByName, scored))


def find_suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose label differs from what naive Bayes learned from other messages says.

    Messages are split into five folds by their body, so copies never judge each other,
    and each fold is judged by a model of the other four. ``n_same_label`` and
    ``n_other_label`` count the messages with exactly the same body.
    """
    path, digest = new_work_path(spark, "suspect-labels"), F.md5("body")
    fold = F.conv(F.substring("copies", 1, 8), 16, 10).cast("long") % FOLDS
    messages = labelled_messages(spark, data_dir).withColumn("copies", digest).withColumn("fold", fold.cast("int"))
    _, features = message_features(spark, data_dir, fields=("body",), carry=("fold", "label"), messages=messages)
    messages = materialize(messages.select("msg_id", "split", "label", "fold", "copies"), f"{path}/messages")

    counts = messages.groupBy("fold", "label").agg(F.count("*").alias("n_docs"))
    sums = features.groupBy("fold", "label", "feature").agg(
        F.sum("value").alias("sum_x"), F.sum(F.col("value") * F.col("value")).alias("sum_x2")
    )
    state = materialize(counts.unionByName(sums, allowMissingColumns=True), f"{path}/state")
    sizes = state.where("feature is null").select("fold", "label", "n_docs").collect()
    suspects = []
    for fold in range(FOLDS):
        others = {label: sum(r.n_docs for r in sizes if r.fold != fold and r.label == label) for label in CLASSES}
        if not any(others.values()):
            continue
        model = materialize(nb.state_moments(state.where(F.col("fold") != fold)), f"{path}/model-{fold}")
        own = F.col("fold") == fold
        suspects.append(nb.predict(model, features.where(own), messages.where(own), "msg_id", list(CLASSES), sizes=others))
    if not suspects:
        return messages.select("msg_id", "split", "fold", "label", F.col("label").alias("prediction"), *(F.lit(0).cast("long").alias(n) for n in ("n_same_label", "n_other_label"))).limit(0)
    found = materialize(reduce(DataFrame.unionByName, suspects).where("label <> prediction"), f"{path}/suspects")

    n_spam = F.count_if(F.col("label") == SPAM)
    bodies = messages.groupBy("copies").agg(n_spam.alias("spam"), (F.count("*") - n_spam).alias("ham"))
    # At most one hot body for every ``HOT_BODY_ROWS`` suspects.
    hot = found.groupBy("copies").count().where(F.col("count") > HOT_BODY_ROWS)
    same = F.when(F.col("label") == SPAM, F.col("spam")).otherwise(F.col("ham"))
    return salted_join(found, bodies, "copies", hot, 64, F.col("msg_id")).select(
        "msg_id", "split", "fold", "label", "prediction", same.alias("n_same_label"), (F.col("spam") + F.col("ham") - same).alias("n_other_label")
    )
