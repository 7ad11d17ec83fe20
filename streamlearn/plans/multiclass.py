"""Classifiers for the datasets with more than two categories."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlearn.operators import naive_bayes as nb
from streamlearn.operators.metrics import ratio
from streamlearn.operators.multiclass import best_class, class_scores, fit_classes
from streamlearn.plans.classifiers import MODEL_FIELDS, MODELS
from streamlearn.plans.inputs import message_features
from streamlearn.session import materialize, new_work_path
from streamlearn.sources.messages import clean_categorised_messages
from streamlearn.sources.tables import read_table

DATASETS = ("crime", "sentiment")


def category_predictions(messages: DataFrame, features: DataFrame) -> DataFrame:
    """What each of the three classifiers says about the test messages.

    Both tables have msg_id, ``split`` and ``label``; the categories are the labels of
    the training messages. Columns: model, msg_id, label, prediction (null when there
    are no training messages).
    """
    train, test = (messages.where(F.col("split") == split).select("msg_id", "label") for split in ("train", "test"))
    learned, judged = (features.where(F.col("split") == split) for split in ("train", "test"))
    body = F.col("field") == "body"
    sizes = nb.class_sizes(train)
    if not sizes:
        models = F.explode(F.array(*map(F.lit, MODELS))).alias("model")
        return test.select(models, "msg_id", "label", F.lit(None).cast("string").alias("prediction"))
    moments = materialize(nb.fit(learned.where(body), train), new_work_path(messages.sparkSession, "category-moments"))
    found = [nb.predict(moments, judged.where(body), test, "msg_id", sorted(sizes), sizes=sizes).withColumn("model", F.lit("gaussian"))]
    for model, name in MODEL_FIELDS.items():
        field = F.col("field") == name
        weights = fit_classes(learned.where(field), train, "msg_id", model)
        scored = class_scores(weights, judged.where(field), test.select("msg_id"), "msg_id")
        found.append(test.join(best_class(scored, "msg_id"), "msg_id").withColumn("model", F.lit(model)))
    return reduce(DataFrame.unionByName, found).select("model", "msg_id", "label", "prediction")


def category_report(messages: DataFrame, predictions: DataFrame) -> DataFrame:
    """Counts, precision, recall and F1 of every model and category, those only seen in test messages included."""
    one = F.lit(1).cast("bigint")
    counted = ("n_train", "n_test", "n_predicted", "n_correct")
    models = F.explode(F.array(*map(F.lit, MODELS))).alias("model")

    def count(rows: DataFrame, label: str, name: str) -> DataFrame:
        return rows.select("model", F.col(label).alias("label"), *((one if c == name else one * 0).alias(c) for c in counted))

    parts = [
        count(messages.where(F.col("split") == "train").select(models, "label"), "label", "n_train"),
        count(predictions, "label", "n_test"),
        count(predictions.where("prediction is not null"), "prediction", "n_predicted"),
        count(predictions.where("prediction = label"), "label", "n_correct"),
    ]
    totals = reduce(DataFrame.unionByName, parts).groupBy("model", "label").agg(*(F.sum(c).alias(c) for c in counted))
    right = F.col("n_correct")
    return totals.select(
        "*",
        ratio(right, F.col("n_predicted")).alias("precision"),
        ratio(right, F.col("n_test")).alias("recall"),
        ratio(2 * right, F.col("n_predicted") + F.col("n_test")).alias("f1"),
    )


def multiclass_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test quality per category of the three classifiers on the crime and sentiment messages."""
    reports = []
    for dataset in DATASETS:
        chosen = clean_categorised_messages(read_table(spark, data_dir, "messages"), dataset)
        messages, features = message_features(spark, data_dir, messages=chosen)
        report = category_report(messages, category_predictions(messages, features))
        reports.append(report.select(F.lit(dataset).alias("dataset"), "*"))
    return reduce(DataFrame.unionByName, reports)
