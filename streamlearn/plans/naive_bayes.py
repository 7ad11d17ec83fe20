"""Gaussian naive Bayes jobs over hashed body features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlearn.functions.labels import CLASSES
from streamlearn.operators import naive_bayes as nb
from streamlearn.operators.batching import assign_batch_numbers
from streamlearn.operators.metrics import evaluation_report
from streamlearn.operators.model_store import VersionedStore
from streamlearn.plans.inputs import labelled_messages, message_features
from streamlearn.session import materialize, new_work_path

BATCH_SIZE = 100


def _body_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    messages, feats = message_features(spark, data_dir, fields=("body",))
    return messages, feats


def naive_bayes_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments per class and hashed body feature over all training messages."""
    train = labelled_messages(spark, data_dir).where(F.col("split") == "train")
    _, feats = message_features(spark, data_dir, fields=("body",), reuse=False, messages=train)
    return nb.fit(feats, train)


def _predict(spark: SparkSession, messages: DataFrame, feats: DataFrame) -> DataFrame:
    """Fit on training rows and predict every test row: (msg_id, label, prediction)."""
    train = messages.where(F.col("split") == "train")
    model = materialize(
        nb.fit(feats.where(F.col("split") == "train"), train),
        new_work_path(spark, "naive-bayes-model"),
    )
    test = messages.where(F.col("split") == "test").select("msg_id", "label")
    test_feats = feats.where(F.col("split") == "test")
    return nb.predict(model, test_feats, test, "msg_id", list(CLASSES), sizes=nb.class_sizes(train)).select(
        "msg_id", "label", "prediction"
    )


def naive_bayes_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """spam/ham prediction for every test message."""
    messages, feats = _body_features(spark, data_dir)
    return _predict(spark, messages, feats)


def naive_bayes_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and metrics of naive Bayes on the test messages."""
    report = evaluation_report(naive_bayes_predict(spark, data_dir))
    return report.select(
        F.col("n").alias("n_test"), "tp", "fp", "fn", "tn", "precision", "recall", "f1", "accuracy"
    )


def naive_bayes_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch metrics of test messages replayed in file order, 100 per batch."""
    messages, feats = _body_features(spark, data_dir)
    predictions = _predict(spark, messages, feats)
    test = messages.where(F.col("split") == "test").select("msg_id", "line_no")
    batched = assign_batch_numbers(test, [], ["line_no"], BATCH_SIZE)
    scored = predictions.join(batched.select("msg_id", "batch_no"), "msg_id")
    report = evaluation_report(scored, by=["batch_no"])
    return report.select(
        "batch_no", F.col("n").alias("n_rows"), "tp", "fp", "fn", "tn", "precision", "recall", "f1", "accuracy"
    )


def naive_bayes_partial_fit(spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Fold training batches, 100 rows each in line order, into a stored state.

    The state is a sum, so batch b's version is stored as b's delta (class
    counts and per-feature sums) and version b's state is the sum of the
    committed deltas up to b. All versions are written by one aggregate pass,
    each with its manifest after the data; the final state sums every
    committed delta and equals a one-shot fit for any batch split or order.
    """
    messages, feats = _body_features(spark, data_dir)
    train = messages.where(F.col("split") == "train").select("msg_id", "line_no", "label")
    batched = assign_batch_numbers(train, [], ["line_no"], batch_size).select(
        "msg_id", "label", "batch_no"
    )
    train_feats = feats.where(F.col("split") == "train").select("msg_id", "feature", "value").join(
        batched, "msg_id"
    )
    counts = batched.groupBy("batch_no", "label").agg(F.count(F.lit(1)).alias("n_docs")).select(
        "batch_no", "label", F.lit(None).cast("bigint").alias("feature"), "n_docs",
        F.lit(0.0).alias("sum_x"), F.lit(0.0).alias("sum_x2"),
    )
    sums = train_feats.groupBy("batch_no", "label", "feature").agg(
        F.sum("value").alias("sum_x"), F.sum(F.col("value") * F.col("value")).alias("sum_x2")
    ).select("batch_no", "label", "feature", F.lit(0).cast("bigint").alias("n_docs"), "sum_x", "sum_x2")
    manifests = batched.groupBy(F.col("batch_no").alias("version")).agg(
        F.count(F.lit(1)).alias("rows")
    ).withColumn("last_batch", F.col("version"))
    store = VersionedStore(spark, new_work_path(spark, "naive-bayes"))
    store.commit_deltas(counts.unionByName(sums), "batch_no", manifests)
    latest = manifests.agg(F.max("version")).first()[0]
    return nb.state_moments(store.load(latest or 0, keys=("label", "feature")))
