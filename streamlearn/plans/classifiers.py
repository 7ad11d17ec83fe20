"""Linear classifier jobs, stored models, and the three-model comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlearn.functions.hashing import N_FEATURES
from streamlearn.functions.labels import CLASSES, label_sign
from streamlearn.operators import linear
from streamlearn.operators import naive_bayes as nb
from streamlearn.operators.batching import repeat_epochs as repeat_epochs_op
from streamlearn.operators.metrics import (
    confusion_matrix as confusion_matrix_op,
    evaluation_report as evaluation_report_op,
    logged_order_report,
)
from streamlearn.operators.model_store import (
    VersionedStore,
    latest_committed,
    version_audit,
    weight_rows,
)
from streamlearn.plans.inputs import labelled_messages, message_features
from streamlearn.session import materialize, new_work_path
from streamlearn.sources.tables import read_table

# Which message field each linear model reads.
MODEL_FIELDS = {"perceptron": "subject", "sgd": "body"}
MODELS = ("gaussian", "perceptron", "sgd")


def distinct_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training classes with counts, sorted index and linear-model sign."""
    train = labelled_messages(spark, data_dir).where(F.col("split") == "train")
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("n_train"))
    # One row per class: a global window over a handful of rows.
    idx = F.row_number().over(Window.orderBy("label")) - 1
    return counts.withColumn("class_index", idx.cast("int")).withColumn(
        "sign", F.when(F.col("class_index") == 0, F.lit(-1)).otherwise(F.lit(1))
    ).select("label", "n_train", "class_index", "sign")


def repeat_epochs(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Training messages presented n times, one copy per epoch."""
    train = labelled_messages(spark, data_dir).where(F.col("split") == "train")
    return repeat_epochs_op(train.select("msg_id", "line_no", "label"), n).select(
        F.col("epoch").cast("int"), "msg_id", "line_no", "label"
    )


def _field_data(spark: SparkSession, data_dir: str, field: str, feats: DataFrame | None = None):
    """(documents with y, features of one field); ``feats`` may hold several fields."""
    if feats is None:
        messages, feats = message_features(spark, data_dir, fields=(field,))
    else:
        messages = labelled_messages(spark, data_dir)
    docs = messages.select("msg_id", "split", "line_no", "label", label_sign("label").alias("y"))
    return docs, feats.where(F.col("field") == field).select("msg_id", "split", "feature", "value")


def _minibatch(spark: SparkSession, data_dir: str, rule: str, epochs: int = 5) -> DataFrame:
    docs, feats = _field_data(spark, data_dir, MODEL_FIELDS[rule])
    train = docs.where(F.col("split") == "train")
    w, b = linear.minibatch_train(
        feats.where(F.col("split") == "train"), train, "msg_id", rule, epochs=epochs
    )
    return linear.weights_with_intercept(w, b)


def perceptron_minibatch_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perceptron by five full-batch mean-mistake steps over subject features."""
    return _minibatch(spark, data_dir, "perceptron")


def sgd_minibatch_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hinge-loss SVM by five full-batch steps over body features."""
    return _minibatch(spark, data_dir, "sgd")


def train_linear(
    spark: SparkSession, data_dir: str, rule: str, epochs: int = 1, shards: int | None = None
) -> tuple[DataFrame, DataFrame, float]:
    """Mix-mode training over the training rows in line order.

    Each pass is committed as a version of a model store. Returns (documents,
    features of the model's field, stored weights with the intercept row,
    intercept).
    """
    docs, feats = _field_data(spark, data_dir, MODEL_FIELDS[rule])
    train = docs.where(F.col("split") == "train")
    train_feats = feats.where(F.col("split") == "train")
    store = VersionedStore(spark, new_work_path(spark, f"{rule}-model"))
    w, b, t = None, 0.0, 1
    for epoch in range(epochs):
        w, b, t = linear.mix_train(
            train_feats, train, "msg_id", "line_no", rule, weights=w, intercept=b, t=t, shards=shards
        )
        store.commit(
            linear.weights_with_intercept(w, b), version=epoch + 1, steps=t - 1,
            params={"model": rule, "field": MODEL_FIELDS[rule], "analyzer": "clean", "hash": "md5",
                    "n_features": N_FEATURES, "mode": "mix"},
        )
    return docs, feats, store.load(epochs) if epochs else None, b


def perceptron_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perceptron over training subjects: one mistake-driven pass in line order."""
    _, _, weights, _ = train_linear(spark, data_dir, "perceptron")
    return weights


def sgd_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hinge-loss linear SVM over training bodies: one pass with decaying rate."""
    _, _, weights, _ = train_linear(spark, data_dir, "sgd")
    return weights


def _holdout(spark: SparkSession, data_dir: str, rule: str, epochs: int) -> DataFrame:
    docs, feats, weights, b = train_linear(spark, data_dir, rule, epochs=epochs)
    test = docs.where(F.col("split") == "test")
    scored = linear.predict_sign(
        linear.scores(weights, b, feats.where(F.col("split") == "test"), test, "msg_id")
    )
    majority = (
        test.groupBy("label").agg(F.count(F.lit(1)).alias("c"))
        .agg(F.max("c").alias("top"), F.sum("c").alias("n"))
    )
    right = scored.agg(F.count_if(F.col("label") == F.col("prediction")).alias("right"))
    return majority.join(right).select(
        F.col("n").alias("n_test"),
        (F.col("top") / F.col("n")).alias("majority_accuracy"),
        (F.col("right") / F.col("n")).alias("accuracy"),
    )


def perceptron_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy of a mix-trained perceptron against the majority class."""
    return _holdout(spark, data_dir, "perceptron", epochs=3)


def sgd_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy of a mix-trained hinge-loss SVM against the majority class."""
    return _holdout(spark, data_dir, "sgd", epochs=1)


def latest_committed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per linear model, the newest committed stored version and its row count."""
    versions = read_table(spark, data_dir, "model_versions")
    weights = read_table(spark, data_dir, "model_weights")
    chosen = latest_committed(versions)
    # One row per model: a proven-tiny side; the weights are only scanned.
    counts = (
        weights.join(F.broadcast(chosen.select("version_id")), "version_id", "left_semi")
        .groupBy("version_id").agg(F.count(F.lit(1)).alias("n_weights"))
    )
    return chosen.join(counts, "version_id", "left").select(
        "model", "version_id", "run_id", "version", "last_batch",
        F.coalesce("n_weights", F.lit(0)).cast("bigint").alias("n_weights"),
    )


def model_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: incomplete writes, replayed batches and empty committed states."""
    versions = read_table(spark, data_dir, "model_versions")
    weights = read_table(spark, data_dir, "model_weights")
    return version_audit(versions, weights)


def stored_model(spark: SparkSession, data_dir: str, model: str) -> tuple[DataFrame, float]:
    """Weights and intercept of the newest committed stored version of ``model``."""
    versions = read_table(spark, data_dir, "model_versions")
    chosen = latest_committed(versions).where(F.col("model") == model).select("version_id").collect()
    if not chosen:
        raise RuntimeError(f"no committed version of model {model!r}")
    version_id = chosen[0]["version_id"]
    rows = weight_rows(
        read_table(spark, data_dir, "model_weights").where(
            (F.col("version_id") == version_id) & (F.col("label") == "spam")
        )
    )
    bias = rows.where(F.col("feature").isNull()).agg(F.sum("weight")).first()[0]
    return rows.where(F.col("feature").isNotNull()).select("feature", "weight"), float(bias or 0.0)


def score_with_stored_model(spark: SparkSession, data_dir: str, model: str, feats: DataFrame | None = None) -> DataFrame:
    """Score and prediction of every labelled message; ``feats`` may hold features made before."""
    weights, b = stored_model(spark, data_dir, model)
    docs, feats = _field_data(spark, data_dir, MODEL_FIELDS[model], feats)
    scored = linear.scores(weights, b, feats, docs.select("msg_id", "split", "label"), "msg_id")
    return linear.predict_sign(scored).select("msg_id", "split", "label", "score", "prediction")


def perceptron_predict_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled message scored by the newest committed stored perceptron."""
    return score_with_stored_model(spark, data_dir, "perceptron")


def sgd_predict_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled message scored by the newest committed stored SGD model."""
    return score_with_stored_model(spark, data_dir, "sgd")


def _test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model, msg_id, label, prediction) of the three classifiers on test rows."""
    # Subject and body features are built once and shared by the three models.
    messages, feats = message_features(spark, data_dir, fields=("subject", "body"))
    body = feats.where(F.col("field") == "body")
    train = messages.where(F.col("split") == "train")
    model = materialize(nb.fit(body.where(F.col("split") == "train"), train), new_work_path(spark, "naive-bayes-model"))
    test = messages.where(F.col("split") == "test").select("msg_id", "label")
    gaussian = nb.predict(model, body.where(F.col("split") == "test"), test, "msg_id", list(CLASSES), sizes=nb.class_sizes(train))
    parts = [gaussian.select(F.lit("gaussian").alias("model"), "msg_id", "label", "prediction")]
    for name in ("perceptron", "sgd"):
        pred = score_with_stored_model(spark, data_dir, name, feats.where(F.col("split") == "test")).where(F.col("split") == "test")
        parts.append(pred.select(F.lit(name).alias("model"), "msg_id", "label", "prediction"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and metrics of the three classifiers on test messages."""
    return evaluation_report_op(_test_predictions(spark, data_dir), by=["model"]).select(
        "model", "n", "tp", "fp", "fn", "tn", "precision", "recall", "f1", "accuracy"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-by-two confusion counts per classifier, zero cells included."""
    groups = spark.createDataFrame([(m,) for m in MODELS], "model string")
    return confusion_matrix_op(_test_predictions(spark, data_dir), ["model"], groups)


def reference_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics as logged with truth and prediction swapped."""
    report = evaluation_report_op(_test_predictions(spark, data_dir), by=["model"])
    return logged_order_report(report).select(
        "model", "logged_precision", "logged_recall", "f1", "accuracy"
    )
