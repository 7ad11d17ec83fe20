"""Inputs in other layouts, classes without features, strict envelopes and stored state."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from streamlearn.operators import linear
from streamlearn.operators import naive_bayes as nb
from streamlearn.operators.model_store import VersionedStore
from streamlearn.plans import classifiers
from streamlearn.session import read_if_present
from tests.conftest import data_root


def test_class_without_features_keeps_its_prior(spark: SparkSession) -> None:
    docs = spark.createDataFrame([(1, "ham"), (2, "ham"), (3, "ham"), (4, "spam")], "id long, label string")
    asked = spark.createDataFrame([(9,)], "id long")
    for rows in ([(4, "spam", 7, 1.0)], []):
        features = spark.createDataFrame(rows, "id long, label string, feature long, value double")
        model = nb.fit(features, docs)
        found = nb.predict(model, features.where("false"), asked, "id", ["ham", "spam"], eps=1.0, sizes=nb.class_sizes(docs))
        assert found.first().prediction == "ham"


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_linear_models_beat_the_majority_class(spark: SparkSession, scale: str) -> None:
    for report in (classifiers.perceptron_holdout_report, classifiers.sgd_holdout_report):
        row = report(spark, str(data_root() / scale)).first()
        assert row.accuracy >= row.majority_accuracy


def test_shards_are_averaged_by_size(spark: SparkSession) -> None:
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(30, 4)), rng.choice([-1.0, 1.0], 30)
    docs = spark.createDataFrame([(i, i, float(y[i])) for i in range(30)], "id long, line_no long, y double")
    features = spark.createDataFrame([(i, j, float(x[i, j])) for i in range(30) for j in range(4)], "id long, feature long, value double")
    weights, bias, _ = linear.mix_train(features, docs, "id", "line_no", "perceptron", shards=3)
    shard = {r.id: r.s for r in docs.select("id", F.pmod(F.xxhash64("id"), F.lit(3)).alias("s")).collect()}
    want, want_bias = np.zeros(4), 0.0
    for s in set(shard.values()):
        own, w, b = [i for i in range(30) if shard[i] == s], np.zeros(4), 0.0
        for i in own:
            if y[i] * (w @ x[i] + b) <= 0:
                w, b = w + y[i] * x[i], b + y[i]
        want, want_bias = want + w * len(own) / 30, want_bias + b * len(own) / 30
    found = {r.feature: r.weight for r in weights.collect()}
    assert [found.get(j, 0.0) for j in range(4)] == pytest.approx(want.tolist())
    assert bias == pytest.approx(want_bias)


def test_deltas_without_manifests_do_not_count(spark: SparkSession, tmp_path) -> None:
    store = VersionedStore(spark, str(tmp_path))
    deltas = spark.createDataFrame([(1, "a", 1), (2, "a", 2), (2, "b", 5)], "batch long, key string, n long")
    manifests = spark.createDataFrame([(1, 1, 1), (2, 2, 2)], "version long, last_batch long, rows long")
    store.commit_deltas(deltas, "batch", manifests)
    # A run that stopped after its data was written leaves a block like this one.
    deltas.withColumnsRenamed({"batch": "version"}).withColumn("block", F.lit("stopped")).write.parquet(f"{tmp_path}/delta_blocks/stopped")
    assert {r.key: r.n for r in store.load(2, keys=("key",)).collect()} == {"a": 3, "b": 5}
    assert {r.key: r.n for r in store.load(1, keys=("key",)).collect()} == {"a": 1}


def test_only_a_missing_table_counts_as_nothing_written(spark: SparkSession, tmp_path) -> None:
    assert read_if_present(spark, f"{tmp_path}/none", "n long") is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("no table")
    with pytest.raises(Exception):
        read_if_present(spark, f"{tmp_path}/broken", "n long").count()
