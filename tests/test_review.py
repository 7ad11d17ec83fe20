"""Threshold curves and suspect labels against plain Python."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from streamlearn.operators import naive_bayes as nb
from streamlearn.operators.running import running_totals
from streamlearn.plans import classifiers, review
from streamlearn.plans.inputs import labelled_messages, message_features
from tests.conftest import data_root


def plain_curve(rows: list[tuple[str, float]]) -> dict[float, tuple]:
    """threshold -> (blocked, spam caught, ham blocked), and the area from all pairs."""
    spam, ham = ([score for label, score in rows if (label == "spam") == wanted] for wanted in (True, False))
    wins = sum((s > h) + (s == h) / 2 for s in spam for h in ham)
    area = wins / (len(spam) * len(ham)) if spam and ham else None
    points = {}
    for t in {score for _, score in rows}:
        caught, lost = sum(s >= t for s in spam), sum(h >= t for h in ham)
        points[t] = (caught + lost, caught, lost, caught / len(spam) if spam else 0.0, lost / len(ham) if ham else 0.0, area)
    return points


def as_points(table) -> dict[str, dict]:
    points = {}
    for r in table.collect():
        assert r.threshold not in points.setdefault(r.model, {})
        points[r.model][r.threshold] = (r.n_blocked, r.n_spam_caught, r.n_ham_blocked, r.spam_recall, r.ham_loss, r.auc)
    return points


def test_curve_of_small_tables(spark: SparkSession) -> None:
    rows = [("a", "spam", 0.5), ("a", "ham", 0.5), ("a", "ham", -1e-9), ("a", "spam", 0.0), ("a", "spam", 2.0), ("b", "ham", 1.0), ("b", "ham", 1.0)]
    found = as_points(review.threshold_curve(spark.createDataFrame(rows, "model string, label string, score double")))
    want = {m: plain_curve([(label, round(score, 6) + 0.0) for model, label, score in rows if model == m]) for m in "ab"}
    assert found == want and found["b"] == {1.0: (2, 0, 2, 0.0, 1.0, None)}
    assert review.threshold_curve(spark.createDataFrame([], "model string, label string, score double")).count() == 0


def test_curve_of_the_stored_models(spark: SparkSession, sf0001: str) -> None:
    found = as_points(review.spam_threshold_curve(spark, sf0001))
    for model, job in (("perceptron", classifiers.perceptron_predict_stored), ("sgd", classifiers.sgd_predict_stored)):
        rows = job(spark, sf0001).where("split = 'test'").select("label", F.round("score", 6) + 0.0).collect()
        want = plain_curve([tuple(r) for r in rows])
        assert found[model].keys() == want.keys()
        assert all(found[model][t] == pytest.approx(want[t]) for t in want)


def test_running_totals_of_one_large_group(spark: SparkSession) -> None:
    rows = spark.range(5000).select(F.when(F.col("id") % 100 == 0, "small").otherwise("large").alias("g"), "id", (F.col("id") % 7).alias("v"))
    sums = Counter()
    for r in sorted(running_totals(rows, ["g"], "id", {"so_far": "v"}).collect(), key=lambda r: r.id):
        sums[r.g] += r.v
        assert r.so_far == sums[r.g]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suspects_are_judged_by_other_messages(spark: SparkSession, folder: str) -> None:
    data_dir = str(data_root() / folder)
    messages, features = message_features(spark, data_dir, fields=("body",))
    rows = labelled_messages(spark, data_dir).collect()
    fold = {r.msg_id: int(hashlib.md5(r.body.encode()).hexdigest()[:8], 16) % 5 for r in rows}
    copies = Counter((r.body, r.label) for r in rows)
    assert len(set(fold.values())) == 5
    found = {r.msg_id: r for r in review.find_suspect_labels(spark, data_dir).collect()}
    assert found
    other = {"spam": "ham", "ham": "spam"}
    by_id = {r.msg_id: r for r in rows}
    for msg_id, r in found.items():
        m = by_id[msg_id]
        assert (r.split, r.fold, r.label, r.prediction) == (m.split, fold[msg_id], m.label, other[m.label])
        assert (r.n_same_label, r.n_other_label) == (copies[m.body, m.label], copies[m.body, other[m.label]])
    # One fold, with a model fitted in one go on all messages outside it.
    own = spark.createDataFrame([(i,) for i, f in fold.items() if f == 2], "msg_id long")
    train = messages.join(own, "msg_id", "left_anti")
    model = nb.fit(features.join(own, "msg_id", "left_anti"), train)
    test = messages.join(own, "msg_id", "left_semi").select("msg_id", "label")
    answers = nb.predict(model, features.join(own, "msg_id", "left_semi"), test, "msg_id", ["ham", "spam"], sizes=nb.class_sizes(train))
    assert {r.msg_id for r in answers.where("label <> prediction").collect()} == {i for i, r in found.items() if r.fold == 2}
