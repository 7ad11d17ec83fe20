"""Classifiers for several categories against a dense NumPy version."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from streamlearn.operators.multiclass import best_class, class_scores, fit_classes
from streamlearn.plans.inputs import message_features
from streamlearn.plans.multiclass import DATASETS, category_predictions, multiclass_report
from streamlearn.sources.messages import clean_categorised_messages


def dense_linear(x: np.ndarray, y: np.ndarray, classes: list[str], rule: str) -> tuple[np.ndarray, np.ndarray]:
    signs = np.where(y[:, None] == np.array(classes), 1.0, -1.0)
    w, b = np.zeros((x.shape[1], len(classes))), np.zeros(len(classes))
    for step in range(5):
        margins = signs * np.round(x @ w + b, 9)
        rate = 1.0 if rule == "perceptron" else 1 / (1e-4 * (1000 + step))
        moves = signs * (margins <= (0 if rule == "perceptron" else 1))
        w = (1 if rule == "perceptron" else 1 - rate * 1e-4) * w + rate * x.T @ moves / len(x)
        b = b + rate * moves.sum(axis=0) / len(x)
    return w, b


def dense_bayes(x: np.ndarray, y: np.ndarray, classes: list[str], test: np.ndarray) -> np.ndarray:
    used = np.flatnonzero((x != 0).any(axis=0))
    eps = 1e-9 * x.var(axis=0).max() or 1e-9
    scores = []
    for name in classes:
        rows = x[y == name][:, used]
        mean, var = rows.mean(axis=0), rows.var(axis=0) + eps
        scores.append(math.log(len(rows) / len(x)) - 0.5 * (np.log(2 * np.pi * var) + (test[:, used] - mean) ** 2 / var).sum(axis=1))
    return np.array(scores).T


def test_report_equals_dense_version(spark: SparkSession, sf0001: str) -> None:
    report = {(row.dataset, row.model, row.label): row for row in multiclass_report(spark, sf0001).collect()}
    seen = set()
    for dataset in DATASETS:
        chosen = clean_categorised_messages(spark.read.parquet(f"{sf0001}/messages.parquet"), dataset)
        messages, features = message_features(spark, sf0001, messages=chosen)
        docs = messages.select("msg_id", "split", "label").toPandas()
        rows = features.toPandas()
        place = {i: n for n, i in enumerate(docs.msg_id)}
        column = {f: n for n, f in enumerate(sorted(set(rows.feature)))}
        dense = {name: np.zeros((len(docs), len(column))) for name in ("subject", "body")}
        for row in rows.itertuples():
            dense[row.field][place[row.msg_id], column[row.feature]] = row.value
        train = (docs.split == "train").to_numpy()
        labels = docs.label.to_numpy(dtype=str)
        classes = sorted(set(labels[train]))
        assert len(classes) > 2
        scores = {"gaussian": dense_bayes(dense["body"][train], labels[train], classes, dense["body"][~train])}
        for model, name in (("perceptron", "subject"), ("sgd", "body")):
            w, b = dense_linear(dense[name][train], labels[train], classes, model)
            scores[model] = np.round(dense[name][~train] @ w + b, 9)
        for model, found in scores.items():
            predicted = np.array(classes)[found.argmax(axis=1)]
            for label in sorted(set(labels)):
                key = dataset, model, label
                seen.add(key)
                right = int(((predicted == label) & (labels[~train] == label)).sum())
                guessed, real = int((predicted == label).sum()), int((labels[~train] == label).sum())
                row = report[key]
                assert (row.n_train, row.n_test, row.n_predicted, row.n_correct) == (int((labels[train] == label).sum()), real, guessed, right), key
                assert math.isclose(row.f1, 2 * right / (guessed + real) if guessed + real else 0.0)
    assert set(report) == seen


def test_ties_go_to_the_first_class_and_no_training_rows_give_no_answer(spark: SparkSession) -> None:
    docs = spark.createDataFrame([(1, "b"), (2, "a"), (3, "c")], "id long, label string")
    nothing = spark.createDataFrame([], "id long, feature long, value double")
    weights = fit_classes(nothing, docs, "id", "perceptron")
    assert weights.where("feature is null").count() == weights.count() == 3
    assert {row.prediction for row in best_class(class_scores(weights, nothing, docs, "id"), "id").collect()} == {"a"}
    test = docs.select(F.col("id").alias("msg_id"), F.lit("test").alias("split"), "label")
    features = spark.createDataFrame([], "msg_id long, split string, label string, field string, feature long, value double")
    answers = category_predictions(test, features).collect()
    assert Counter((row.model, row.prediction) for row in answers) == {(m, None): 3 for m in ("gaussian", "perceptron", "sgd")}
