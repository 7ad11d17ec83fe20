"""The stored linear models: their words against plain Python, their newest versions against the report."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import SparkSession

from streamlearn.plans import classifiers, stored_models, text


def test_newest_version_has_the_counts_of_the_evaluation_report(spark: SparkSession, sf0001: str) -> None:
    curve = {r.version_id: r for r in stored_models.model_learning_curve(spark, sf0001).collect()}
    newest = {r.model: r.version_id for r in classifiers.latest_committed_models(spark, sf0001).collect()}
    report = {r.model: r for r in classifiers.evaluation_report(spark, sf0001).collect()}
    assert len(curve) > len(newest)
    for model, version in newest.items():
        for name in ("n", "tp", "fp", "fn", "tn", "precision", "recall", "f1", "accuracy"):
            assert getattr(curve[version], name) == getattr(report[model], name), (model, name)
    assert all(r.tp + r.fp + r.fn + r.tn == r.n for r in curve.values())


def test_words_of_the_stored_models(spark: SparkSession, sf0001: str) -> None:
    labels = {r.msg_id: r.label for r in text.clean_labelled_messages(spark, sf0001).collect()}
    seen = defaultdict(Counter)
    for r in text.clean_tokens(spark, sf0001).collect():
        for model, tokens in (("perceptron", r.subject_tokens), ("sgd", r.body_tokens)):
            for token in set(tokens):
                seen[model, token][labels[r.msg_id]] += 1
    found = stored_models.explain_stored_models(spark, sf0001).collect()
    assert found and len({(r.model, r.token) for r in found}) == len(found)
    for r in found:
        assert (r.n_spam, r.n_ham) == (seen[r.model, r.token]["spam"], seen[r.model, r.token]["ham"])
        assert r.effect != 0 and r.n_sharing >= 1
    assert {r.model for r in found} == {"perceptron", "sgd"}
