"""Physical plans keep the intended shape: shuffles only where they are needed."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from streamlearn.operators.features import by_document, hash_features
from streamlearn.plans.inputs import clean_token_columns, english_stop_words, labelled_messages


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_hash_features_shuffle_once_and_push_filters(spark, sf001):
    stop = english_stop_words(spark, sf001)
    docs = clean_token_columns(by_document(labelled_messages(spark, sf001), "msg_id"), stop)
    feats = hash_features(
        docs, "msg_id", {"subject": F.col("subject_tokens"), "body": F.col("body_tokens")}, partitioned=True
    )
    plan = formatted_plan(feats)
    exchanges = [line for line in plan.splitlines() if line.startswith("(") and "Exchange" in line]
    # The only exchange is the repartition by document id; the per-document
    # aggregate and the unit-length window reuse it.
    assert len(exchanges) == 1, plan
    assert "hashpartitioning(msg_id" in plan
    assert "EqualTo(dataset,spam)" in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "line_no" not in read_schema


def test_naive_bayes_scoring_broadcasts_the_model(spark, sf001):
    from streamlearn.functions.labels import CLASSES
    from streamlearn.operators import naive_bayes as nb
    from streamlearn.plans.inputs import message_features

    messages, feats = message_features(spark, sf001, fields=("body",))
    model = nb.fit(feats.where(F.col("split") == "train"), messages.where(F.col("split") == "train"))
    test = messages.where(F.col("split") == "test").select("msg_id", "label")
    plan = formatted_plan(nb.predict(model, feats.where(F.col("split") == "test"), test, "msg_id", list(CLASSES)))
    assert "BroadcastHashJoin" in plan


def test_longer_texts_spread_over_more_tasks(spark, monkeypatch):
    from streamlearn.operators import features

    monkeypatch.setattr(features, "CHARACTERS_PER_TASK", 1000)
    docs = spark.range(100).selectExpr("id", "repeat('word ', 200) as text")
    assert by_document(docs, "id").rdd.getNumPartitions() == 100
    assert by_document(docs.limit(0), "id").rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_training_never_broadcasts_the_feature_table(spark, tmp_path):
    from streamlearn.operators.linear import rows_with_features
    from streamlearn.session import materialize

    feats = spark.range(3000).selectExpr("id % 100 as id", "id as feature", "1.0 as value")
    docs = spark.range(100).selectExpr("id", "1 as y")
    stored = materialize(feats, str(tmp_path / "features"))
    for how in ("inner", "left"):
        rows = rows_with_features(docs, stored, "id", how)
        assert "Broadcast" not in formatted_plan(rows)
        assert rows.count() == 3000


def test_naive_bayes_reads_training_messages_alone(spark, sf001):
    from streamlearn.plans.naive_bayes import naive_bayes_fit

    filters = [line for line in formatted_plan(naive_bayes_fit(spark, sf001)).splitlines() if line.startswith("PushedFilters")]
    # Test messages must not be tokenized only to be dropped.
    assert len(filters) == 2 and all("EqualTo(split,train)" in line for line in filters), filters


def test_each_token_is_hashed_once():
    from streamlearn.functions.hashing import md5_signed_hash

    assert str(md5_signed_hash(F.col("token"))).count("md5") == 1


def test_unpunctuated_tokens_equal_both_steps(spark):
    from streamlearn.functions.text import strip_punctuation, unpunctuated_tokens, whitespace_tokens

    texts = ["", "!?", "a.b  c", "it's so über-gut", "\x1cx\x85y z_€5“q”", "\U0001f600!\U0001f600", None]
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    rows = docs.select(unpunctuated_tokens("text").alias("one"), whitespace_tokens(strip_punctuation("text")).alias("two")).collect()
    assert [row.one for row in rows] == [row.two for row in rows]
    assert rows[2].one == ["a", "b", "c"]


def test_writing_a_table_is_one_job(spark, tmp_path):
    from streamlearn.session import materialize

    context = spark.sparkContext
    context.setJobGroup("one-table", "")
    try:
        stored = materialize(spark.range(5), str(tmp_path / "table"))
        assert len(context.statusTracker().getJobIdsForGroup("one-table")) == 1
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert stored.count() == 5


def test_independent_steps_overlap(spark):
    from threading import Barrier

    from streamlearn.session import run_together

    # Each step waits for the other, so one after the other would fail.
    met = Barrier(2, timeout=60)

    def step(n: int) -> int:
        met.wait()
        return spark.range(n).count()

    assert run_together(spark, lambda: step(3), lambda: step(4)) == [3, 4]
