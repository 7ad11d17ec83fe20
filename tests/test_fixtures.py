"""Hand-worked cases for tokenizing, hashing, TF-IDF, learners, metrics and batching."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streamlearn.functions.hashing import bucket_of, md5_signed_hash, murmur3_32, sign_of, token_hashes
from streamlearn.functions.labels import encode_label, normalise_label
from streamlearn.functions.text import (
    clean_analyzer,
    guard_missing_text,
    strip_punctuation,
    whitespace_tokens,
    word_tokens,
)
from streamlearn.operators import linear
from streamlearn.operators import naive_bayes as nb
from streamlearn.operators.features import document_frequency, smoothed_idf, term_counts, tfidf

SAMPLE = "The FREE offer, it's a_b!"


def one(spark, expr, value=SAMPLE, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_literal_and_clean_tokens(spark):
    assert one(spark, whitespace_tokens("s")) == ["The", "FREE", "offer,", "it's", "a_b!"]
    assert one(spark, clean_analyzer("s", ["the", "it", "s", "a"])) == ["FREE", "offer", "b"]
    assert one(spark, word_tokens("s")) == ["the", "free", "offer", "it", "a_b"]


def test_unicode_white_space_and_punctuation(spark):
    text = "a b c　d\te\r\nf\x85g"
    assert one(spark, whitespace_tokens("s"), text) == list("abcdefg")
    assert one(spark, whitespace_tokens("s"), " \t ") == []
    assert one(spark, whitespace_tokens("s"), None) == []
    assert one(spark, strip_punctuation("s"), "¡a,b—c!") == "¡a b—c "
    assert one(spark, word_tokens("s"), "Ünïcode ДОМ x 12 🎉ab") == ["ünïcode", "дом", "12", "ab"]


def test_missing_text_and_labels(spark):
    df = spark.createDataFrame(
        [(None, " Spam "), ("NaN", "HAM"), ('"NaN"', "0"), ("nan", "1"), ("x", "eggs"), ("", None)],
        "t string, l string",
    )
    rows = df.select(guard_missing_text("t").alias("t"), normalise_label("l").alias("l"), encode_label("l").alias("c")).collect()
    assert [r.t for r in rows] == ["", "", "", "nan", "x", ""]
    assert [r.l for r in rows] == ["spam", "ham", "spam", "ham", None, None]
    assert [r.c for r in rows] == [1, 1, 0, 1, 1, 1]


@pytest.mark.parametrize(
    "token,md5_bucket,md5_sign,mm_bucket,mm_sign",
    [
        ("foo", 190245, -1, 670688, -1),
        ("free", 168369, -1, 943214, 1),
        ("hello", 81962, 1, 784967, 1),
        ("héllo", 989113, -1, 24472, -1),
    ],
)
def test_hash_buckets(spark, token, md5_bucket, md5_sign, mm_bucket, mm_sign):
    h = md5_signed_hash(F.col("s"))
    assert one(spark, bucket_of(h), token) == md5_bucket
    assert one(spark, sign_of(h), token) == md5_sign
    mm = int(murmur3_32([token.encode("utf-8")])[0])
    assert (abs(mm) % 2**20, 1 if mm >= 0 else -1) == (mm_bucket, mm_sign)
    arr = spark.createDataFrame([([token],)], "t array<string>").select(
        token_hashes(F.col("t"), "murmur3").alias("h")
    ).first()["h"]
    assert arr == [mm]


def test_tfidf_example(spark):
    docs = spark.createDataFrame(
        [(1, "cheap cheap pills"), (2, "cheap meeting"), (3, "meeting notes")], "id long, body string"
    )
    counts = term_counts(docs, "id", word_tokens("body"))
    idf = smoothed_idf(document_frequency(counts, "id"), 3)
    got = {r.term: r.idf for r in idf.collect()}
    assert got["cheap"] == pytest.approx(1.287682, abs=1e-6)
    assert got["pills"] == pytest.approx(1.693147, abs=1e-6)
    w = {(r.id, r.term): r.weight for r in tfidf(counts, idf, "id").collect()}
    assert w[(1, "cheap")] == pytest.approx(0.835592, abs=1e-6)
    assert w[(1, "pills")] == pytest.approx(0.549351, abs=1e-6)
    assert w[(3, "notes")] == pytest.approx(0.795961, abs=1e-6)


def _dense_features(spark, rows):
    """(id, feature, value) of non-zero entries of dense rows."""
    data = [(i, j, float(v)) for i, x in rows for j, v in enumerate(x) if v != 0]
    return spark.createDataFrame(data, "id long, feature long, value double")


def test_naive_bayes_example(spark):
    rows = [(1, (1, 0)), (2, (0, 0)), (3, (0, 1)), (4, (0, 1))]
    labels = spark.createDataFrame([(1, "spam"), (2, "spam"), (3, "ham"), (4, "ham")], "id long, label string")
    feats = _dense_features(spark, rows).join(labels, "id")
    model = nb.fit(feats, labels)
    m = {(r.label, r.feature): (r.mean, r.var) for r in model.collect()}
    assert m[("spam", 0)] == (0.5, 0.25)
    assert m[("ham", 1)] == (1.0, 0.0)
    assert nb.epsilon(model) == pytest.approx(2.5e-10)
    pred = nb.predict(model, _dense_features(spark, rows), labels.select("id"), "id", ["ham", "spam"])
    assert {r.id: r.prediction for r in pred.collect()} == {1: "spam", 2: "spam", 3: "ham", 4: "ham"}


def test_naive_bayes_ignores_batch_boundaries(spark):
    rows = [(i, (i % 3, (i * 7) % 5, 0 if i % 2 else 2)) for i in range(1, 13)]
    labels = spark.createDataFrame([(i, "spam" if i % 4 else "ham") for i in range(1, 13)], "id long, label string")
    feats = _dense_features(spark, rows).join(labels, "id")
    one_shot = {(r.label, r.feature): (r.n_docs, r.sum_x, r.sum_x2) for r in nb.fit(feats, labels).collect()}
    state = None
    for lo in (1, 6, 10):
        ids = labels.where((F.col("id") >= lo) & (F.col("id") < {1: 6, 6: 10, 10: 13}[lo]))
        state = nb.partial_fit(state, feats.join(ids.select("id"), "id"), ids)
    folded = {(r.label, r.feature): (r.n_docs, r.sum_x, r.sum_x2) for r in nb.state_moments(state).collect()}
    assert folded == one_shot


def _linear_case(spark):
    feats = _dense_features(spark, [(1, (1, 0)), (2, (0, 1)), (3, (1, 0))])
    docs = spark.createDataFrame([(1, 1, 1.0), (2, 2, -1.0), (3, 3, 1.0)], "id long, line_no long, y double")
    return feats, docs


def test_perceptron_sequential_pass(spark):
    feats, docs = _linear_case(spark)
    w, b, _ = linear.mix_train(feats, docs, "id", "line_no", "perceptron", shards=1)
    assert {r.feature: r.weight for r in w.collect()} == {0: 1.0, 1: -1.0}
    assert b == 0.0


def test_sgd_sequential_pass(spark):
    feats, docs = _linear_case(spark)
    w, b, t = linear.mix_train(feats, docs, "id", "line_no", "sgd", shards=1)
    got = {r.feature: r.weight for r in w.collect()}
    assert got[0] == pytest.approx(9.980040, abs=1e-6)
    assert got[1] == pytest.approx(-9.980040, abs=1e-6)
    assert b == pytest.approx(0.009990, abs=1e-6)
    assert t == 4


def test_perceptron_minibatch_steps(spark):
    feats, docs = _linear_case(spark)
    w, b = linear.minibatch_train(feats, docs, "id", "perceptron", epochs=2)
    # Step 1: every margin is 0, so all three rows are mistakes: w = (2, -1) / 3, b = 1 / 3.
    # Step 2: row 2 scores -1/3 + 1/3 = 0, a mistake again: w gains (0, -1) / 3, b gains -1 / 3.
    got = {r.feature: r.weight for r in w.collect()}
    assert got == pytest.approx({0: 2 / 3, 1: -2 / 3})
    assert b == pytest.approx(0.0)


def test_tfidf_salted_path_equals_broadcast_path(spark):
    docs = spark.createDataFrame(
        [(i, ("common " * (1 + i % 3)) + f"rare{i % 7} other{i % 2}") for i in range(60)], "id long, body string"
    )
    counts = term_counts(docs, "id", word_tokens("body"))
    idf = smoothed_idf(document_frequency(counts, "id"), 60)
    plain = {(r.id, r.term): r.weight for r in tfidf(counts, idf, "id").collect()}
    salted = {(r.id, r.term): r.weight for r in tfidf(counts, idf, "id", max_broadcast_terms=0, salts=4).collect()}
    assert salted.keys() == plain.keys()
    assert all(salted[k] == pytest.approx(v) for k, v in plain.items())


def test_joined_stop_list_equals_inlined_stop_list(spark):
    from streamlearn.operators.stop_words import remove_words
    from streamlearn.sources.stop_words import StopList

    docs = spark.createDataFrame(
        [(1, "The cat and THE dog, the end"), (2, "the the the"), (3, ""), (4, None), (5, "Über the Ünïcode")],
        "id long, body string",
    )
    words = ["the", "and", "über"]
    table = spark.createDataFrame([(w,) for w in words], "word string")
    inline = {r.id: r.t for r in remove_words(docs, "id", {"t": whitespace_tokens("body")}, StopList(words=tuple(words))).collect()}
    joined = {r.id: r.t for r in remove_words(docs, "id", {"t": whitespace_tokens("body")}, StopList(table=table)).collect()}
    assert inline == joined
    assert joined[1] == ["cat", "dog,", "end"] and joined[2] == [] and joined[5] == ["Ünïcode"]


def test_linear_training_on_no_rows(spark):
    feats = spark.createDataFrame([], "id long, feature long, value double")
    docs = spark.createDataFrame([], "id long, line_no long, y double")
    w, b = linear.minibatch_train(feats, docs, "id", "sgd", epochs=2)
    assert w.count() == 0 and b == 0.0
    w, b, t = linear.mix_train(feats, docs, "id", "line_no", "perceptron")
    assert w.count() == 0 and b == 0.0 and t == 1


def test_model_store_versions_and_manifests(spark):
    import json as _json
    import tempfile

    from streamlearn.operators.model_store import VersionedStore

    store = VersionedStore(spark, tempfile.mkdtemp(prefix="run-store-", dir="/tmp"))
    assert store.latest() is None
    w = spark.createDataFrame([(1, 0.5)], "feature long, weight double")
    store.commit(w, 1, steps=3, params={"hash": "md5", "n_features": 1048576})
    store.commit(w.withColumn("weight", w.weight * 2), 2, steps=5)
    latest = store.latest()
    assert latest["version"] == 2 and latest["steps"] == 5
    first = store.manifests().where("version = 1").first()
    assert _json.loads(first.params) == {"hash": "md5", "n_features": 1048576}
    assert store.load(1).first().weight == 0.5
    # Re-committing a version replaces it rather than adding rows.
    store.commit(w, 2, steps=5)
    assert store.load(2).count() == 1 and store.manifests().count() == 2
