"""Queries without reference SQL, checked against independent Python versions."""

from __future__ import annotations

import csv
import io
import json
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from streamlearn.plans import features, ingest, replay, text
from streamlearn.plans.reference_sql import reference_sql
from tests.compare import duckdb_rows


def test_ingest_csv_files_matches_python_csv(spark, sf001):
    got = {(r.file_id, r.record_no): (r.feature0, r.feature1, r.feature2)
           for r in ingest.ingest_csv_files(spark, sf001).collect()}
    files = duckdb.sql(f"SELECT file_id, content FROM '{sf001}/csv_files.parquet'").fetchall()
    want = {}
    for file_id, content in files:
        if content.startswith("﻿"):
            content = content[1:]
        records = [r for r in csv.reader(io.StringIO(content, newline="")) if r and any(f.strip(" \t") for f in r)]
        for no, rec in enumerate(records[1:], start=1):
            if len(rec) == 3:
                want[(file_id, no)] = tuple(rec)
    # Python's reader cannot tell an unquoted empty cell (NULL here) from a quoted one ('').
    got = {k: tuple("" if v is None else v for v in vals) for k, vals in got.items()}
    assert got == want


def test_replayed_message_envelopes_unpack_to_the_messages(spark, sf001):
    env = replay.replay_messages_as_envelopes(spark, sf001).collect()
    msgs = {r[0]: r[1:] for r in duckdb.sql(
        f"SELECT msg_id, dataset, split, line_no, subject, body, label FROM '{sf001}/messages.parquet'").fetchall()}
    seen = {}
    for e in env:
        value = json.loads(e.envelope)
        n = len(value["ids"])
        assert n == e.n_records and all(len(value[f]) == n for f in ("feature0", "feature1", "feature2"))
        for i, mid in enumerate(value["ids"]):
            seen[mid] = (e.dataset, e.split, e.batch_no, i, value["feature0"][i], value["feature1"][i], value["feature2"][i])
    assert set(seen) == set(msgs)
    by_file = defaultdict(list)
    for mid, (ds, sp, line_no, subj, body, label) in msgs.items():
        by_file[(ds, sp)].append((line_no, mid))
        assert seen[mid][4:] == (subj, body, label)
    for key, rows in by_file.items():
        for k, (_, mid) in enumerate(sorted(rows)):
            assert seen[mid][:4] == (*key, k // 100, k % 100)


def test_line_envelopes_rebuild_each_file(spark, sf001):
    env = replay.replay_files_as_line_envelopes(spark, sf001).collect()
    lines = defaultdict(list)
    for e in sorted(env, key=lambda e: (e.file_id, e.batch_no)):
        batch = json.loads(e.envelope)
        assert len(batch) == e.n_lines <= 100
        lines[e.file_id].extend(batch)
    import re
    for file_id, content in duckdb.sql(f"SELECT file_id, content FROM '{sf001}/csv_files.parquet'").fetchall():
        parts = re.split(r"\r\n|\n|\r", content)
        if parts and parts[-1] == "":
            parts = parts[:-1]
        assert lines.get(file_id, []) == [p + "\n" for p in parts]


def test_approx_vocabulary_within_five_percent(spark, sf001):
    got = {r.dataset: r.approx_terms for r in text.approx_vocabulary_size(spark, sf001).collect()}
    exact = dict(duckdb.sql(
        f"SELECT dataset, count(DISTINCT t) FROM (SELECT dataset, unnest(regexp_extract_all(lower(body), "
        f"'[\\p{{L}}\\p{{N}}_]{{2,}}')) AS t FROM '{sf001}/messages.parquet') GROUP BY dataset").fetchall())
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_hash_features_have_unit_length(spark, sf001):
    df = features.hash_features(spark, sf001)
    norms = df.groupBy("msg_id", "field").agg({"value": "sum"})
    sq = df.selectExpr("msg_id", "field", "value * value AS v").groupBy("msg_id", "field").sum("v").collect()
    assert all(abs(r[2] - 1.0) < 1e-9 for r in sq)
    assert norms.count() == len(sq)


def _dense_problem(sf001, field):
    """Training rows (y) and their hashed features for one field, from the reference SQL."""
    _, msgs = duckdb_rows(sf001, reference_sql()["clean_labelled_messages"])
    _, feats = duckdb_rows(sf001, reference_sql()["hash_features"])
    train = sorted(mid for mid, split, *_ in msgs if split == "train")
    y = {mid: (1.0 if label == "spam" else -1.0) for mid, split, _, _, _, label in msgs if split == "train"}
    cols = sorted({f for mid, fld, f, v in feats if fld == field and mid in y})
    col = {f: j for j, f in enumerate(cols)}
    row = {mid: i for i, mid in enumerate(train)}
    x = np.zeros((len(train), len(cols)))
    for mid, fld, f, v in feats:
        if fld == field and mid in y:
            x[row[mid], col[f]] = v
    return x, np.array([y[m] for m in train]), cols


@pytest.mark.parametrize("rule,field", [("perceptron", "subject"), ("sgd", "body")])
def test_minibatch_linear_models_match_numpy(spark, sf001, rule, field):
    from streamlearn.plans import classifiers

    x, y, cols = _dense_problem(sf001, field)
    n = len(y)
    w, b = np.zeros(x.shape[1]), 0.0
    for step in range(1, 6):
        margin = y * (x @ w + b)
        if rule == "perceptron":
            active = margin <= 0
            w = w + (y[active] @ x[active]) / n
            b = b + y[active].sum() / n
        else:
            eta = 1.0 / (1e-4 * (1000 + step - 1))
            active = margin <= 1
            w = (1 - eta * 1e-4) * w + eta * (y[active] @ x[active]) / n
            b = b + eta * y[active].sum() / n
    job = classifiers.perceptron_minibatch_train if rule == "perceptron" else classifiers.sgd_minibatch_train
    got = {r.feature: r.weight for r in job(spark, sf001).collect()}
    want = {f: w[j] for j, f in enumerate(cols) if w[j] != 0}
    assert got.pop(None) == pytest.approx(b, rel=1e-9, abs=1e-12)
    assert set(got) == set(want)
    for f, v in want.items():
        assert got[f] == pytest.approx(v, rel=1e-6, abs=1e-12)


def _python_envelopes(sf001):
    rows = duckdb.sql(f"SELECT env_id, topic, seq, value FROM '{sf001}/envelopes.parquet'").fetchall()
    return {env_id: (topic, seq, value) for env_id, topic, seq, value in rows}


def _python_reason(value):
    try:
        obj = json.loads(value)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    arrays = [obj.get(f) for f in ("feature0", "feature1", "feature2")]
    if not all(isinstance(a, list) for a in arrays):
        return "missing_array", obj
    lengths = {len(a) for a in arrays}
    if isinstance(obj.get("ids"), list):
        lengths.add(len(obj["ids"]))
    return ("length_mismatch" if len(lengths) > 1 else None), obj


def test_malformed_envelopes_match_python_json(spark, sf001):
    from streamlearn.plans import ingest as ingest_jobs

    want = {}
    for env_id, (topic, seq, value) in _python_envelopes(sf001).items():
        reason, _ = _python_reason(value)
        if reason:
            want[env_id] = (topic, seq, reason, len(value))
    got = {r.env_id: (r.topic, r.seq, r.reason, r.n_chars) for r in ingest_jobs.malformed_envelopes(spark, sf001).collect()}
    assert got == want


def test_csv_envelopes_round_trip_to_ingested_records(spark, sf001):
    records = defaultdict(list)
    for r in ingest.ingest_csv_files(spark, sf001).collect():
        records[r.file_id].append((r.record_no, (r.feature0, r.feature1, r.feature2)))
    rebuilt = defaultdict(list)
    for e in sorted(replay.replay_csv_as_envelopes(spark, sf001).collect(), key=lambda e: (e.file_id, e.batch_no)):
        value = json.loads(e.envelope)
        assert len(value["feature0"]) == e.n_records <= 100
        rebuilt[e.file_id].extend(zip(value["feature0"], value["feature1"], value["feature2"]))
    assert {f: [v for _, v in sorted(rows)] for f, rows in records.items()} == dict(rebuilt)


@pytest.mark.parametrize("kind", ["pixel", "sprite"])
def test_image_envelopes_round_trip_to_shards(spark, sf001, kind):
    if kind == "pixel":
        env_rows = replay.replay_pixel_shards_as_envelopes(spark, sf001).collect()
        shards = {r.shard_id: (r.data, r.labels) for r in spark.read.parquet(f"{sf001}/pixel_shards.parquet").collect()}
    else:
        env_rows = replay.replay_sprite_shards_as_envelopes(spark, sf001).collect()
        shards = {r.shard_id: (r.img, r.label) for r in spark.read.parquet(f"{sf001}/sprite_shards.parquet").collect()}
    got = {}
    for e in env_rows:
        value = json.loads(e.envelope)
        assert len(value) == e.n_records
        for key, rec in value.items():
            got[(e.shard_id, e.batch_no * 100 + int(key))] = rec
    want = {}
    for sid, (data, labels) in shards.items():
        data, labels = data or [], labels or []
        for pos in range(max(len(data), len(labels))):
            image = data[pos] if pos < len(data) else None
            label = labels[pos] if pos < len(labels) else None
            if kind == "pixel":
                rec = {f"feature{i}": (image[i] if image is not None and i < len(image) else None) for i in range(48)}
                rec["label"] = label
            else:
                rec = {"img": image, "label": label}
            want[(sid, pos)] = rec
    assert got == want


def test_murmur_features_match_python_hashing(spark, sf001):
    from streamlearn.functions.hashing import murmur3_32

    _, rows = duckdb_rows(sf001, reference_sql()["clean_tokens"])
    want = {}
    for mid, subject, body in rows:
        for field, tokens in (("subject", subject), ("body", body)):
            sums = defaultdict(int)
            for t in tokens:
                h = int(murmur3_32([t.encode("utf-8")])[0])
                sums[abs(h) % 2**20] += 1 if h >= 0 else -1
            sums = {f: s for f, s in sums.items() if s != 0}
            norm = sum(s * s for s in sums.values()) ** 0.5
            for f, s in sums.items():
                want[(mid, field, f)] = s / norm
    got = {(r.msg_id, r.field, r.feature): r.value for r in features.murmur_hash_features(spark, sf001).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(v, rel=1e-12) for k, v in want.items())
