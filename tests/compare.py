"""Comparing Spark results with DuckDB reference results."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "messages", "envelopes", "csv_files", "pixel_shards", "sprite_shards",
    "model_versions", "model_weights", "metric_logs", "stop_words",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return ("f", v)
    if v is not None and type(v).__name__ == "Decimal":
        return ("f", float(v))
    return v


def _split(row):
    """(exact part, float part) of a normalised row."""
    exact, floats = [], []
    for v in row:
        if isinstance(v, tuple) and len(v) == 2 and v[0] == "f":
            floats.append(v[1])
        else:
            exact.append(v)
    return tuple(exact), floats


def _close(a: float, b: float) -> bool:
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)


def assert_same_rows(spark_rows: list[tuple], ref_rows: list[tuple]) -> None:
    """Multiset equality; doubles compared with a small tolerance."""
    left = sorted((_split(_norm(r)) for r in spark_rows), key=lambda x: repr(x[0]))
    right = sorted((_split(_norm(r)) for r in ref_rows), key=lambda x: repr(x[0]))
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    assert Counter(k for k, _ in left) == Counter(k for k, _ in right), _diff(left, right)
    # Rows with equal exact parts are matched by their sorted float parts.
    by_key_l, by_key_r = {}, {}
    for k, f in left:
        by_key_l.setdefault(k, []).append(f)
    for k, f in right:
        by_key_r.setdefault(k, []).append(f)
    for k, fs in by_key_l.items():
        a = sorted(fs, key=lambda x: [(-1e308 if (v is None or math.isnan(v)) else v) for v in x])
        b = sorted(by_key_r[k], key=lambda x: [(-1e308 if (v is None or math.isnan(v)) else v) for v in x])
        for x, y in zip(a, b):
            assert all(_close(p, q) for p, q in zip(x, y)), f"values differ for {k!r}: {x} vs {y}"


def _diff(left, right) -> str:
    cl, cr = Counter(k for k, _ in left), Counter(k for k, _ in right)
    only_l = list((cl - cr).elements())[:5]
    only_r = list((cr - cl).elements())[:5]
    return f"only in spark: {only_l!r}\nonly in reference: {only_r!r}"
