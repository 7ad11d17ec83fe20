"""Text measures and rule cutoffs against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import comb

from pyspark.sql import SparkSession

from streamlearn.llm.quality_rules import (
    MEASURES, allowed_rejections, apply_cutoffs, fit_cutoffs, measure_texts,
)
from tests.llm.odd_documents import no_documents, odd_documents


def plain_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    count = lambda pattern: len(re.findall(pattern, text))
    return (
        len(words), sum(map(len, words)), count(r"[#*$%&|<>]"), count(r"[!-/:-@\[-`{-~]"), count("[A-Z]"),
        len(lines), len(lines) - len(set(lines)), len(repeated),
    )


def test_measures(spark: SparkSession) -> None:
    docs = odd_documents(spark)
    rows = measure_texts(docs).collect()
    assert len(rows) == docs.count()
    texts = {doc.doc_id: doc.text for doc in docs.collect()}
    for row in rows:
        assert tuple(row[name] for name in MEASURES) == plain_measures(texts[row.doc_id]), row.doc_id
    assert measure_texts(no_documents(spark)).collect() == []


def test_allowed_rejections_are_exact() -> None:
    for good in (1, 5, 60, 300, 1000):
        for share, error in ((0.003, 0.05), (0.01, 0.001), (0.2, 0.01)):
            reached, most = 0.0, -1
            for k in range(good + 1):
                reached += comb(good, k) * share**k * (1 - share) ** (good - k)
                if reached > error:
                    break
                most = k
            assert allowed_rejections(good, share, error) == most
    assert allowed_rejections(0, 0.1, 0.1) == -1


def test_cutoffs_spare_good_texts_of_every_stratum(spark: SparkSession) -> None:
    """Made-up measures: bad texts are full of symbols; one stratum's good texts have many too."""
    draw = random.Random(1)
    rows = []
    for stratum, usual, size in ((1, 0, 6000), (2, 60, 6000), (None, 0, 6000), (3, 0, 20)):
        for i in range(size):
            label = 0 if i % 10 == 0 else 1 if i % 10 < 9 else None
            symbols = draw.randint(30, 200) if label == 0 else draw.randint(usual, usual + 5)
            rows.append((i, stratum, label, 100, 500, symbols, 0, 0, 1, 0, 0))
    measured = spark.createDataFrame(rows, "id long, kind int, good int, " + ", ".join(f"{name} long" for name in MEASURES))
    cutoffs = fit_cutoffs(measured, "good", "kind")
    judged = apply_cutoffs(measured, cutoffs, "kind")
    assert judged.count() == len(rows)
    found = {}
    for row in judged.collect():
        found.setdefault((row.kind, row.good), []).append(bool(row.failed_rules))
    share = {key: sum(failed) / len(failed) for key, failed in found.items()}
    assert share[1, 0] == share[None, 0] == 1 and 0.7 < share[2, 0] < 1
    assert all(share[kind, 1] < 0.02 for kind in (1, 2, None))
    # Twenty texts can't prove anything, so nothing is rejected.
    assert share[3, 0] == 0
    assert {row.rule for row in cutoffs.collect()} == {"symbols"}


def test_without_labels_nothing_is_rejected(spark: SparkSession) -> None:
    measured = measure_texts(odd_documents(spark), keep=("doc_id", "lang", "n"))
    cutoffs = fit_cutoffs(measured.where("doc_id < 0"), "n", "lang")
    assert cutoffs.collect() == []
    assert all(row.failed_rules == [] for row in apply_cutoffs(measured, cutoffs, "lang").collect())
