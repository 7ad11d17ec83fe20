"""Periodic runs against a plain search for every period."""

from __future__ import annotations

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import SparkSession

from streamlearn.llm.periodic_runs import find_runs, periodic_runs
from streamlearn.llm.words import mix
from tests.llm.odd_documents import no_documents, odd_documents


def plain_runs(words: list, least_words: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(least_words, 2 * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def found_in(texts: list[list[int]], least_words: int) -> list[tuple[int, int, int]]:
    hashes = mix(np.array([word + 1 for text in texts for word in text], np.uint64))
    runs = find_runs(hashes, np.cumsum([0, *map(len, texts)]), least_words)
    return sorted(zip(runs.start.tolist(), runs.length.tolist(), runs.period.tolist()))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(st.lists(st.integers(0, 2), max_size=25), st.integers(1, 6), st.lists(st.integers(0, 2), max_size=5)), max_size=5),
    st.sampled_from([1, 4, 12]),
)
def test_runs_of_repetitive_texts(parts: list, least_words: int) -> None:
    texts = [part * times + rest for part, times, rest in parts]
    starts = np.cumsum([0, *map(len, texts)]).tolist()
    want = [(start + s, length, p) for start, text in zip(starts, texts) for s, length, p in plain_runs(text, least_words)]
    assert found_in(texts, least_words) == sorted(want)


def test_sequences_known_for_their_runs() -> None:
    fibonacci, following = [0], [0, 1]
    while len(following) < 400:
        fibonacci, following = following, following + fibonacci
    thue_morse = [i.bit_count() % 2 for i in range(4096)]
    assert found_in([following], 2) == plain_runs(following, 2)
    # Thue-Morse has no stretch of more than two periods.
    assert all(length == 2 * period for _, length, period in found_in([thue_morse], 2))


def test_documents(spark: SparkSession) -> None:
    docs = odd_documents(spark)
    rows = {row.doc_id: row for row in periodic_runs(docs).collect()}
    assert periodic_runs(docs).count() == docs.count()
    for doc in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", doc.text or "")
        runs = plain_runs(words, 12)
        row = rows[doc.doc_id]
        assert (row.n_words, [tuple(run) for run in row.runs], row.text) == (len(words), runs, collapsed(words, runs))
    assert [tuple(run) for run in rows[9].runs] == [(0, 40, 1)]
    assert periodic_runs(no_documents(spark)).collect() == []
