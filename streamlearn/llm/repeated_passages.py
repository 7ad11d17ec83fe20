"""Passages that repeat an earlier document.

A run of words is removed where another document with a smaller id has the same
run. Every run would have to meet all equal ones, and there are as many runs as
words, so the work is done twice at different grain. First only the runs'
winnowed fingerprints are exchanged, one for about five runs. Equal runs have
equal fingerprints, so only runs whose fingerprint occurs in several documents
are exchanged themselves.

Hashes travel in arrays, one per task and hash range. Of equal hashes in one
chunk of documents a single one travels, and the others are settled at once, so
a passage that a third of all documents share doesn't fill one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlearn.llm.words import Words, chunks, mix

GRAM_WORDS = 5
RANGE_BYTES = 64_000_000
"""Text whose hashes one task compares."""
_SENT = "part int, settled boolean, ids binary, hashes binary"
_SENT_TYPES = pa.schema([("part", pa.int32()), ("settled", pa.bool_()), ("ids", pa.binary()), ("hashes", pa.binary())])


def _distinct(ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs, ordered by hash and then by id."""
    order = np.lexsort((ids, hashes))
    ids, hashes = ids[order], hashes[order]
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (hashes[1:] != hashes[:-1])
    return ids[new], hashes[new]


def _compare(ids: np.ndarray, hashes: np.ndarray, first_too: bool) -> tuple[np.ndarray, np.ndarray]:
    """For ordered pairs: which hashes an earlier id has too, and which are the first of their hash.

    With ``first_too`` the first id counts as repeated if another follows.
    """
    first = np.ones(len(ids), bool)
    first[1:] = hashes[1:] != hashes[:-1]
    repeated = ~first
    if first_too and len(ids):
        repeated[:-1] |= ~first[1:]
    return repeated, first


def _by_part(ids: np.ndarray, hashes: np.ndarray, settled: bool, parts: int) -> Iterator[dict]:
    part = (hashes >> np.uint64(32)) % np.uint64(parts) if not settled else mix(ids.view(np.uint64)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
    for k in np.flatnonzero(np.diff(bounds)):
        own = order[bounds[k] : bounds[k + 1]]
        yield {"part": int(k), "settled": settled, "ids": ids[own].tobytes(), "hashes": hashes[own].tobytes()}


def _send(ids: np.ndarray, hashes: np.ndarray, first_too: bool, parts: int) -> pa.RecordBatch:
    ids, hashes = _distinct(ids, hashes)
    repeated, first = _compare(ids, hashes, first_too)
    rows = [*_by_part(ids[first], hashes[first], False, parts), *_by_part(ids[repeated], hashes[repeated], True, parts)]
    return pa.RecordBatch.from_pylist(rows, _SENT_TYPES)


def _met(first_too: bool, parts: int):
    """Compare all hashes of one range; returns the repeated ones by range of documents."""

    def run(table: pa.Table) -> pa.Table:
        settled = np.array(table["settled"].to_pylist(), bool)
        ids = [np.frombuffer(x, np.int64) for x in table["ids"].to_pylist()]
        hashes = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
        none = np.zeros(0, np.int64)
        pick = lambda arrays, which: np.concatenate([none.view(arrays[0].dtype), *(a for a, s in zip(arrays, settled, strict=True) if s == which)])
        open_ids, open_hashes = _distinct(pick(ids, False), pick(hashes, False))
        repeated, _ = _compare(open_ids, open_hashes, first_too)
        all_ids = np.concatenate([open_ids[repeated], pick(ids, True)])
        all_hashes = np.concatenate([open_hashes[repeated], pick(hashes, True)])
        return pa.Table.from_pylist([*_by_part(all_ids, all_hashes, True, parts)], _SENT_TYPES)

    return run


def _by_document(table: pa.Table) -> pa.Table:
    """All hashes found for the documents of one range, one row per document."""
    ids = np.frombuffer(b"".join(table["ids"].to_pylist()), np.int64)
    hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint64)
    order = np.argsort(ids, kind="stable")
    docs, starts = np.unique(ids[order], return_index=True)
    lists = [x.tobytes() for x in np.split(hashes[order], starts[1:])]
    return pa.table({"id": pa.array(docs), "hashes": pa.array(lists, pa.binary())})


def _listed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and hashes of a column of hash lists."""
    lists = [np.frombuffer(x or b"", np.uint64) for x in column.to_pylist()]
    return np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.concatenate([np.zeros(0, np.uint64), *lists])


def _in_own_list(rows: np.ndarray, hashes: np.ndarray, column: pa.Array) -> np.ndarray:
    """Whether each hash stands in the list of its own row."""
    list_rows, listed = _listed(column)
    keyed = lambda r, h: h ^ mix(r.astype(np.uint64) + np.uint64(1))
    return np.isin(keyed(rows, hashes), keyed(list_rows, listed))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = 13) -> DataFrame:
    """Every text without the passages that a document with a smaller id has too.

    A word is removed if it stands in a run of ``window_words`` words that also
    occurs in a document with a smaller id, whether or not that one keeps it.
    Words are separated by ASCII white space and compared as they are. Returns
    one row per input row: the id (an integer), ``n_words``, ``n_removed`` and
    ``text``, the words that stay with one space between them. Null, empty and
    shorter texts lose nothing. Rows that repeat an id are one document: none
    loses what only they share. A null id comes before all others. Other columns
    of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // RANGE_BYTES) + 1
    number = lambda column: column.fill_null(np.iinfo(np.int64).min).to_numpy()

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = Words(chunk.column(1))
            at, hashes = words.fingerprints(window_words, GRAM_WORDS)
            change = np.ones(len(at), bool)
            change[1:] = hashes[1:] != hashes[:-1]
            change[np.searchsorted(at, words.offsets[:-1][words.counts >= window_words])] = True
            at, hashes = at[change], hashes[change]
            yield _send(number(chunk.column(0))[words.text_of_word()[at]], hashes, True, parts)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = Words(chunk.column(1))
            at, hashes = words.windows(window_words)
            rows = words.text_of_word()[at]
            near = _in_own_list(rows, words.fingerprints(window_words, GRAM_WORDS)[1], chunk.column(2))
            yield _send(number(chunk.column(0))[rows[near]], hashes[near], False, parts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = Words(chunk.column(1))
            at, hashes = words.windows(window_words)
            found = at[_in_own_list(words.text_of_word()[at], hashes, chunk.column(2))]
            cover = np.zeros(len(words.hashes) + window_words + 1, np.int64)
            np.add.at(cover, found, 1)
            np.add.at(cover, found + window_words, -1)
            keep = np.cumsum(cover)[: len(words.hashes)] == 0
            kept = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
            yield pa.record_batch(
                {
                    "id": chunk.column(0),
                    "n_words": pa.array(words.counts),
                    "n_removed": pa.array(words.counts - np.diff(kept)),
                    "text": words.joined(keep),
                }
            )

    def listed(sent: DataFrame, first_too: bool) -> DataFrame:
        found = sent.groupBy("part").applyInArrow(_met(first_too, parts), _SENT)
        found = found.groupBy("part").applyInArrow(_by_document, "id long, hashes binary")
        return found.withColumn("id", F.nullif("id", F.lit(np.iinfo(np.int64).min)))

    def with_lists(lists: DataFrame, how: str) -> DataFrame:
        lists = lists.withColumnRenamed("id", "list_id")
        return texts.join(lists, F.col("id").eqNullSafe(F.col("list_id")), how).select("id", "text", "hashes")

    shared = listed(texts.mapInArrow(prints, _SENT), True)
    repeated = listed(with_lists(shared, "inner").mapInArrow(runs, _SENT), False)
    done = with_lists(repeated, "left").mapInArrow(cut, "id long, n_words long, n_removed long, text string")
    return done.withColumnRenamed("id", id_col)
