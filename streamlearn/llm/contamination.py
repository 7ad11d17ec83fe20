"""Passages of benchmark items inside documents, found by winnowing.

Of every run of ``window_words`` words, winnowing keeps the smallest hash of
the k-word grams in it as the run's fingerprint. Two texts that share such a run
share its fingerprint, whatever stands around it, so no shared run is missed. A
fingerprint that a document and an item have in common is then extended to the
whole run and the runs that follow. Items shorter than a run are looked for whole.

The items are handled in blocks of bounded size. Documents stream past each
block in turn and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlearn.llm.words import LETTERS_DIGITS, LOWER_ASCII, Words, chunks

GRAM_WORDS = 5
BLOCK_CHARS = 8_000_000
_FOUND = "n_words long, hits array<struct<start: int, stop: int>>, items array<string>"
_HITS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))


class ItemBlock:
    """Fingerprints and runs of some benchmark items."""

    def __init__(self, ids: list[str], texts: list[str], window_words: int) -> None:
        words = Words(pa.array(texts, pa.string()), LETTERS_DIGITS, LOWER_ASCII)
        self.ids, self.window_words = ids, window_words
        counts = words.counts
        self.fingerprints = np.unique(words.fingerprints(window_words, GRAM_WORDS)[1])
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.fingerprints & np.uint64((1 << 20) - 1)] = True
        self.runs: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for n in {*np.minimum(counts[counts > 0], window_words).tolist()}:
            at, hashes = words.windows(n)
            item = words.text_of_word()[at]
            full = (counts[item] == n) if n < window_words else np.ones(len(at), bool)
            order = np.argsort(hashes[full], kind="stable")
            self.runs[n] = hashes[full][order], item[full][order]

    def candidates(self, words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Runs of n words in the documents that may occur in an item."""
        at, hashes = words.windows(n)
        if n == self.window_words:
            _, prints = words.fingerprints(n, GRAM_WORDS)
            near = np.flatnonzero(self.maybe[prints & np.uint64((1 << 20) - 1)])
            near = near[np.isin(prints[near], self.fingerprints)]
            return at[near], hashes[near]
        return at, hashes

    def matches(self, words: Words) -> Iterator[tuple[int, int, list[str]]]:
        """First word, end and items of every run that occurs in an item."""
        for n, (known, item) in self.runs.items():
            at, hashes = self.candidates(words, n)
            low, high = np.searchsorted(known, hashes), np.searchsorted(known, hashes, "right")
            for k in np.flatnonzero(low < high):
                yield int(at[k]), int(at[k]) + n, [self.ids[i] for i in item[low[k] : high[k]]]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join spans that overlap or touch."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(stop, out[-1][1])
        else:
            out.append((start, stop))
    return out


def _mark(items: ItemBlock):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = Words(chunk.column(1), LETTERS_DIGITS, LOWER_ASCII)
            hits, found = chunk.column(3).to_pylist(), chunk.column(4).to_pylist()
            for start, stop, ids in items.matches(words):
                row = int(np.searchsorted(words.offsets, start, "right")) - 1
                first = int(words.offsets[row])
                hits[row].append({"start": start - first, "stop": stop - first})
                found[row].extend(ids)
            spans = [[{"start": a, "stop": b} for a, b in merged([(h["start"], h["stop"]) for h in row])] if row else row for row in hits]
            ids = [sorted(set(row)) if row else row for row in found]
            arrays = [chunk.column(0), chunk.column(1), pa.array(words.counts.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array(spans, _HITS), pa.array(ids, pa.list_(pa.string()))], chunk.schema.names
            )

    return run


def _blocks(items: DataFrame, window_words: int) -> Iterator[ItemBlock]:
    """Read the items in blocks of at most ``BLOCK_CHARS`` characters, or one longer item."""
    ids, texts, size = [], [], 0
    for row in items.toLocalIterator():
        if texts and size + len(row.text) > BLOCK_CHARS:
            yield ItemBlock(ids, texts, window_words)
            ids, texts, size = [], [], 0
        ids.append(row.id)
        texts.append(row.text)
        size += len(row.text)
    if texts:
        yield ItemBlock(ids, texts, window_words)


def contaminated_passages(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = 10,
) -> DataFrame:
    """Spans of each document that also stand in a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, in lower case. A
    span is hit when ``window_words`` consecutive words, or a whole shorter item,
    stand in both texts. Returns one row per input row: the id, ``n_words``,
    ``hits`` (disjoint spans of word numbers, end excluded) and ``items`` (sorted
    distinct item ids as strings). Null texts and texts without words have no
    hits; an item without words is found nowhere and a null item id is reported
    as an empty string. Other columns are not read.
    """
    items = items.select(
        F.coalesce(F.col(item_id_col).cast("string"), F.lit("")).alias("id"), F.col(item_text_col).alias("text")
    ).where("text is not null")
    found = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).cast("string").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start: int, stop: int>>)").alias("hits"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, text string, {_FOUND}"
    empty = ItemBlock([], [], window_words)
    for block in [*_blocks(items, window_words)] or [empty]:
        found = found.mapInArrow(_mark(block), schema)
    return found.select(F.col("id").alias(id_col), "n_words", "hits", "items")
