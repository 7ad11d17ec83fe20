"""Periodic runs: stretches of words that repeat themselves with a fixed period.

A square is a stretch of words that stands twice in a row. Squares are caught
while words are appended: each completed block of a power of two words is a
catcher, and with every appended word the equally long suffix of the text is
compared with the two catchers that lie one period behind it. Catchers of 2^k
words see the periods from 2^(k+1)-1 to 2^(k+2)-2, so a word costs two
comparisons for each power of two. Squares of one period that touch merge into
one run. The words of many texts are appended together, as NumPy arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlearn.llm.words import Words, chunks, mix

LEAST_WORDS = 12
_SECOND_HALF = np.uint64(0x9FB21C651E98DF25)


@dataclass
class Runs:
    """Runs by first word (counted over all texts), length and smallest period."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def find_runs(words: np.ndarray, offsets: np.ndarray, least_words: int = LEAST_WORDS) -> Runs:
    """All runs of at least ``least_words`` words and two periods.

    ``words`` holds a hash for each word and ``offsets[i]:offsets[i + 1]`` are the
    positions of text i. Runs are sorted by start, then period.
    """
    counts = np.diff(offsets)
    first, last = (np.repeat(ends, counts) for ends in (offsets[:-1], offsets[1:]))
    blocks, found = [words], []
    longest = int(counts.max(initial=0))
    while longest >= 2 * ((2 << (len(blocks) - 1)) - 1):
        size = 1 << (len(blocks) - 1)
        suffixes = np.flatnonzero(last[: len(blocks[-1])] - np.arange(len(blocks[-1])) >= size)
        suffixes = suffixes[suffixes - first[suffixes] >= 2 * size - 1]
        for further in (0, size):
            catcher = (suffixes - 2 * size + 1) // size * size - further
            caught = (catcher >= first[suffixes]) & (blocks[-1][catcher] == blocks[-1][suffixes])
            found.append(_merged(suffixes[caught], catcher[caught], blocks, first, last, least_words))
        half = blocks[-1]
        blocks.append(mix(half[:-size] * _SECOND_HALF + half[size:]) if len(half) > size else half[:0])
    start, stop, period = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
    # Multiples of a run's period were caught too: the same stretch, with a greater period.
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    start, length, period = start[new], (stop - start)[new], period[new]
    order = np.lexsort((period, start))
    return Runs(start[order], length[order], period[order])


def _merged(
    suffix: np.ndarray, catcher: np.ndarray, blocks: list[np.ndarray], first: np.ndarray, last: np.ndarray, least_words: int
) -> np.ndarray:
    """Start, end and period of the stretches that the caught squares make up.

    Neighbouring catchers that were met at the same distance belong together.
    Beyond the outer ones fewer words than a block can match, and ever smaller
    blocks tell how many.
    """
    size = 1 << (len(blocks) - 1)
    met = np.zeros(len(first) + 2 * size, bool)
    met[suffix] = True
    head, tail = ~met[suffix - size], ~met[suffix + size]
    by_chain = lambda at: at[np.lexsort((suffix[at], suffix[at] % size))]
    head, tail = by_chain(np.flatnonzero(head)), by_chain(np.flatnonzero(tail))
    period, left, right = suffix[head] - catcher[head], suffix[head], suffix[tail] + size
    enough = right - left + 2 * (size - 1) + period >= np.maximum(2 * period, least_words)
    period, left, right = period[enough], left[enough], right[enough]
    begin, end = first[left] + period, last[left]
    for level in range(len(blocks) - 2, -1, -1):
        step, hashes = 1 << level, blocks[level]
        at = np.maximum(left - step, begin)
        left = np.where((left - step >= begin) & (hashes[at] == hashes[at - period]), at, left)
        at = np.minimum(right, end - step)
        right = np.where((right + step <= end) & (hashes[at] == hashes[at - period]), right + step, right)
    start = left - period
    enough = right - start >= np.maximum(2 * period, least_words)
    return np.stack([start, right, period])[:, enough]


def periodic_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS
) -> DataFrame:
    """The periodic runs of every text, and the text with each run cut to one period.

    Words are separated by ASCII white space. A run is a stretch of at least
    ``least_words`` words and two periods that can't be extended; runs may
    overlap. Returns one row per input row: the id, ``n_words``, ``runs`` (start
    word, length and smallest period, sorted by start, then period) and ``text``,
    the words that are in no run or in the first period of each run that holds
    them, with one space between them. Null, empty and blank texts have no words
    and no runs. Repeated rows stay; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = Words(chunk.column(1))
            runs = find_runs(words.hashes, words.offsets, least_words)
            repeats = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(repeats, runs.start + runs.period, 1)
            np.add.at(repeats, runs.start + runs.length, -1)
            text = np.searchsorted(words.offsets, runs.start, "right") - 1
            columns = (runs.start - words.offsets[text], runs.length, runs.period)
            spans = pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["start", "length", "period"])
            bounds = np.searchsorted(runs.start, words.offsets).astype(np.int32)
            yield pa.record_batch(
                {
                    id_col: chunk.column(0),
                    "n_words": pa.array(words.counts.astype(np.int64)),
                    "runs": pa.ListArray.from_arrays(pa.array(bounds), spans),
                    "text": words.joined(np.cumsum(repeats)[:-1] == 0),
                }
            )

    texts = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    spans = "array<struct<start: long, length: long, period: long>>"
    return texts.mapInArrow(run, f"`{id_col}` {kind}, n_words long, runs {spans}, text string")
