"""Words and word windows of many texts at once, as NumPy arrays.

Spark hands each task its texts as Arrow batches. Cutting and hashing words one
by one in Python would dominate every corpus job, so a whole chunk of texts is
treated as one byte array: byte classes find the words, and prefix sums of a
polynomial give each word, and each run of n words, a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASE = 0xD1342543DE82EF95

_BYTES = np.arange(256, dtype=np.uint8)
LOWER_ASCII = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
SAME_CASE = _BYTES.copy()
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
"""Bytes of words that are cut at ASCII white space only."""
LETTERS_DIGITS = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
"""Bytes of words made of lower-case ASCII letters, digits and all non-ASCII text."""


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2^64, grown on demand."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = (_powers(b, size) for b in (self.base, self.inverse))
        return self.up[:n], self.down[:n]


_byte_powers, _window_powers = _Powers(_BASE), _Powers(_WINDOW_BASE)


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """A hash of values[start:end] for each pair, equal for equal content anywhere."""
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Words:
    """The words of consecutive texts.

    ``offsets[i]:offsets[i + 1]`` are the positions of text i's words in
    ``starts``, ``ends`` (byte positions in ``data``) and ``hashes``.
    """

    def __init__(self, texts: pa.Array, inside: np.ndarray = NOT_SPACE, fold: np.ndarray = SAME_CASE) -> None:
        bounds, self.data = text_bytes(texts)
        folded = self.data if fold is SAME_CASE else fold[self.data]
        within = inside[folded]
        edge = np.zeros(len(within) + 1, bool)
        edge[bounds] = True
        before = np.concatenate([[False], within[:-1]]) & ~edge[:-1] if len(within) else within
        after = np.concatenate([within[1:], [False]]) & ~edge[1:] if len(within) else within
        self.starts = np.flatnonzero(within & ~before)
        self.ends = np.flatnonzero(within & ~after) + 1
        self.offsets = np.searchsorted(self.starts, bounds)
        self.hashes = _range_hashes(_BYTE_VALUES[folded], self.starts, self.ends, _byte_powers)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of_word(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First-word position and hash of each run of n words within one text."""
        last = np.repeat(self.offsets[1:], self.counts)
        at = np.flatnonzero(np.arange(len(self.hashes)) + n <= last)
        return at, _range_hashes(self.hashes, at, at + n, _window_powers)

    def fingerprints(self, n: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
        """First-word position and winnowed fingerprint of each run of n words.

        The fingerprint is the smallest hash of the grams in the run, so equal
        runs have equal fingerprints and neighbouring runs mostly share theirs.
        """
        at, _ = self.windows(n)
        grams = np.zeros(len(self.hashes) + 1, np.uint64)
        first, hashes = self.windows(gram)
        grams[first] = hashes
        prints = grams[at]
        for shift in range(1, n - gram + 1):
            np.minimum(prints, grams[at + shift], out=prints)
        return at, prints

    def joined(self, keep: np.ndarray) -> pa.Array:
        """Each text's kept words with one space between them."""
        sizes = (self.ends - self.starts)[keep] + 1
        stops = np.cumsum(sizes)
        total = int(stops[-1]) if len(stops) else 0
        source = np.arange(total) + np.repeat(self.starts[keep] - (stops - sizes), sizes)
        data = np.append(self.data, np.uint8(32))[np.minimum(source, len(self.data))]
        data[stops - 1] = 32
        bounds = np.concatenate([[0], stops])[np.concatenate([[0], np.cumsum(keep)])[self.offsets]]
        raw = data.tobytes()
        return pa.array([raw[i : max(i, j - 1)].decode() for i, j in zip(bounds[:-1], bounds[1:], strict=True)], pa.string())

    def whole(self, texts: np.ndarray) -> np.ndarray:
        """Hash of the whole word sequence of each given text index."""
        return _range_hashes(self.hashes, self.offsets[texts], self.offsets[texts + 1], _window_powers)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte bounds of each text and the UTF-8 bytes of all of them; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return bounds - bounds[0], np.zeros(0, np.uint8)
    return bounds - bounds[0], np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches at row borders into pieces of about ``CHUNK_BYTES`` of text."""
    for batch in batches:
        bounds, _ = text_bytes(batch.column(batch.schema.get_field_index(text)))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(bounds, bounds[start] + CHUNK_BYTES, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop
