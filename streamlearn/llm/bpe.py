"""Byte-pair encoding and decoding with a public tokenizer's vocabulary.

The usual encoder applies merges one at a time. Here an Aho-Corasick automaton
finds all tokens inside a word in one pass, and the encoder takes the longest
ones, going back where two neighbours could not have come from the merges. Each
prefix of a word has one valid encoding, so no position is tried twice and the
work is linear in the word's length.

Supported are vocabulary files of the ``tokenizers`` library with end-of-word
tokens, byte-level symbols and no decoder: text is put in composed form and
lower case, and white space only separates words.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_END = "\ue000"
CACHED_WORDS = 250_000
CACHED_PAIRS = 1_000_000
_SPLITS_ONLY_IN_PYTHON = regex.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the characters
    from U+0100 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class Cache(dict):
    """A function's results by argument, forgotten when there are too many."""

    def __init__(self, function, most: int) -> None:
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        self[key] = value = self.function(key)
        return value


def once_per_worker(shared: Broadcast, build: Callable):
    """What ``build`` makes of a broadcast value, kept for the later tasks of the same Python worker."""
    if not hasattr(shared, "built"):
        shared.built = build(shared.value)
    return shared.built


class WordEncoder(dict):
    """Maps a word between white space to its token ids, as little-endian bytes."""

    def __init__(self, config: dict) -> None:
        super().__init__()
        model = config["model"]
        end = model["end_of_word_suffix"]
        own = lambda token: token.removesuffix(end) + WORD_END if token.endswith(end) else token
        self.ids = {own(token): i for token, i in model["vocab"].items()}
        self.pieces = regex.compile(config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.symbols = dict(enumerate(byte_symbols()))
        self.specials = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b = self.ids[left], self.ids[own(right)]
            self.merge_rank[a, b] = rank
            self.parts.setdefault(self.ids[left + own(right)], (a, b, rank))
        self.edges = Cache(self.edge, len(self.ids) * 2)
        self.automaton = ahocorasick.Automaton()
        self.longest = max(map(len, self.ids))
        for token, i in self.ids.items():
            self.automaton.add_word(token, (i, len(token)))
        self.automaton.make_automaton()
        self.piece_ids = Cache(self.encode_piece, CACHED_WORDS)
        self.compatible: dict[tuple[int, int], bool] = {}

    def edge(self, at: tuple[int, int]) -> list[tuple[int, float]]:
        """Tokens that stand at one side of a token while it is merged, each with the rank that ends it.

        ``at`` is the token and its side, 0 for left and 1 for right.
        """
        token, side = at
        found, until = [(token, float("inf"))], 0
        while token in self.parts:
            until = self.parts[token][2]
            token = self.parts[token][side]
            found.append((token, until))
        return found

    def fits(self, left: int, right: int) -> bool:
        """Whether the merges leave these two tokens side by side.

        They don't if some merge across the border comes before the merges that
        use up its two parts. Of equal merges that overlap the left one is first.
        """
        known = self.compatible.get((left, right))
        if known is not None:
            return known
        if len(self.compatible) >= CACHED_PAIRS:
            self.compatible.clear()
        rank = self.merge_rank
        fits = not any(
            (across := rank.get((a, b))) is not None and across < a_until and across <= b_until
            for a, a_until in self.edges[left, 1]
            for b, b_until in self.edges[right, 0]
        )
        self.compatible[left, right] = fits
        return fits

    def encode_piece(self, piece: str) -> bytes:
        return np.array(self.piece_tokens(piece), "<u4").tobytes()

    def piece_tokens(self, piece: str) -> list[int]:
        """Token ids of one piece: letters, a digit or marks."""
        text = (piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(self.symbols)) + WORD_END
        matches = [match for _, match in self.automaton.iter_long(text)]
        longest = [token for token, _ in matches]
        if sum([length for _, length in matches]) == len(text) and all(map(self.fits, longest, longest[1:])):
            return longest
        return self.backtrack(text)

    def backtrack(self, text: str) -> list[int]:
        """Token ids where taking the longest token each time goes wrong."""
        ids, fits = self.ids, self.fits
        most = lambda at: self.automaton.longest_prefix(text[at : at + self.longest])
        at, length, taken, closed = 0, most(0), [], set()
        while at < len(text):
            while length:
                token = ids.get(text[at : at + length])
                if token is not None and at + length not in closed and (not taken or fits(taken[-1][0], token)):
                    taken.append((token, at, length))
                    at += length
                    length = most(at)
                    break
                length -= 1
            else:
                closed.add(at)
                _, at, length = taken.pop()
                length -= 1
        return [token for token, _, _ in taken]

    def __missing__(self, word: str) -> bytes:
        plain = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
        if len(self) >= CACHED_WORDS:
            self.clear()
        # Letters alone are one piece.
        pieces = (plain,) if plain.isalpha() else self.pieces.findall(plain)
        self[word] = out = b"".join(map(self.piece_ids.__getitem__, pieces))
        return out

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        if self.special_split and self.special_split.search(text):
            return b"".join(
                np.array([self.specials[part]], "<u4").tobytes() if part in self.specials else self.encode_plain(part)
                for part in self.special_split.split(text)
            )
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        words = regex.split(r"\s+", text) if _SPLITS_ONLY_IN_PYTHON.search(text) else text.split()
        return b"".join(map(self.__getitem__, words))


class TokenTable:
    """All token strings in one byte array, with the offset of each."""

    def __init__(self, config: dict) -> None:
        strings = {i: token for token, i in config["model"]["vocab"].items()}
        strings |= {t["id"]: t["content"] for t in config["added_tokens"]}
        encoded = [(strings.get(i, "") + " ").encode() for i in range(max(strings) + 1)]
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in encoded])])
        self.data = np.frombuffer(b"".join(encoded), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of the tokens, with a space between two."""
        if not len(ids):
            return b""
        sizes = self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(sizes)
        source = np.arange(ends[-1]) + np.repeat(self.offsets[ids] - (ends - sizes), sizes)
        return self.data[source[:-1]].tobytes()


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text.

    ``tokenizer`` is the content of a vocabulary file. Returns one row per input
    row with the id and ``tokens`` (array of int). Null, empty and blank texts
    have no tokens. The special tokens' own strings become special tokens. Other
    columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once_per_worker(shared, lambda content: WordEncoder(json.loads(content)))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [encoder.encode(text or "") for text in part.column(1).to_pylist()]
                offsets = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
                ids = pa.array(np.frombuffer(b"".join(found), np.int32))
                yield pa.record_batch({id_col: part.column(0), "tokens": pa.ListArray.from_arrays(pa.array(offsets), ids)})

    texts = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, tokens array<int>")


def decode(encoded: DataFrame, tokenizer: str, tokens_col: str = "tokens") -> DataFrame:
    """Add ``decoded``, the text of each row's tokens; null tokens give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)
    column = encoded.columns.index(tokens_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = once_per_worker(shared, lambda content: TokenTable(json.loads(content)))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [table.decode(ids) for ids in token_arrays(part.column(column))]
                decoded = pa.array([text.decode() for text in texts], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], [*part.schema.names, "decoded"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{types}, decoded string")


def token_arrays(column: pa.ListArray) -> list[np.ndarray]:
    """The token ids of each row; null is no tokens."""
    offsets, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
    return [values[i:j] for i, j in zip(offsets[:-1], offsets[1:], strict=True)]
