"""Which tokens of two tokenizers stand for the same text.

Both tokenizers encode whole texts. Where the tokens of both end at the same byte
and the next ones both start with a space, the text is cut; what lies between two
cuts is a window, mostly a word. The same windows occur again and again, so
documents are put together in blocks, where a window is looked up by its token ids
and each different one is aligned once. Corpus-wide counts of linked tokens then
need one row for each block and pair of ids, and no task needs the counts of the
whole corpus.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlearn.llm.bpe import byte_symbols, once_per_worker
from streamlearn.llm.words import chunks
from streamlearn.session import materialize, new_work_path

BLOCK_BYTES = 2 << 20
ROWS_PER_BATCH = 200
B_SIDE = 1 << 31

# How byte-level vocabularies cut a text before merging.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast encoder fails on white space of a million characters.
_MUCH_SPACE = regex.compile(r"\s{10000}")


class ByteTokens:
    """A byte-level BPE vocabulary of the ``tokenizers`` library; special tokens' strings are plain text."""

    def __init__(self, vocabulary: str) -> None:
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        config = json.loads(vocabulary)
        special = {token["content"] for token in config["added_tokens"]}
        ids = {bytes(map(byte_of.get, token)): i for token, i in config["model"]["vocab"].items() if token not in special}
        self.ids, self.vocabulary = ids, vocabulary
        self.bytes = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.bytes[i] = token

    @cached_property
    def fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=self.ids, special_tokens={})

    @cached_property
    def plain(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self.vocabulary)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encode_text(" " + text) for text in texts]

    def encode_text(self, text: str) -> list[int]:
        if len(text) > 10_000 and _MUCH_SPACE.search(text):
            return self.plain.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class PieceTokens:
    """A ``sentencepiece`` model that puts a space before the text."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = [self.bytes_of(i) for i in range(self.model.get_piece_size())]

    def bytes_of(self, token: int) -> bytes:
        piece = self.model.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(token) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Aligned:
    """The alignment of consecutive windows.

    ``tokens`` holds the A ids of a window, then its B ids marked with ``B_SIDE``,
    then the next window. Where a token of either side ends, one pair of tokens
    stops sharing bytes, so the links are the stretches between such ends.
    """

    def __init__(self, tokens: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> None:
        of_b = tokens >= B_SIDE
        self.a, self.b = tokens[~of_b].astype(np.int64), tokens[of_b].astype(np.int64) - B_SIDE
        ends = np.cumsum(size_a[self.a]), np.cumsum(size_b[self.b])
        ended = np.zeros((2, int(ends[0][-1]) + 1 if len(self.a) else 1), bool)
        for side, at in zip(ended, ends):
            side[at] = True
        at = np.flatnonzero(ended[0] | ended[1])
        ends_a, ends_b = ended[0][at], ended[1][at]
        self.link_a, self.link_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
        self.closes = ends_a & ends_b
        first = np.flatnonzero(~of_b & np.concatenate([[True], of_b[:-1]])[: len(of_b)])
        self.n_a = np.diff(np.append(np.cumsum(~of_b)[first] - 1, len(self.a)))
        self.n_b = np.diff(np.append(first, len(tokens))) - self.n_a
        self.n_links = np.bincount(np.repeat(np.arange(len(first)), self.n_a)[self.link_a], minlength=len(first))
        self.n_groups = _sums(self.closes, self.n_links)

    def pairs(self) -> np.ndarray:
        """The ids of each link as one number, the B id in the upper half."""
        return self.b[self.link_b] << 32 | self.a[self.link_a]

    def texts(self, shown: list[bytes]) -> list[bytes]:
        """The groups of each window, each group with a semicolon behind it.

        ``shown`` is the result of ``shown_ids``.
        """
        after_a, after_b = (link[self.closes] + 1 for link in (self.link_a, self.link_b))
        parts = np.empty(len(self.a) + len(self.b), np.int64)
        parts[np.arange(len(self.a)) + np.repeat(np.append(0, after_b)[:-1], np.diff(after_a, prepend=0))] = 3 * self.a
        parts[np.arange(len(self.b)) + np.repeat(after_a, np.diff(after_b, prepend=0))] = 3 * self.b
        parts[after_a - 1 + np.append(0, after_b)[:-1]] += 1
        parts[after_a + after_b - 1] += 2
        texts = list(map(shown.__getitem__, parts.tolist()))
        bounds = np.concatenate([[0], np.cumsum(self.n_a + self.n_b)]).tolist()
        return [b"".join(texts[i:j]) for i, j in zip(bounds, bounds[1:])]


def shown_ids(most: int) -> list[bytes]:
    """Every id below ``most`` with a comma, a bar and a semicolon behind it."""
    return [b"%d%c" % (i, mark) for i in range(most) for mark in b",|;"]


class Aligner:
    def __init__(self, files: tuple[str, bytes]) -> None:
        self.sides = ByteTokens(files[0]), PieceTokens(files[1])
        self.sizes = [np.array([len(token) for token in side.bytes]) for side in self.sides]
        self.spaced = [np.array([token.startswith(b" ") for token in side.bytes]) for side in self.sides]

    def cut(self, texts: list[str]) -> tuple[np.ndarray, list[bytes]]:
        """How many windows each text has, and the token ids of all windows."""
        tokens = [side.encode(texts) for side in self.sides]
        sizes = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            whole = b" " + text.encode()
            if text and all(b"".join(map(side.bytes.__getitem__, found[i])) == whole for side, found in zip(self.sides, tokens)):
                sizes[i] = len(whole)
            else:
                tokens[0][i] = tokens[1][i] = []
        ids = [np.fromiter(chain.from_iterable(found), np.int64) for found in tokens]
        starts = [np.cumsum(size[i]) - size[i] for i, size in zip(ids, self.sizes)]
        spaced = np.zeros((2, int(sizes.sum()) + 1), bool)
        for i, start, marks, at in zip(ids, starts, self.spaced, spaced):
            at[start[marks[i]]] = True
        # Both sides spell the same bytes, so tokens that start at one byte follow ends at one byte.
        anchors = spaced[0] & spaced[1]
        first = [np.append(np.flatnonzero(anchors[start]), len(i)) for i, start in zip(ids, starts)]
        window = np.empty(len(ids[0]) + len(ids[1]), np.uint32)
        window[np.arange(len(ids[0])) + np.repeat(first[1][:-1], np.diff(first[0]))] = ids[0]
        window[np.arange(len(ids[1])) + np.repeat(first[0][1:], np.diff(first[1]))] = ids[1] + B_SIDE
        raw, at = window.tobytes(), ((first[0] + first[1]) * 4).tolist()
        before = np.concatenate([[0], np.cumsum(anchors)])
        return np.diff(before[np.concatenate([[0], np.cumsum(sizes)])]), [raw[i:j] for i, j in zip(at, at[1:])]


class Block:
    """Documents whose different windows are aligned once."""

    def __init__(self, aligner: Aligner) -> None:
        self.aligner, self.size = aligner, 0
        self.ids, self.counts, self.windows = [], [], []
        self.number: dict[bytes, int] = {}

    def add(self, ids: pa.Array, texts: pa.Array) -> None:
        counts, windows = self.aligner.cut(texts.fill_null("").to_pylist())
        number = self.number
        self.ids.append(ids)
        self.counts.append(counts)
        self.windows.append(np.array([number.setdefault(window, len(number)) for window in windows], np.int32))
        self.size += texts.nbytes

    def row(self, block: int) -> pa.RecordBatch:
        windows, tokens = np.concatenate(self.windows), np.frombuffer(b"".join(self.number), np.uint32)
        aligned = Aligned(tokens, *self.aligner.sizes)
        times = np.repeat(np.bincount(windows, minlength=len(self.number)), aligned.n_links)
        pairs, link = np.unique(aligned.pairs(), return_inverse=True)
        totals = np.bincount(link, times, len(pairs)).astype(np.int64)
        lists = {"ids": pa.concat_arrays(self.ids), "counts": np.concatenate(self.counts).astype(np.int32), "pairs": pairs, "totals": totals}
        row = {"block": pa.array([block], pa.int64())}
        for name, values in lists.items():
            values = values if isinstance(values, pa.Array) else pa.array(values)
            row[name] = pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        for name, values in (("windows", windows), ("tokens", tokens)):
            row[name] = pa.array([pa.compress(values.tobytes(), "zstd", asbytes=True)], pa.binary())
            row[f"{name}_size"] = pa.array([values.nbytes], pa.int64())
        return pa.record_batch(row)


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of ``counts`` values."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], np.cumsum(counts)])])


def _documents(blocks: pa.Table, sizes: list[np.ndarray], shown: list[bytes], id_col: str) -> Iterator[pa.RecordBatch]:
    """One row per document from blocks that know the corpus-wide counts of their pairs.

    ``sizes`` are the lengths of both sides' tokens and ``shown`` the result of ``shown_ids``.
    """
    for row in range(blocks.num_rows):
        value = lambda name: blocks.column(name)[row]
        windows, tokens = (
            np.frombuffer(pa.decompress(value(name).as_buffer(), value(f"{name}_size").as_py(), "zstd"), kind)
            for name, kind in (("windows", np.int32), ("tokens", np.uint32))
        )
        aligned = Aligned(tokens, *sizes)
        # Blocks of empty texts have no pairs.
        n, most = (np.zeros(0, np.int64) if value(name).values is None else value(name).values.to_numpy() for name in ("n", "most"))
        link = np.unique(aligned.pairs(), return_inverse=True)[1]
        of_window = {
            "n_a": aligned.n_a, "n_b": aligned.n_b, "n_groups": aligned.n_groups, "n_links": aligned.n_links,
            "n_best": _sums((n == most)[link], aligned.n_links), "count_sum": _sums(n[link], aligned.n_links),
        }
        counts, texts = value("counts").values.to_numpy(), aligned.texts(shown)
        found = {name: pa.array(_sums(values[windows], counts).astype(np.int64)) for name, values in of_window.items()}
        documents = pa.record_batch({id_col: value("ids").values, **found})
        at = np.concatenate([[0], np.cumsum(counts)]).tolist()
        for first in range(0, len(counts), ROWS_PER_BATCH):
            part = documents.slice(first, ROWS_PER_BATCH)
            spans = zip(at[first:], at[first + 1 : first + ROWS_PER_BATCH + 1])
            groups = [b"".join(map(texts.__getitem__, windows[i:j].tolist()))[:-1].decode() for i, j in spans]
            yield part.append_column("groups", pa.array(groups, pa.string()))


def align_tokens(
    docs: DataFrame, byte_vocabulary: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token alignment of every text under two tokenizers, a byte-level one (A) and a piece model (B).

    The arguments are the contents of their files. A group is the shortest stretch of
    text at whose end tokens of both end; a link is an A and a B token that share
    bytes. Returns one row per input row: the id, ``n_a``, ``n_b``, ``n_groups`` and
    ``n_links``; ``count_sum``, the sum over the links of how often the corpus links
    the same two ids; ``n_best``, the links that no other link of their B id exceeds
    in that count; and ``groups``, such as ``5,7|9;3|1,2`` with A ids before B ids.
    All are zero or empty for null and empty texts and for texts that the tokens don't
    spell out exactly. Repeated rows count each time; other columns are not read.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((byte_vocabulary, piece_model))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = once_per_worker(shared, Aligner)
        number, block = TaskContext.get().partitionId() << 32, Block(aligner)
        for chunk in chunks(batches):
            block.add(chunk.column(0), chunk.column(1))
            if block.size >= BLOCK_BYTES:
                yield block.row(number)
                number, block = number + 1, Block(aligner)
        if block.ids:
            yield block.row(number)

    # The last step needs no tokenizers, only the lengths of their tokens.
    sizes = spark.sparkContext.broadcast(Aligner((byte_vocabulary, piece_model)).sizes)

    def documents(blocks: pa.Table) -> pa.Table:
        shown = once_per_worker(sizes, lambda lengths: shown_ids(max(map(len, lengths))))
        return pa.Table.from_batches(_documents(blocks, sizes.value, shown, id_col))

    kind = docs.schema[id_col].dataType.simpleString()
    schema = (
        f"block long, ids array<{kind}>, counts array<int>, pairs array<long>, totals array<long>, "
        "windows binary, windows_size long, tokens binary, tokens_size long"
    )
    texts = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    blocks = materialize(texts.mapInArrow(cut, schema), new_work_path(spark, "token-windows"))
    found = blocks.select("block", F.explode(F.arrays_zip("pairs", "totals")).alias("_p")).select("block", "_p.pairs", "_p.totals")
    counts = found.groupBy("pairs").agg(F.sum("totals").alias("n"))
    # A token of one vocabulary has at most as many partners as the other vocabulary has tokens.
    counts = counts.withColumn("most", F.max("n").over(Window.partitionBy(F.shiftright("pairs", 32))))
    known = found.join(counts, "pairs").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("pairs", "n", "most"))).alias("_k"))
    known = known.select("block", F.col("_k.n").alias("n"), F.col("_k.most").alias("most"))
    joined = blocks.drop("pairs", "totals").join(known, "block", "left")
    names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    # Grouped, each block travels to Python on its own.
    return joined.groupBy("block").applyInArrow(documents, f"`{id_col}` {kind}, {', '.join(f'{n} long' for n in names)}, groups string")
