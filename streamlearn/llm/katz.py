"""Log probabilities of texts under a Katz backoff model.

A token's probability given the token before it comes from the discounted count
of the pair if the training texts have it, and otherwise from the token's own
probability times a backoff weight that makes everything after one context sum
to one. Counts of up to ``DISCOUNTED`` are discounted by Good-Turing estimates,
and what that frees goes to the next lower order, at the end to unknown words.

Words and pairs both grow with the corpus, so no task ever holds all counts. The
texts are cut into blocks. Each block sends its distinct words and pairs to the
tasks that count them, one for each range of hashes, and gets back how often the
training texts have them. With these counts a block scores every pair that was
seen; backoff weights, needed for the others, are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlearn.llm.words import LOWER_ASCII, NOT_SPACE, Words, chunks, mix
from streamlearn.session import materialize, new_work_path

DISCOUNTED = 5
SET_ASIDE = 0.05
"""Part of a token that each context keeps for words never seen after it, even if no count is discounted."""
BLOCK_TOKENS = 1 << 20
RANGE_TOKENS = 1 << 20
"""Tokens whose words and pairs one task counts."""
COMMON_SHARE = 1 << 20
"""Words that make up more than 1 / COMMON_SHARE of all tokens, and so at most that many, are broadcast."""
END = np.uint64(0x5EED)
"""Hash that stands for the end of a text, which is also what comes before a text."""


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of each text and the hashes of its lower-cased words and its end."""
    words = Words(texts, NOT_SPACE, LOWER_ASCII)
    bounds = words.offsets + np.arange(len(words.offsets))
    out = np.empty(bounds[-1], np.uint64)
    ends = np.zeros(len(out), bool)
    ends[bounds[1:] - 1] = True
    out[ends], out[~ends] = END, words.hashes
    return bounds, out


def good_turing(count_of_counts: list[int]) -> np.ndarray:
    """Factor for each count from 0 to ``DISCOUNTED`` + 1; the last one, 1, is for all higher counts.

    ``count_of_counts[r]`` says how many words or pairs were seen r times. Where a
    small corpus has no usable estimate, no discount is made.
    """
    n = count_of_counts
    factors = np.ones(DISCOUNTED + 2)
    if n[1]:
        rest = (DISCOUNTED + 1) * n[-1] / n[1]
        for r in range(1, DISCOUNTED + 1):
            if n[r] and rest < 1:
                factor = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest)
                factors[r] = factor if 0 < factor <= 1 else 1
    return factors


class Discounts:
    """What follows from the sizes of the training texts and their counts of counts."""

    def __init__(self, n_tokens: int, n_words: int, words_seen: list[int], pairs_seen: list[int]) -> None:
        self.n_tokens, self.n_words = n_tokens, n_words
        self.words, self.pairs = good_turing(words_seen), good_turing(pairs_seen)
        left = sum((1 - self.words[r]) * r * words_seen[r] for r in range(1, DISCOUNTED + 1)) / max(n_tokens, 1)
        self.unknown = left if left > 0 else 1 / (n_tokens + 1)
        self.scale = (1 - self.unknown) / (1 - left) / max(n_tokens, 1)

    def alone(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words with these counts, without context."""
        return np.where(counts > 0, self.scale * self.words[np.minimum(counts, DISCOUNTED + 1)] * counts, self.unknown)

    def of_pair(self, counts: np.ndarray) -> np.ndarray:
        """Discounted counts of pairs."""
        return self.pairs[np.minimum(counts, DISCOUNTED + 1)] * counts


def pack(values: np.ndarray) -> bytes:
    """64-bit values, compressed with the lowest bytes of all first, since the highest are mostly equal."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    """The values that ``pack`` was given."""
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view(kind).ravel()


class Block:
    """The tokens of some texts, with the distinct keys of their words and pairs.

    ``word`` and ``pair`` say which of the sorted ``keys`` belongs to each token and
    to the pair that ends with it. Keys of words are even, those of pairs odd.
    """

    def __init__(self, words: np.ndarray, index: np.ndarray) -> None:
        tokens = words[index]
        before = np.concatenate([[END], tokens[:-1]])
        pairs, pair = np.unique(mix(before * np.uint64(3) + tokens) | np.uint64(1), return_inverse=True)
        keys = np.concatenate([words & ~np.uint64(1), pairs])
        order = np.argsort(keys)
        place = np.empty(len(keys), np.int64)
        place[order] = np.arange(len(keys))
        self.keys, self.word, self.pair = keys[order], place[index], place[len(words) + pair]


BLOCKS = "ids array<{}>, sizes array<long>, training array<boolean>, words binary, tokens binary"
COUNTS = "part int, block long, totals binary, stats array<long>"
SENT = "part int, block long, keys binary, counts binary"
SCORED = (
    "id {}, n_tokens long, n_known long, base_score double, score double, unseen_after array<long>, contexts array<binary>"
)
CONTEXTS = "word long, n long, kept double, seen double"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather texts to blocks of about ``BLOCK_TOKENS``, one row each."""

    def block() -> pa.RecordBatch:
        words, index = np.unique(np.concatenate([t for _, _, t in held]), return_inverse=True)
        column = lambda k: pa.concat_arrays([chunk.column(k) for chunk, _, _ in held])
        row = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        sizes = pa.array(np.concatenate([np.diff(bounds) for _, bounds, _ in held]))
        arrays = [row(column(0)), row(sizes), row(column(2)), pa.array([pack(words)]), pa.array([pack(index.astype(np.int64))])]
        return pa.RecordBatch.from_arrays(arrays, ["ids", "sizes", "training", "words", "tokens"])

    held = []
    for chunk in chunks(batches):
        if chunk.num_rows:
            held.append((chunk, *tokens(chunk.column(1))))
        if sum(len(t) for _, _, t in held) >= BLOCK_TOKENS:
            yield block()
            held = []
    if held:
        yield block()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Block, np.ndarray]]:
    """Each row, its block, and which tokens belong to training texts."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            sizes = row["sizes"].values.to_numpy()
            training = np.repeat(row["training"].values.to_numpy(zero_copy_only=False).astype(bool), sizes)
            yield row, Block(unpack(row["words"].as_py(), np.uint64), unpack(row["tokens"].as_py())), training


def _send(parts: int):
    """Send each block's keys and their counts in its training texts to the ranges they are in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block, training in _blocks(batches):
            counts = sum(np.bincount(of[training], minlength=len(block.keys)) for of in (block.word, block.pair))
            part = ((block.keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            bounds = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
            used = np.flatnonzero(np.diff(bounds))
            cut = [slice(bounds[k], bounds[k + 1]) for k in used]
            yield pa.record_batch(
                {
                    "part": pa.array(used, pa.int32()),
                    "block": pa.array([row["block"].as_py()] * len(used), pa.int64()),
                    "keys": pa.array([pack(np.diff(block.keys[c], prepend=np.uint64(0))) for c in cut], pa.binary()),
                    "counts": pa.array([pack(counts[c]) for c in cut], pa.binary()),
                }
            )

    return run


def _count(table: pa.Table) -> pa.Table:
    """Add up the counts of one range of keys and answer every block that sent some.

    The first answer carries figures on the whole range: tokens and distinct words,
    then how many words, and how many pairs, were seen 0, 1, 2... times.
    """
    keys = [np.cumsum(unpack(x, np.uint64), dtype=np.uint64) for x in table["keys"].to_pylist()]
    ends = np.cumsum([len(x) for x in keys])
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([unpack(x) for x in table["counts"].to_pylist()])
    totals = np.bincount(which, weights=counts).astype(np.int64)
    words, pairs = (totals[(distinct & np.uint64(1)) == kind] for kind in (0, 1))
    seen = [np.bincount(x[x <= DISCOUNTED + 1], minlength=DISCOUNTED + 2) for x in (words, pairs)]
    stats = np.concatenate([[words.sum(), (words > 0).sum()], *seen]).tolist()
    answers = [pack(x) for x in np.split(totals[which], ends[:-1])]
    return pa.table(
        {
            "part": table["part"],
            "block": table["block"],
            "totals": pa.array(answers, pa.binary()),
            "stats": pa.array([stats] + [None] * (len(answers) - 1), pa.list_(pa.int64())),
        }
    )


def _score_block(model: Discounts, row: dict, block: Block, training: np.ndarray) -> pa.RecordBatch:
    """Score the tokens of a block, but for the backoff weights of pairs that weren't seen.

    Returns a row for each text, and one without an id that holds the block's share
    of the sums from which the weights follow.
    """
    totals = np.concatenate([unpack(x) for x in row["totals"].as_py()])
    n, n_pair = totals[block.word], totals[block.pair]
    sizes = row["sizes"].values.to_numpy()
    starts = np.cumsum(sizes) - sizes
    # Every text ends with the same token, so the block's last token is also what comes before its first.
    before = np.concatenate([block.word[-1:], block.word[:-1]])
    n_before = totals[before]
    alone, seen = model.alone(n), n_pair > 0
    score = np.log10(np.where(seen, model.of_pair(n_pair) / (n_before + SET_ASIDE), alone))
    unseen = ~seen & (n_before > 0)
    lists = np.concatenate([[0], np.cumsum(unseen)]).astype(np.int32)[np.append(starts, len(n))]

    # A pair that was seen n times adds an nth of its share each time.
    share = lambda values: np.bincount(before[training], (values / np.maximum(n_pair, 1))[training], len(block.keys))
    kept = share(model.of_pair(n_pair))
    words = np.flatnonzero(kept)
    contexts = [block.keys[words], totals[words], kept[words], share(alone)[words]]
    base = np.log10((n + 1) / (model.n_tokens + model.n_words + 1))
    both = lambda values: pa.concat_arrays([values, pa.nulls(1, values.type)])
    return pa.record_batch(
        {
            "id": both(row["ids"].values),
            "n_tokens": both(pa.array(sizes)),
            "n_known": both(pa.array(np.add.reduceat((n > 0).astype(np.int64), starts))),
            "base_score": both(pa.array(np.add.reduceat(base, starts))),
            "score": both(pa.array(np.add.reduceat(score, starts))),
            "unseen_after": both(pa.ListArray.from_arrays(pa.array(lists), pa.array(block.keys[before[unseen]].view(np.int64)))),
            "contexts": pa.array([None] * len(sizes) + [[pack(x) for x in contexts]], pa.list_(pa.binary())),
        }
    )


def _score(model: Discounts):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block, training in _blocks(batches):
            yield _score_block(model, row, block, training)

    return run


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probability of every whole text, its end included, under a model of the training texts.

    ``training`` says which rows of ``docs`` the model learns from; null is no.
    Returns one row per input row: the id, ``n_tokens``, ``n_known`` (tokens that
    the training texts have), ``train_tokens`` (tokens of all training texts),
    ``base_score`` (under add-one smoothed word counts) and ``score``. Null and
    empty texts consist of their end. Without training texts every token is
    unknown. Rows that repeat an id are texts of their own. Other columns of
    ``docs`` are not read.
    """
    path = new_work_path(docs.sparkSession, "katz")
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    blocks = texts.mapInArrow(_cut, BLOCKS.format(kind)).withColumn("block", F.monotonically_increasing_id())
    blocks = materialize(blocks, f"{path}/blocks")
    parts = blocks.count() * BLOCK_TOKENS // RANGE_TOKENS + 1

    totals = blocks.drop("ids").mapInArrow(_send(parts), SENT).groupBy("part").applyInArrow(_count, COUNTS)
    totals = materialize(totals, f"{path}/counts")
    figures = 2 + 2 * (DISCOUNTED + 2)
    stats = [n or 0 for n in totals.agg(*(F.sum(F.col("stats")[k]) for k in range(figures))).first()]
    model = Discounts(*stats[:2], stats[2 : DISCOUNTED + 4], stats[DISCOUNTED + 4 :])

    answers = totals.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "totals"))).totals.alias("totals"))
    scored = materialize(blocks.join(answers, "block").mapInArrow(_score(model), SCORED.format(kind)), f"{path}/scored")
    weights = materialize(backoff_weights(scored), f"{path}/weights")

    scored = scored.where("contexts is null").withColumn("row", F.monotonically_increasing_id())
    asked = scored.select("row", F.explode("unseen_after").alias("word"))
    common = F.broadcast(weights.where(F.col("n") * COMMON_SHARE >= model.n_tokens))
    asked = asked.join(common, "word", "left").select("row", "word", "weight")
    rare = asked.where("weight is null").drop("weight").join(weights, "word").select("row", "weight")
    backoff = asked.where("weight is not null").select("row", "weight").unionByName(rare).groupBy("row").agg(F.sum("weight").alias("backoff"))
    return scored.join(backoff, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score",
        (F.col("score") + F.coalesce("backoff", F.lit(0.0))).alias("score"),
    )


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"word": np.int64, "n": np.int64, "kept": np.float64, "seen": np.float64}
    for batch in batches:
        for packed in batch.column(0).to_pylist():
            yield pa.record_batch({name: pa.array(unpack(x, kind)) for (name, kind), x in zip(kinds.items(), packed, strict=True)})


def backoff_weights(scored: DataFrame) -> DataFrame:
    """log10 backoff weight of every training word, from the sums that the blocks found."""
    contexts = scored.where("contexts is not null").select("contexts").mapInArrow(_contexts, CONTEXTS)
    sums = contexts.groupBy("word").agg(
        F.max("n").alias("n"), F.sum("kept").alias("kept"), F.sum("seen").alias("seen")
    )
    weight = (1 - F.col("kept") / (F.col("n") + SET_ASIDE)) / (1 - F.col("seen"))
    return sums.select("word", "n", F.log10(weight).alias("weight"))
