"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles. Each random order of the shingles
gives two signature values, the first and the last shingle, so a signature of
80 values costs 40 orders. Documents that agree in one band of four values are
candidates; a link is confirmed on the full sets.

Groups of thousands of similar documents must not be compared pair by pair:

* documents with equal sets are one class, represented by its smallest id;
* in each band bucket every class is first compared with two pivots, the member
  that shares most buckets with others (usually the text that the others were
  made from) and the smallest id;
* buckets that still hold several components are compared again: small ones
  pair by pair across components, large ones with further pivots as long as
  that links many members;
* in large buckets that hold several components even then, such as texts from one
  template that are just too different, all pairs across components are compared,
  block by block, with each text's shingles listed once a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlearn.llm.components import connected_components
from streamlearn.llm.words import LOWER_ASCII, NOT_SPACE, Words, chunks, mix
from streamlearn.session import materialize, new_work_path

BANDS = 20
ORDERS_PER_BAND = 2
SMALL_BUCKET = 32
FEW_LINKS = 0.05
"""Share of linked pairs below which further pivots cost more than comparing all pairs."""
BLOCK_SHINGLES = 1 << 20
"""Shingles in a block of texts, on average; two blocks are in memory at a time."""
LOST_DEVIATIONS = 4.5
"""Candidates whose signatures agree less than expected at the limit, by so many standard deviations, aren't read in full."""

_ORDERS = mix(np.arange(1, BANDS * ORDERS_PER_BAND + 1, dtype=np.uint64)) | np.uint64(1)
SKETCH = "id long, n_shingles long, content_a long, content_b long, bands array<long>, signature binary"


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds and hashes of each text's distinct word n-grams, sorted.

    A text of fewer than n words, but not none, has its whole word sequence as
    the only shingle.
    """
    words = Words(texts, NOT_SPACE, LOWER_ASCII)
    at, hashes = words.windows(n)
    bounds = np.searchsorted(at, words.offsets)
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    sets = [np.unique(hashes[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
    for text, value in zip(short, words.whole(short), strict=True):
        sets[text] = np.array([value])
    return np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64), np.concatenate([*sets, hashes[:0]])


def min_max_signatures(bounds: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Smallest and largest shingle of each non-empty set under every order."""
    out = np.empty((len(bounds) - 1, 2 * len(_ORDERS)), np.uint64)
    if len(hashes):
        for k, factor in enumerate(_ORDERS):
            order = (hashes ^ (hashes >> np.uint64(32))) * factor
            out[:, 2 * k] = np.minimum.reduceat(order, bounds[:-1])
            out[:, 2 * k + 1] = np.maximum.reduceat(order, bounds[:-1])
    return out


def _sketches(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            bounds, hashes = shingle_sets(chunk.column(1), n)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            signature = min_max_signatures(np.append(bounds[full], bounds[-1]), hashes)
            factors = mix(np.arange(7, 7 + signature.shape[1], dtype=np.uint64)) | np.uint64(1)
            bands = mix((signature * factors).reshape(len(full), BANDS, -1).sum(axis=2, dtype=np.uint64))
            plain = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes, dtype=np.uint64)])
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
            band_bounds = np.zeros(len(sizes) + 1, np.int32)
            np.cumsum(np.where(sizes > 0, BANDS, 0), out=band_bounds[1:])
            low = np.zeros((len(sizes), signature.shape[1]), np.uint8)
            low[full] = (mix(signature.ravel()) >> np.uint64(56)).astype(np.uint8).reshape(signature.shape)
            yield pa.record_batch(
                {
                    "id": chunk.column(0),
                    "n_shingles": pa.array(sizes.astype(np.int64)),
                    "content_a": pa.array((plain[bounds[1:]] - plain[bounds[:-1]]).view(np.int64)),
                    "content_b": pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)),
                    "bands": pa.ListArray.from_arrays(pa.array(band_bounds), pa.array(bands.ravel().view(np.int64))),
                    "signature": pa.array([row.tobytes() for row in low], pa.binary()),
                }
            )

    return run


def _alike(percent: int):
    """Keep candidate pairs whose signatures agree often enough."""
    values, limit = BANDS * ORDERS_PER_BAND * 2, percent / 100
    least = values * limit - LOST_DEVIATIONS * (values * limit * (1 - limit)) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, values) for k in (2, 3))
                yield batch.select([0, 1]).filter(pa.array((a == b).sum(axis=1) >= least))

    return run


def _confirm(n: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                (at_a, a), (at_b, b) = (shingle_sets(part.column(k), n) for k in (2, 3))
                keep = []
                for i in range(part.num_rows):
                    x, y = a[at_a[i] : at_a[i + 1]], b[at_b[i] : at_b[i + 1]]
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
                yield part.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _across(n: int, percent: int):
    """Link the components in two blocks of a bucket, or in one, with no more links than that takes."""

    def run(key: tuple[pa.Scalar, ...], cell: pa.Table) -> pa.Table:
        bucket, low, high = (value.as_py() for value in key)
        ids, component, block = (cell.column(name).to_numpy().copy() for name in ("id", "component", "block"))
        bands = np.array(cell.column("bands").to_pylist(), np.int64)
        found = []
        if (component != component[0]).any():
            bounds, hashes = shingle_sets(pa.concat_arrays(cell.column("text").chunks), n)
            values, codes = np.unique(hashes, return_inverse=True)
            sizes, marked = np.diff(bounds), np.zeros(len(values), bool)
            here = np.flatnonzero(block == high)
            for x in np.flatnonzero(block == low):
                others = here[here > x] if low == high else here
                others = others[component[others] != component[x]]
                fits = 100 * np.minimum(sizes[others], sizes[x]) >= percent * np.maximum(sizes[others], sizes[x])
                others = others[fits]
                # Pairs that meet in several buckets are compared in the first one.
                first = (bands[others] == bands[x]).argmax(axis=1)
                others = others[bands[x][first] == bucket]
                own = codes[bounds[x] : bounds[x + 1]]
                marked[own] = True
                for y in others:
                    if component[y] != component[x]:
                        both = np.count_nonzero(marked[codes[bounds[y] : bounds[y + 1]]])
                        if 100 * both >= percent * (sizes[x] + sizes[y] - both):
                            found.append((ids[x], ids[y]))
                            component[component == component[y]] = component[x]
                marked[own] = False
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return run


class _Links:
    """Confirms candidate pairs of classes on their full texts."""

    def __init__(self, classes: DataFrame, texts: DataFrame, n: int, percent: int, path: str) -> None:
        self.classes, self.texts, self.n, self.percent, self.path, self.step = classes, texts, n, percent, path, 0

    def confirm(self, pairs: DataFrame) -> DataFrame:
        """The linked pairs among ``pairs`` (columns a and b)."""
        self.step += 1
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        sizes = self.classes.select("id", "n_shingles", "signature")
        pairs = (
            pairs.join(sizes.toDF("a", "n_a", "s_a"), "a")
            .join(sizes.toDF("b", "n_b", "s_b"), "b")
            .where(100 * F.least("n_a", "n_b") >= self.percent * F.greatest("n_a", "n_b"))
            .select("a", "b", "s_a", "s_b")
            .mapInArrow(_alike(self.percent), "a long, b long")
        )
        pairs = (
            pairs.join(self.texts.toDF("a", "text_a"), "a")
            .join(self.texts.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b")
        )
        return materialize(pairs.mapInArrow(_confirm(self.n, self.percent), "a long, b long"), f"{self.path}/links-{self.step}")

    def across(self, members: DataFrame) -> DataFrame:
        """Links that join all components with linked members in a bucket (columns bucket, id and component)."""
        members = members.join(self.classes.select("id", "n_shingles", "bands"), "id")
        blocks = members.groupBy("bucket").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("n_blocks"))
        cells = (
            members.join(blocks, "bucket")
            .withColumn("block", F.pmod(F.xxhash64("id"), "n_blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
            .select("bucket", "low", "high", "block", "id", "component", "bands")
            .join(self.texts, "id")
        )
        links = cells.groupBy("bucket", "low", "high").applyInArrow(_across(self.n, self.percent), "a long, b long")
        return materialize(links, f"{self.path}/links-across")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Component of near copies for every document.

    Two documents are linked when their sets of word shingles have a Jaccard
    similarity of at least ``percent`` / 100. Returns one row per input row: the
    id, ``n_shingles``, ``component_id`` (the smallest id reachable over links)
    and ``kept`` (true for the document with that id). Documents without words
    (null, empty or blank) have no shingles and are linked with nothing. Rows
    that repeat an id are one document; a null id is its own component, null,
    and kept. Other columns of ``docs`` are not read.
    """
    path = new_work_path(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = materialize(docs.mapInArrow(_sketches(shingle_words), SKETCH), f"{path}/sketches")
    content = ["content_a", "content_b", "n_shingles"]
    named = sketches.where("n_shingles > 0 and id is not null")
    classes = materialize(
        named.groupBy(content).agg(F.min(F.struct("id", "bands", "signature")).alias("first")).select("first.*", *content),
        f"{path}/classes",
    )
    components = _class_components(classes, docs, shingle_words, percent, path)
    of_class = classes.select(*content, F.col("id").alias("class_id")).join(
        components.select(F.col("id").alias("class_id"), "component"), "class_id", "left"
    )
    found = sketches.select("id", *content).join(
        of_class.select(*content, F.coalesce("component", "class_id").alias("component")), content, "left"
    )
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("id"))
    return found.select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def _class_components(classes: DataFrame, docs: DataFrame, n: int, percent: int, path: str) -> DataFrame:
    """Component of every class that is linked with another one."""
    keys = classes.select("id", F.explode("bands").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = materialize(keys.join(shared, "bucket"), f"{path}/members")
    busy = members.groupBy("id").agg(F.sum("size").alias("centrality"))
    members = materialize(members.join(busy, "id"), f"{path}/central-members")
    texts = materialize(docs.join(busy.select("id"), "id", "left_semi").dropDuplicates(["id"]), f"{path}/texts")
    check = _Links(classes, texts, n, percent, path)

    pivots = members.groupBy("bucket").agg(
        F.min("id").alias("p0"), F.max(F.struct("centrality", -F.col("id"))).alias("top")
    ).select("bucket", F.explode(F.array("p0", -F.col("top.col2"))).alias("b"))
    links = check.confirm(members.join(pivots, "bucket").where("id <> b").select(F.col("id").alias("a"), "b"))

    turn, many = 0, True
    components = connected_components(links)
    while True:
        turn += 1
        state = members.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
        open_buckets = state.groupBy("bucket").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.max_by(F.struct("id", "component"), F.xxhash64("id", F.lit(turn))).alias("pivot"),
        ).where("low < high")
        state = state.join(open_buckets, "bucket")
        large = state.where(F.col("size") > SMALL_BUCKET)
        if not many:
            rest = materialize(large.select("bucket", "id", "component"), f"{path}/apart")
            return components if rest.isEmpty() else connected_components(links.unionByName(check.across(rest)))
        pairs = large.where(F.col("component") != F.col("pivot.component")).select(F.col("id").alias("a"), F.col("pivot.id").alias("b"))
        if turn == 1:
            small = state.where(F.col("size") <= SMALL_BUCKET).select("bucket", "id", "component")
            other = small.toDF("bucket", "b", "component_b")
            pairs = pairs.unionByName(
                small.withColumnRenamed("id", "a").join(other, "bucket").where("component < component_b").select("a", "b")
            )
        pairs = materialize(pairs.distinct(), f"{path}/pairs-{turn}")
        more = check.confirm(pairs)
        n_links = more.count()
        many = n_links > FEW_LINKS * pairs.count()
        if n_links:
            links = links.unionByName(more)
            components = connected_components(links)
