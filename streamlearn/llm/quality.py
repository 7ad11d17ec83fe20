"""Text quality from a sparse ensemble of rules.

Small decision trees over text statistics are taken apart: each path from the
root is a rule, a conjunction of limits on statistics. A logistic model with a
lasso penalty then gives weights to few of the rules. What is left are plain
Spark column expressions, so scoring needs no model code in the tasks and each
rule can be read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlearn.llm.words import Words, chunks, text_bytes

TRAINING_ROWS = 20_000
"""About so many labelled texts are learned from, spread evenly over all of them."""
TRAINING_PARTS = 4

_BYTES = np.arange(256)
_CLASSES = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "sentence_marks": np.isin(_BYTES, list(b".,;:?'")),
    "other_marks": np.isin(_BYTES, list(b"!\"#$%&()*+-/<=>@[\\]^_`{|}~")),
    "non_ascii": _BYTES >= 192,
    "lines": _BYTES == 10,
}
STATISTICS = [
    "log_words", "word_length", "distinct_words", "commonest_word", "repeated_runs", "one_letter_words",
    "long_words", "words_per_line", *(f"{name}_share" for name in _CLASSES if name != "lines"), "marks_per_word",
]


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text."""
    bounds, data = text_bytes(texts)
    words = Words(texts)
    count = words.counts
    least = np.maximum(count, 1)
    sizes = np.maximum(np.diff(bounds), 1)
    share = {}
    for name, members in _CLASSES.items():
        sums = np.concatenate([[0], np.cumsum(members[data])])
        share[name] = sums[bounds[1:]] - sums[bounds[:-1]]
    length = words.ends - words.starts

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[words.offsets[1:]] - sums[words.offsets[:-1]]

    at, runs = words.windows(5)
    run_bounds = np.searchsorted(at, words.offsets)
    distinct, commonest, repeated = (np.zeros(len(count)) for _ in range(3))
    for i in np.flatnonzero(count):
        _, times = np.unique(words.hashes[words.offsets[i] : words.offsets[i + 1]], return_counts=True)
        distinct[i], commonest[i] = len(times), times.max()
        own = runs[run_bounds[i] : run_bounds[i + 1]]
        repeated[i] = 1 - len(np.unique(own)) / len(own) if len(own) else 0
    return np.column_stack(
        [
            np.log1p(count), total(length) / least, distinct / least, commonest / least, repeated,
            total(length == 1) / least, total(length > 15) / least, count / (share["lines"] + 1),
            *(share[name] / sizes for name in _CLASSES if name != "lines"),
            (share["sentence_marks"] + share["other_marks"]) / least,
        ]
    )


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and all ``STATISTICS`` of every whole text; null and empty texts give zeros."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            table = statistics(chunk.column(1))
            yield pa.RecordBatch.from_arrays([chunk.column(0), *map(pa.array, table.T)], [id_col, *STATISTICS])

    kind = docs.schema[id_col].dataType.simpleString()
    columns = ", ".join(f"{name} double" for name in STATISTICS)
    return docs.select(id_col, F.col(text_col).alias("text")).mapInArrow(run, f"`{id_col}` {kind}, {columns}")


@dataclass(frozen=True)
class Rule:
    """Limits on statistics that must all hold: (statistic, above, limit)."""

    limits: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        return reduce(and_, (F.col(name) > limit if above else F.col(name) <= limit for name, above, limit in self.limits))


def rules_of_trees(trees: str) -> list[Rule]:
    """Every path of at least one split in the printed form of a tree ensemble."""
    found: dict[Rule, None] = {}
    path: list[tuple[str, bool, float]] = []
    for line in trees.splitlines():
        if split := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            # Each level of a tree is indented by one more space; trees start at four.
            del path[len(split[1]) - 4 :]
            path.append((STATISTICS[int(split[2])], split[3] == ">", float(split[4])))
            found[Rule(tuple(sorted(path)))] = None
        elif not line.strip().startswith("Predict"):
            path.clear()
    return list(found)


@dataclass(frozen=True)
class QualityModel:
    """Weighted rules; the score is the logistic function of their sum."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        terms = (F.when(rule.column(), weight).otherwise(0.0) for rule, weight in self.weights)
        total = reduce(lambda a, b: a + b, terms, F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def fit_quality(labelled: DataFrame, label_col: str, id_col: str = "doc_id") -> QualityModel:
    """Learn rules from rows with ``STATISTICS`` and a label of 0 or 1.

    Rows without a label are left out. Of more than ``TRAINING_ROWS`` rows, about
    so many are used, chosen by the hash of their id. Without both labels there
    are no rules and the score is the share of label 1 (0.5 without rows).
    """
    rows = labelled.where(F.col(label_col).isin(0, 1))
    rows = rows.where(F.pmod(F.xxhash64(id_col), F.lit(max(rows.count(), 1))) < TRAINING_ROWS)
    rows = rows.select(F.col(label_col).cast("double").alias("label"), *STATISTICS)
    rows = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows).repartition(TRAINING_PARTS).cache()
    positive, total = rows.agg(F.sum("label"), F.count("*")).first()
    if not positive or positive == total:
        share = min(max(positive / total, 1e-6), 1 - 1e-6) if total else 0.5
        return QualityModel(float(np.log(share / (1 - share))), ())
    forest = RandomForestClassifier(numTrees=12, maxDepth=3, maxBins=64, featureSubsetStrategy="0.5", seed=1).fit(rows)
    rules = rules_of_trees(forest.toDebugString)
    held = rows.select("label", F.array(*(rule.column().cast("double") for rule in rules)).alias("held"))
    held = held.select("label", array_to_vector("held").alias("features")).cache()
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=0.0005, standardization=False, maxIter=60).fit(held)
    for table in (rows, held):
        table.unpersist()
    weights = zip(rules, lasso.coefficients.toArray().tolist(), strict=True)
    return QualityModel(float(lasso.intercept), tuple((rule, weight) for rule, weight in weights if weight))
