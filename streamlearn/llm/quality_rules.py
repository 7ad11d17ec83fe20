"""Quality rules whose cutoffs keep a promise about good texts.

A rule rejects texts in which one measure is too high (symbols, repeated lines,
capital letters, ...). How high is too high is decided on labelled texts: a
cutoff is allowed only if an exact binomial test shows that the rule rejects no
more than a small share of good texts. Each stratum (a language, say) has cutoffs
of its own. The permitted share is divided among the rules, so that it holds for
all of them together, and the permitted error of the tests among all rules and
strata (Bonferroni). Within a rule the cutoffs are tested from the loosest to the
strictest until one fails, which needs no further correction.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlearn.llm.words import NOT_SPACE, Words, chunks, mix, text_bytes
from streamlearn.session import bounded_broadcast

MOST_REJECTED = 0.02
"""Share of the good texts of a stratum that all rules together may reject."""
ERROR = 0.05
"""Probability that this promise is broken in any stratum."""
REPEAT_WINDOW = 8
MOST_BROADCAST_STRATA = 100_000

_BYTES = np.arange(256)
_COUNTED = {
    "word_chars": NOT_SPACE & ((_BYTES & 0xC0) != 0x80),
    "n_symbols": np.isin(_BYTES, list(b"#*$%&|<>")),
    "n_marks": ((_BYTES > 32) & (_BYTES < 127)) & ~np.char.isalnum(np.array([chr(b) for b in _BYTES])),
    "n_capitals": (_BYTES >= 65) & (_BYTES <= 90),
}
MEASURES = ["n_words", *_COUNTED, "n_lines", "n_dup_lines", "n_repeat_words"]

# Measures relative to the size of a text, the higher the worse.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "marks": ("n_marks", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "long_words": ("word_chars", "n_words"),
}
STEPS_PER_DOUBLING = 16


def measures(texts: pa.Array) -> dict[str, np.ndarray]:
    """``MEASURES`` of each text; null is empty."""
    bounds, data = text_bytes(texts)
    words = Words(texts)
    found = {"n_words": words.counts}
    for name, members in _COUNTED.items():
        sums = np.concatenate([[0], np.cumsum(members[data])])
        found[name] = sums[bounds[1:]] - sums[bounds[:-1]]
    lines = Words(texts, inside=_BYTES != 10)
    in_words = np.concatenate([[0], np.cumsum(NOT_SPACE[data])])
    filled = in_words[lines.ends] > in_words[lines.starts]
    text = lines.text_of_word()[filled]
    distinct = _first_of_equal(lines.hashes[filled], text)
    found["n_lines"] = np.bincount(text, minlength=len(texts))
    found["n_dup_lines"] = found["n_lines"] - np.bincount(text[distinct], minlength=len(texts))
    at, hashes = words.windows(REPEAT_WINDOW)
    _, group, times = np.unique(_within_text(hashes, words.text_of_word()[at]), return_inverse=True, return_counts=True)
    repeated = at[times[group] > 1]
    cover = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + REPEAT_WINDOW, -1)
    sums = np.concatenate([[0], np.cumsum(np.cumsum(cover)[:-1] > 0)])
    found["n_repeat_words"] = sums[words.offsets[1:]] - sums[words.offsets[:-1]]
    return found


def _within_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal content of the same text."""
    return mix(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)))


def _first_of_equal(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    return np.unique(_within_text(hashes, text), return_index=True)[1]


def measure_texts(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and ``MEASURES`` (long) of every whole text.

    ``n_lines`` counts the lines that hold a word, ``n_dup_lines`` those of them
    that equal an earlier one, and ``n_repeat_words`` the words in a stretch of
    ``REPEAT_WINDOW`` words that the text has twice or more. Null and empty texts
    give zeros.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "_text"):
            found = measures(chunk.column(len(keep)))
            columns = [pa.array(found[name].astype(np.int64)) for name in MEASURES]
            yield pa.RecordBatch.from_arrays([*chunk.columns[:-1], *columns], [*keep, *MEASURES])

    kept = ", ".join(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in keep)
    texts = docs.select(*keep, F.col(text_col).cast("string").alias("_text"))
    return texts.mapInArrow(run, f"{kept}, {', '.join(f'{name} long' for name in MEASURES)}")


def level(rule: str) -> Column:
    """How bad a text is by a rule, in steps of equal ratio; 0 is the best."""
    part, whole = RULES[rule]
    ratio = F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return F.floor(F.log2(1 + 1000 * ratio) * STEPS_PER_DOUBLING).cast("int")


def allowed_rejections(good: int, share: float, error: float) -> int:
    """The most good texts of a sample that a rule may reject.

    With at most so many rejected of ``good``, an exact binomial test at level
    ``error`` shows that the true share is below ``share``; -1 if the sample is
    too small to show it.
    """
    if not good:
        return -1
    # Below 40 standard deviations under the mean, probabilities are far below any error.
    least = max(0, int(good * share - 40 * math.sqrt(good * share)) - 1)
    k = np.arange(least, int(good * share) + 1, dtype=float)
    first = math.lgamma(good + 1) - math.lgamma(least + 1) - math.lgamma(good - least + 1)
    first += least * math.log(share) + (good - least) * math.log1p(-share)
    steps = np.log((good - k[:-1]) / (k[:-1] + 1)) + math.log(share) - math.log1p(-share)
    reached = np.cumsum(np.exp(first + np.concatenate([[0.0], np.cumsum(steps)])))
    return least + int(np.searchsorted(reached, error, "right")) - 1 if reached[0] <= error else -1


def fit_cutoffs(
    measured: DataFrame, label_col: str, stratum_col: str, most_rejected: float = MOST_REJECTED, error: float = ERROR
) -> DataFrame:
    """Cutoffs by stratum, from all rows with ``MEASURES`` and a label (1 good, 0 bad).

    Of the allowed cutoffs of a rule, the one that tells bad from good texts best is
    taken; a rule that doesn't tell them apart, or has too few good texts to be sure,
    has none. Rows with another label or none are ignored; a null stratum is one like
    others. Returns ``stratum``, ``rule`` and ``cutoff`` (the lowest level rejected).
    """
    levels = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), level(rule).alias("level")) for rule in RULES)))
    good, bad = F.col(label_col) == 1, F.col(label_col) == 0
    counts = (
        measured.where(good | bad)
        .select(F.col(stratum_col).alias("stratum"), good.alias("good"), levels.alias("_at"))
        .groupBy("stratum", "_at.rule", "_at.level")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    # A rule and stratum has a few hundred levels at most, so its window is small.
    whole = Window.partitionBy("stratum", "rule")
    worst_first = whole.orderBy(F.desc("level"))
    tests = len(RULES) * max(measured.where(good).select(stratum_col).distinct().count(), 1)

    @F.pandas_udf("long")
    def allowed(sizes: pd.Series) -> pd.Series:
        known = {n: allowed_rejections(n, most_rejected / len(RULES), error / tests) for n in sizes.unique().tolist()}
        return sizes.map(known)

    sizes = counts.select(
        "stratum", "rule", "level",
        F.sum("good").over(worst_first).alias("good_rejected"),
        F.sum("bad").over(worst_first).alias("bad_rejected"),
        F.sum("good").over(whole).alias("all_good"),
        F.sum("bad").over(whole).alias("all_bad"),
    )
    gain = F.try_divide("bad_rejected", "all_bad") - F.try_divide("good_rejected", "all_good")
    return (
        sizes.where(F.col("good_rejected") <= allowed(F.col("all_good")))
        .withColumn("gain", gain)
        .where("gain > 0")
        .groupBy("stratum", "rule")
        .agg(F.max_by("level", F.struct("gain", "level")).alias("cutoff"))
    )


def apply_cutoffs(measured: DataFrame, cutoffs: DataFrame, stratum_col: str) -> DataFrame:
    """Add ``failed_rules`` (array of rule names) to rows with ``MEASURES``.

    Strata without cutoffs fail no rule.
    """
    by_stratum = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_cutoffs"))
    joined = measured.join(
        bounded_broadcast(by_stratum, MOST_BROADCAST_STRATA), F.col(stratum_col).eqNullSafe(F.col("stratum")), "left"
    )
    failed = F.array_compact(
        F.array(*(F.when(level(rule) >= F.try_element_at("_cutoffs", F.lit(rule)), F.lit(rule)) for rule in RULES))
    )
    return joined.withColumn("failed_rules", failed).drop("_cutoffs", "stratum")
