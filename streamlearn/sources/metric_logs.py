"""Metric logs: one text per model run, one line per evaluated batch.

A line holds precision, recall, F1 and accuracy separated by spaces. Each log
is one row, so lines are split, classified and numbered inside the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlearn.functions.text import trim_space

METRIC_NAMES = ("precision", "recall", "f1", "accuracy")
# A decimal number (optional sign, digits with optional fraction, optional
# exponent) or nan in any case.
NUMBER_PATTERN = r"^(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan))$"


def log_lines(content: Column) -> Column:
    """Lines ending at '\\n' with a trailing '\\r' removed; an unterminated last line counts."""
    parts = F.split(content, "\n", -1)
    n = F.size(parts)
    parts = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.greatest(n - 1, F.lit(0)))).otherwise(parts)
    return F.transform(parts, lambda l: F.regexp_replace(l, "\r$", ""))


def classify_lines(content: Column) -> Column:
    """Array of (blank, is_batch, fields) per line."""

    def one(line: Column) -> Column:
        t = trim_space(line)
        fields = F.split(t, " +", -1)
        numeric = F.forall(fields, lambda f: f.rlike(NUMBER_PATTERN))
        blank = F.length(t) == 0
        return F.struct(
            blank.alias("blank"),
            (~blank & (F.size(fields) == 4) & numeric).alias("is_batch"),
            fields.alias("fields"),
        )

    return F.transform(log_lines(content), one)


def parse_metric_logs(logs: DataFrame) -> DataFrame:
    """One row per (log_id, batch_no) with the four metrics as doubles."""
    batches = F.filter(classify_lines(F.col("content")), lambda s: s["is_batch"])
    exploded = logs.select(
        "log_id", "model", "run_id", F.posexplode(batches).alias("_pos", "_b")
    )
    return exploded.select(
        "log_id",
        (F.col("_pos") + 1).cast("bigint").alias("batch_no"),
        "model",
        "run_id",
        *[F.col("_b.fields")[i].cast("double").alias(name) for i, name in enumerate(METRIC_NAMES)],
    )


def count_logged_batches(logs: DataFrame) -> DataFrame:
    """Per log: non-blank, batch, bad and blank line counts."""
    lines = classify_lines(F.col("content"))
    n_blank = F.size(F.filter(lines, lambda s: s["blank"]))
    n_batches = F.size(F.filter(lines, lambda s: s["is_batch"]))
    n_nonblank = F.size(lines) - n_blank
    return logs.select(
        "log_id",
        "model",
        n_nonblank.cast("bigint").alias("n_nonblank"),
        n_batches.cast("bigint").alias("n_batches"),
        (n_nonblank - n_batches).cast("bigint").alias("n_bad"),
        n_blank.cast("bigint").alias("n_blank"),
    )


def metric_series(parsed: DataFrame) -> DataFrame:
    """Long form: one row per (log_id, batch_no, metric) with model and value."""
    return parsed.unpivot(
        ["log_id", "batch_no", "model"], list(METRIC_NAMES), "metric", "value"
    ).select("log_id", "batch_no", "metric", "model", "value")
