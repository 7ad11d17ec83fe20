"""Readers and writers for data kept as files rather than table columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlearn.sources import envelopes as env
from streamlearn.sources import metric_logs


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """CSV files with a header row; quoted fields may hold commas, quotes and line breaks.

    With a schema nothing is inferred; without one types are inferred, which
    costs an extra pass and is meant for exploration only.
    """
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def positional_columns(df: DataFrame, prefix: str = "feature") -> DataFrame:
    """Rename columns by position to feature0, feature1, ... (header names ignored)."""
    return df.toDF(*[f"{prefix}{i}" for i in range(len(df.columns))])


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of text files, terminators removed, with the file name."""
    return spark.read.text(path).withColumn("file", F.input_file_name())


def read_envelope_stream(spark: SparkSession, fmt: str, path: str | None = None, **options: str) -> DataFrame:
    """An unbounded source of envelope lines as a ``value`` column.

    ``text`` reads new files of JSON lines; ``parquet`` reads files of the
    envelope table (declared schema); ``socket`` reads lines from a host and
    port given in ``options`` (no replay, so no exactly-once guarantee).
    """
    reader = spark.readStream.format(fmt).options(**options)
    if fmt == "parquet":
        reader = reader.schema(env.ENVELOPE_TABLE_SCHEMA)
    return reader.load(path) if path is not None else reader.load()


def concat_splits(splits: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Ordered UNION ALL of a dataset's files, tagged with split name and ordinal."""
    out = None
    for ordinal, (name, df) in enumerate(splits):
        tagged = df.withColumn("split", F.lit(name)).withColumn("split_ordinal", F.lit(ordinal))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no splits given")
    return out


def scan_metrics_log(spark: SparkSession, path: str, model: str | None = None) -> DataFrame:
    """Metric log files: one typed row per logged batch, numbered per file."""
    logs = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("path"), F.col("value").alias("content")
    )
    logs = logs.select(
        F.xxhash64("path").alias("log_id"),
        F.lit(model).cast("string").alias("model"),
        F.lit(None).cast("bigint").alias("run_id"),
        "path",
        "content",
    )
    return metric_logs.parse_metric_logs(logs)


def append_metrics(report: DataFrame, path: str, text_path: str | None = None) -> None:
    """Store per-model, per-batch metrics; re-writing a batch replaces it.

    ``report`` needs model, batch_id, precision, recall, f1, accuracy. The
    table is partitioned by model and batch_id with dynamic overwrite, so a
    replayed batch is idempotent. ``text_path`` also writes the four numbers
    space-separated per line, the log format, in one folder per model and batch.
    """

    def replacing(rows: DataFrame) -> DataFrameWriter:
        return rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("model", "batch_id")

    replacing(report).parquet(path)
    if text_path is not None:
        line = F.concat_ws(" ", *[F.col(c).cast("string") for c in metric_logs.METRIC_NAMES])
        replacing(report.select(line.alias("value"), "model", "batch_id")).text(text_path)
