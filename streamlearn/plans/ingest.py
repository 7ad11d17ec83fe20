"""Jobs over raw inputs: CSV file texts, file lines, envelopes, shards, logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlearn.session import new_work_path
from streamlearn.sources import envelopes as env
from streamlearn.sources import metric_logs as logs
from streamlearn.sources import shards
from streamlearn.sources.file_text import (
    POSITIONAL_FIELDS,
    exploded_lines,
    parse_record,
    parsed_records,
)
from streamlearn.sources.tables import read_table

INGESTED_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("record_no", T.LongType()),
        *[T.StructField(f, T.StringType()) for f in POSITIONAL_FIELDS],
        T.StructField("dataset", T.StringType()),
        T.StructField("split", T.StringType()),
    ]
)


def csv_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-header record of every CSV file with its field count and fields."""
    files = read_table(spark, data_dir, "csv_files")
    recs = parsed_records(files, ("file_id", "dataset", "split"))
    return recs.select("file_id", "dataset", "split", F.explode("records").alias("_r")).select(
        "file_id", "dataset", "split", "_r.record_no", "_r.n_fields", F.col("_r.text").alias("record")
    )


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed positional message table from raw CSV texts, bad-width records quarantined.

    Writes the messages partitioned by dataset and split, and the quarantine
    beside them; returns the written messages.
    """
    out = new_work_path(spark, "csv-ingest")
    records = csv_file_records(spark, data_dir)
    good = records.where(F.col("n_fields") == 3).select(
        "file_id", "record_no", parse_record(F.col("record")).alias("_p"), "dataset", "split"
    ).select("file_id", "record_no", *[F.col(f"_p.{f}") for f in POSITIONAL_FIELDS], "dataset", "split")
    good.write.mode("overwrite").partitionBy("dataset", "split").parquet(f"{out}/messages")
    records.where(F.col("n_fields") != 3).write.mode("overwrite").parquet(f"{out}/quarantine")
    table = spark.read.schema(INGESTED_SCHEMA).parquet(f"{out}/messages")
    return table.select("file_id", "dataset", "split", "record_no", *POSITIONAL_FIELDS)


def scan_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw CSV file as plain text lines, numbered from 1."""
    files = read_table(spark, data_dir, "csv_files")
    return exploded_lines(files, ("file_id",))


def malformed_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad envelope lines with their reason: not_json, missing_array, length_mismatch."""
    return env.malformed(read_table(spark, data_dir, "envelopes"))


def unpack_pixel_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per flat image, paired with its label by position."""
    return shards.unpack_pixel_shards(read_table(spark, data_dir, "pixel_shards"))


def unpack_sprite_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per nested image, paired with its label by position."""
    return shards.unpack_sprite_shards(read_table(spark, data_dir, "sprite_shards"))


def widen_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat images spread over 48 pixel columns next to their labels."""
    return shards.widen_pixels(unpack_pixel_shards(spark, data_dir))


def parse_metric_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per logged batch of every metric log."""
    return logs.parse_metric_logs(read_table(spark, data_dir, "metric_logs"))


def count_logged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log: non-blank, batch, bad and blank line counts."""
    return logs.count_logged_batches(read_table(spark, data_dir, "metric_logs"))


def metric_series_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric values by log, batch number and metric name (all four metrics)."""
    return logs.metric_series(parse_metric_logs(spark, data_dir))
