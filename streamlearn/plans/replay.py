"""Producer-side jobs: cutting datasets into batches and packing envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlearn.operators.batching import (
    assign_batch_numbers,
    filter_short_batches as filter_short_batches_op,
)
from streamlearn.operators.envelopes import (
    columnar_envelope,
    grouped_columnar,
    in_row_batches,
    keyed_envelope,
    write_envelopes,
)
from streamlearn.session import materialize, new_work_path
from streamlearn.sources.file_text import (
    POSITIONAL_FIELDS,
    file_lines,
    parse_record,
    parsed_records,
)
from streamlearn.sources.shards import PIXELS
from streamlearn.sources.tables import read_table

BATCH_SIZE = 100
FILE_KEY = ("dataset", "split")


def assign_batches(spark: SparkSession, data_dir: str, size: int = BATCH_SIZE) -> DataFrame:
    """Every dataset file's messages in line order, cut into batches of 100."""
    messages = read_table(spark, data_dir, "messages").select("msg_id", *FILE_KEY, "line_no")
    return assign_batch_numbers(messages, FILE_KEY, ["line_no"], size).select(
        "msg_id", *FILE_KEY, "batch_no", "batch_pos"
    )


def filter_short_batches(spark: SparkSession, data_dir: str, size: int = BATCH_SIZE) -> DataFrame:
    """Only the batches the replay tool sends: a short last batch needs size - 1 rows."""
    batched = assign_batches(spark, data_dir, size)
    return filter_short_batches_op(batched, FILE_KEY, size, tail="replay").select(
        "msg_id", *FILE_KEY, "batch_no"
    )


def replay_messages_as_envelopes(spark: SparkSession, data_dir: str, size: int = BATCH_SIZE) -> DataFrame:
    """Columnar envelopes of 100 messages per dataset file, written per dataset and split."""
    messages = read_table(spark, data_dir, "messages")
    batched = assign_batch_numbers(messages, FILE_KEY, ["line_no"], size)
    envelopes = grouped_columnar(
        batched,
        [*FILE_KEY, "batch_no"],
        "line_no",
        {"ids": "msg_id", "feature0": "subject", "feature1": "body", "feature2": "label"},
    )
    out = new_work_path(spark, "message-envelopes")
    table = materialize(envelopes, f"{out}/table")
    write_envelopes(table, f"{out}/lines", partition_by=FILE_KEY)
    return table.select(*FILE_KEY, "batch_no", "n_records", "first_line_no", "envelope")


def csv_envelopes(files: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Envelopes of raw CSV files' well-formed records: file_id, batch_no, n_records, envelope."""
    recs = parsed_records(files, ("file_id",))
    good = F.transform(
        F.filter("records", lambda r: r["n_fields"] == 3), lambda r: parse_record(r["text"])
    )
    batches = recs.select("file_id", F.explode(in_row_batches(good, size)).alias("_b"))
    return batches.select(
        "file_id",
        "_b.batch_no",
        F.size("_b.items").cast("int").alias("n_records"),
        columnar_envelope(F.col("_b.items"), {f: f for f in POSITIONAL_FIELDS}).alias("envelope"),
    )


def replay_csv_as_envelopes(spark: SparkSession, data_dir: str, size: int = BATCH_SIZE) -> DataFrame:
    """Columnar envelopes of 100 well-formed records per raw CSV file."""
    envelopes = csv_envelopes(read_table(spark, data_dir, "csv_files"), size)
    out = new_work_path(spark, "csv-envelopes")
    table = materialize(envelopes, f"{out}/table")
    write_envelopes(table, f"{out}/lines")
    return table


def replay_files_as_line_envelopes(spark: SparkSession, data_dir: str, size: int = BATCH_SIZE) -> DataFrame:
    """JSON arrays of 100 lines per file, each line followed by '\\n'."""
    files = read_table(spark, data_dir, "csv_files")
    lines = F.transform(file_lines(F.col("content")), lambda l: F.concat(l, F.lit("\n")))
    batches = files.select("file_id", F.explode(in_row_batches(lines, size)).alias("_b"))
    envelopes = batches.select(
        "file_id",
        "_b.batch_no",
        F.size("_b.items").cast("int").alias("n_lines"),
        F.to_json("_b.items").alias("envelope"),
    )
    out = new_work_path(spark, "line-envelopes")
    table = materialize(envelopes, f"{out}/table")
    write_envelopes(table, f"{out}/lines")
    return table


def _positions_batches(data: str, labels: str, size: int):
    n = F.greatest(F.coalesce(F.size(data), F.lit(0)), F.coalesce(F.size(labels), F.lit(0)))
    pos = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    return in_row_batches(pos, size)


def replay_pixel_shards_as_envelopes(spark: SparkSession, data_dir: str, size: int = BATCH_SIZE) -> DataFrame:
    """Keyed wide envelopes of 100 images: position -> {feature0..feature47, label}."""
    shards = read_table(spark, data_dir, "pixel_shards")
    batches = shards.select(
        "shard_id", "data", "labels", F.explode(_positions_batches("data", "labels", size)).alias("_b")
    )

    def record(p):
        image = F.get(F.col("data"), p)
        return F.struct(
            *[F.get(image, i).alias(f"feature{i}") for i in range(PIXELS)],
            F.get(F.col("labels"), p).alias("label"),
        )

    envelopes = batches.select(
        "shard_id",
        "_b.batch_no",
        F.size("_b.items").cast("int").alias("n_records"),
        keyed_envelope(F.col("_b.items"), record).alias("envelope"),
    )
    out = new_work_path(spark, "pixel-envelopes")
    table = materialize(envelopes, f"{out}/table")
    write_envelopes(table, f"{out}/lines")
    return table


def replay_sprite_shards_as_envelopes(spark: SparkSession, data_dir: str, size: int = BATCH_SIZE) -> DataFrame:
    """Keyed envelopes of 100 nested images: position -> {img, label}."""
    shards = read_table(spark, data_dir, "sprite_shards")
    batches = shards.select(
        "shard_id", "img", "label", F.explode(_positions_batches("img", "label", size)).alias("_b")
    )

    def record(p):
        return F.struct(
            F.get(F.col("img"), p).alias("img"), F.get(F.col("label"), p).alias("label")
        )

    envelopes = batches.select(
        "shard_id",
        "_b.batch_no",
        F.size("_b.items").cast("int").alias("n_records"),
        keyed_envelope(F.col("_b.items"), record).alias("envelope"),
    )
    out = new_work_path(spark, "sprite-envelopes")
    table = materialize(envelopes, f"{out}/table")
    write_envelopes(table, f"{out}/lines")
    return table
