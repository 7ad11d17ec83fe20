"""Training from bare JSON lines, without ids, topics or times.

Nothing tells a repeated line from new records, so every line counts. The stream's
checkpoint alone sees to it that each is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlearn.plans.inputs import english_stop_words
from streamlearn.plans.replay import csv_envelopes
from streamlearn.session import materialize, new_work_path
from streamlearn.sources import envelopes as env
from streamlearn.sources.files import read_envelope_stream
from streamlearn.sources.tables import read_table
from streamlearn.streaming.classifiers import StreamClassifiers
from streamlearn.streaming.envelope_stream import labelled_records, run_micro_batches
from streamlearn.streaming.sink import EpochSink

BAD_LINE_SCHEMA = "reason string, value string"


def train_from_plain_lines(spark: SparkSession, folder: str, root: str, stop_words, **options: str) -> StreamClassifiers:
    """Train the three classifiers from all new lines in ``folder``; malformed ones are stored at ``root``.

    ``options`` are those of Spark's text source, such as ``maxFilesPerTrigger``.
    """
    sink, models = EpochSink(spark, root), StreamClassifiers(spark, f"{root}/models", stop_words)

    def process(batch: DataFrame, batch_id: int, key: str) -> None:
        if sink.is_committed(key):
            return
        # Numbers become fixed once they are written.
        lines = materialize(batch.select(F.monotonically_increasing_id().alias("env_id"), "value"), f"{root}/lines/{key}")
        sink.write("quarantine", env.with_parsed(lines).where("reason is not null").select("reason", "value"), key)
        records = labelled_records(lines).withColumn("order", F.monotonically_increasing_id())
        sink.commit(key, models.learn(records, key))

    run_micro_batches(read_envelope_stream(spark, "text", folder, **options), process, f"{root}/_checkpoint")
    return models


def stream_train_from_plain_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final states of the classifiers after training from the raw CSV files, sent as JSON lines."""
    root = new_work_path(spark, "plain-lines")
    files = read_table(spark, data_dir, "csv_files").where("dataset = 'spam' and split = 'train'")
    csv_envelopes(files).select(F.col("envelope").alias("value")).write.text(f"{root}/lines")
    return train_from_plain_lines(spark, f"{root}/lines", f"{root}/run", english_stop_words(spark, data_dir)).final_states()
