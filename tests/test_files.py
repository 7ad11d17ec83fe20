"""File readers and writers: CSV, text lines, metric logs, envelopes, metrics."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from streamlearn.sources.files import (
    append_metrics,
    concat_splits,
    positional_columns,
    scan_csv,
    scan_metrics_log,
    scan_text_lines,
)


def test_csv_text_and_log_files(spark):
    folder = tempfile.mkdtemp(prefix="run-files-", dir="/tmp")
    # Made-up messages with a quoted comma, a doubled quote and a line break.
    with open(os.path.join(folder, "train.csv"), "w", newline="") as f:
        f.write('Subject,Message,Spam/Ham\r\nOffer,"cheap, ""real"" pills",spam\r\nAgenda,"line one\nline two",ham\r\n')
    df = positional_columns(scan_csv(spark, os.path.join(folder, "train.csv"), "a string, b string, c string"))
    assert df.columns == ["feature0", "feature1", "feature2"]
    assert [tuple(r) for r in df.collect()] == [
        ("Offer", 'cheap, "real" pills', "spam"),
        ("Agenda", "line one\nline two", "ham"),
    ]
    assert scan_text_lines(spark, os.path.join(folder, "train.csv")).count() == 4
    log_dir = os.path.join(folder, "logs")
    os.makedirs(log_dir)
    with open(os.path.join(log_dir, "graph_sgd.txt"), "w") as f:
        f.write("0.5 1.0 0.667 0.75\n\nnan 0.2 0.3 0.4 \r\nbroken line\n0.1 0.2 0.3 0.35")
    rows = scan_metrics_log(spark, log_dir, model="sgd").orderBy("batch_no").collect()
    assert [r.batch_no for r in rows] == [1, 2, 3]
    assert rows[0].f1 == 0.667 and rows[2].accuracy == 0.35


def test_concat_splits_and_metrics_sink(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,)], "x int")
    both = concat_splits([("train", a), ("test", b)]).orderBy("split_ordinal").collect()
    assert [(r.x, r.split, r.split_ordinal) for r in both] == [(1, "train", 0), (2, "test", 1)]
    out = tempfile.mkdtemp(prefix="run-metrics-", dir="/tmp")
    report = spark.createDataFrame(
        [("sgd", 1, 0.5, 1.0, 0.667, 0.75), ("sgd", 2, 0.6, 0.7, 0.65, 0.8)],
        "model string, batch_id int, precision double, recall double, f1 double, accuracy double",
    )
    append_metrics(report, os.path.join(out, "table"))
    append_metrics(report.where(F.col("batch_id") == 2), os.path.join(out, "table"))
    assert spark.read.parquet(os.path.join(out, "table")).count() == 2


def test_a_replayed_batch_does_not_repeat_its_log_lines(spark, tmp_path):
    report = spark.createDataFrame(
        [("sgd", 1, 0.5, 0.25, 0.75, 1.0), ("sgd", 2, 1.0, 1.0, 1.0, 1.0)],
        "model string, batch_id long, precision double, recall double, f1 double, accuracy double",
    )
    for rows in (report, report.where("batch_id = 2")):
        append_metrics(rows, f"{tmp_path}/table", f"{tmp_path}/log")
    lines = spark.read.text(f"{tmp_path}/log").select("batch_id", "value").collect()
    assert sorted(map(tuple, lines)) == [(1, "0.5 0.25 0.75 1.0"), (2, "1.0 1.0 1.0 1.0")]
