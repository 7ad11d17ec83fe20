"""Session-level helpers: the shared work folder and lineage cutting.

Jobs that must write tables (versioned models, replayed envelopes, ingested
messages) write below the folder named by ``spark.checkpoint.dir``. On a cluster
that setting names shared storage. Without it they write below the session's
warehouse folder, which a cluster shares too.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the checkpoint folder, else the warehouse."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the work root for one run of a job."""
    return f"{work_root(spark)}/streamlearn/{name}-{uuid.uuid4().hex[:12]}"


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet.

    Any other failure to read it is raised: it must not pass for an empty table.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back.

    Cuts the lineage of iterative jobs and gives adaptive execution real
    statistics for the next step (for example to broadcast a small model).
    The schema is known, so no job has to infer it from the files.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def bucketed(df: DataFrame, path: str, key: str, buckets: int) -> Iterator[DataFrame]:
    """Write ``df`` at ``path`` in buckets by ``key`` and give it back as a table.

    Spark joins and groups such a table by its key without a shuffle. It knows the buckets
    from its catalog, where the table has an entry until the block ends; the files stay.
    ``df`` should be partitioned by ``key`` into as many partitions, or there are more files.
    """
    spark, name = df.sparkSession, f"streamlearn_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, key).option("path", path).saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def run_together(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps in one thread each and return their results in order.

    The Spark jobs of small steps leave most cores idle, so their fixed costs overlap. If
    a step fails, its error is raised once all have ended.
    """
    # The threads belong to the caller's job group, so stopping a stream stops their jobs too.
    inherit = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        return [started.result() for started in [pool.submit(inherit(step)) for step in steps]]


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast-hint ``df`` only when it has at most ``max_rows`` rows.

    Counting is cheap for the tables this is used on (models and per-partition
    statistics that were just written). Above the bound no hint is given and
    Spark picks a shuffle join, with adaptive skew handling.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
