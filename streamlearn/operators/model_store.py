"""Versioned model state on shared storage, with manifests written last.

Layout below a store root:

* ``data/version=<v>/``  the rows of version v (a snapshot, or a delta when the
  state is a sum that later versions add to)
* ``manifests/version=<v>/`` one row per committed version, written after its
  data; readers ignore versions without a manifest, so a crash mid-write
  never exposes half a model.
* ``delta_blocks/<run>/`` and ``manifest_blocks/<run>/``: many delta versions
  written by one job, as tables with a ``version`` column sorted by version
  (one folder per version would mean millions of folders for a large input;
  sorted files let readers skip row groups by version instead).
* ``merged/<run>/`` and ``merges/``: all deltas up to some version as one table,
  and one row for each such table that is complete. Loading starts from the newest
  and reads only the deltas after it.

All I/O goes through Spark, so a store can live on any file system the
cluster reads. Re-committing a version overwrites its folder, which makes a
replayed micro-batch idempotent.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlearn.session import read_if_present
from streamlearn.operators.ordinal import ordinal_within

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("last_batch", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("steps", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("params", T.StringType()),
    ]
)


MERGE_SCHEMA = "version long, folder string"
MERGE_EVERY = 100
"""Deltas that a stream adds before they are merged: the most that loading reads."""


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def data_path(self) -> str:
        return f"{self.root}/data"

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/manifests"

    def _read(self, path: str, schema: T.StructType | None = None) -> DataFrame | None:
        return read_if_present(self.spark, path, schema)

    def manifests(self) -> DataFrame:
        """Committed versions, one row each."""
        parts = [
            self._read(self.manifest_path, MANIFEST_SCHEMA),
            self._read(f"{self.root}/manifest_blocks/*", MANIFEST_SCHEMA),
        ]
        parts = [p.select(*MANIFEST_SCHEMA.fieldNames()) for p in parts if p is not None]
        if not parts:
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def latest(self) -> dict | None:
        """The newest committed manifest as a dict, or None."""
        row = self.manifests().orderBy(F.col("version").desc()).limit(1).collect()
        return row[0].asDict() if row else None

    def has_source(self, source: str) -> bool:
        """Whether a committed version came from this batch."""
        return not self.manifests().where(F.col("source") == source).isEmpty()

    def commit_next(self, df: DataFrame, merge_keys: tuple[str, ...] = (), **manifest) -> int:
        """Commit ``df`` under the number after the newest one; see ``commit``.

        With ``merge_keys``, deltas are merged each ``MERGE_EVERY`` versions; see ``compact``.
        """
        latest = self.latest()
        version = self.commit(df, latest["version"] + 1 if latest else 1, **manifest)
        if merge_keys and version % MERGE_EVERY == 0:
            self.compact(merge_keys)
        return version

    def _write_manifests(self, rows: list[tuple], params: dict | None = None) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        text = json.dumps(params, sort_keys=True) if params else None
        df = self.spark.createDataFrame(
            [(*r, now, text) for r in rows], MANIFEST_SCHEMA
        )
        # Overwrite only the versions written here.
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "version"
        ).parquet(self.manifest_path)

    def commit(
        self,
        df: DataFrame,
        version: int,
        kind: str = "snapshot",
        last_batch: int | None = None,
        source: str | None = None,
        rows: int | None = None,
        steps: int | None = None,
        params: dict | None = None,
    ) -> int:
        """Write one version's rows, then its manifest.

        ``params`` records how the model's features were made (field,
        analyzer, hash, width), so a scoring job can check it builds the same.
        """
        df.write.mode("overwrite").parquet(f"{self.data_path}/version={version}")
        self._write_manifests([(version, kind, last_batch, source, rows, steps)], params)
        return version

    def commit_deltas(self, deltas: DataFrame, version_col: str, manifests: DataFrame) -> None:
        """Write many delta versions in one pass, then all their manifests.

        ``manifests`` has one row per version: (version, last_batch, rows). It
        is written by Spark, so the number of versions is not bounded by the
        driver, and versions become rows, not folders.
        """
        block = uuid.uuid4().hex[:12]
        (
            deltas.withColumnRenamed(version_col, "version").withColumn("block", F.lit(block))
            .repartitionByRange("version")
            .sortWithinPartitions("version")
            .write.mode("overwrite")
            .parquet(f"{self.root}/delta_blocks/{block}")
        )
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = manifests.select(
            F.col("version").cast("bigint"),
            F.lit("delta").alias("kind"),
            F.col("last_batch").cast("bigint"),
            F.lit(block).alias("source"),
            F.col("rows").cast("bigint"),
            F.lit(None).cast("bigint").alias("steps"),
            F.lit(now).cast("timestamp").alias("committed_at"),
            F.lit(None).cast("string").alias("params"),
        )
        rows.write.mode("overwrite").parquet(f"{self.root}/manifest_blocks/{block}")

    def load(self, version: int, keys: tuple[str, ...] = ()) -> DataFrame:
        """The rows of one committed version.

        A version stored as a delta is the sum of all deltas up to it; ``keys``
        names the columns that tell its rows apart.
        """
        if not keys:
            return self.spark.read.parquet(f"{self.data_path}/version={version}")
        return self.history(keys, version).drop("n_versions", "last_version")

    def history(self, keys: tuple[str, ...], upto: int | None = None) -> DataFrame:
        """The sum of all deltas up to a version, and which of them changed each row.

        ``n_versions`` counts the versions that hold a row with these keys, and
        ``last_version`` is the newest of them. A version has at most one row per key.
        """
        merge = self._newest_merge(upto)
        rows = self.committed_rows(upto, after=merge["version"] if merge else None)
        rows = rows.withColumn("n_versions", F.lit(1).cast("long")).withColumnRenamed("version", "last_version")
        rows = rows.withColumn("last_version", F.col("last_version").cast("long"))
        if merge:
            rows = rows.unionByName(self.spark.read.parquet(f"{self.root}/merged/{merge['folder']}"))
        sums = [F.sum(c).alias(c) for c in rows.columns if c not in (*keys, "last_version")]
        return rows.groupBy(*keys).agg(*sums, F.max("last_version").alias("last_version"))

    def _newest_merge(self, upto: int | None = None) -> dict | None:
        merges = self._read(f"{self.root}/merges", MERGE_SCHEMA)
        if merges is None:
            return None
        if upto is not None:
            merges = merges.where(F.col("version") <= upto)
        row = merges.orderBy(F.col("version").desc(), "folder").limit(1).collect()
        return row[0].asDict() if row else None

    def compact(self, keys: tuple[str, ...]) -> int | None:
        """Merge all committed deltas into one table, so that loading need not read each of them.

        The table counts from the moment its single row in ``merges`` is written. Until
        then, and if the job stops halfway, readers use the deltas, which stay in place:
        older versions can still be loaded. Returns the version that the table stands
        for, or None for an empty store; does nothing if that version is merged already.
        """
        latest = self.latest()
        if latest is None:
            return None
        if not self.manifests().where(F.col("kind") != "delta").isEmpty():
            raise ValueError(f"{self.root} holds whole states, which don't add up")
        version, merge = latest["version"], self._newest_merge()
        if merge is None or merge["version"] < version:
            folder = uuid.uuid4().hex[:12]
            self.history(keys, version).write.parquet(f"{self.root}/merged/{folder}")
            done = self.spark.createDataFrame([(version, folder)], MERGE_SCHEMA)
            done.coalesce(1).write.mode("append").parquet(f"{self.root}/merges")
        return version

    def committed_rows(self, upto: int | None = None, after: int | None = None) -> DataFrame:
        """Rows of every committed version up to ``upto`` and later than ``after``, with ``version``.

        Only versions with a manifest count. The manifest table has one row
        per version; it is joined by shuffle, or broadcast by adaptive
        execution when small.
        """
        parts = []
        snapshots = self._read(self.data_path)
        if snapshots is not None:
            parts.append(snapshots)
        blocks = self._read(f"{self.root}/delta_blocks/*")
        if blocks is not None:
            # A block whose manifests were never written is a run that stopped halfway.
            named = self.manifests().select("version", F.col("source").alias("block"))
            parts.append(blocks.join(named, ["version", "block"], "left_semi").drop("block"))
        if not parts:
            raise FileNotFoundError(f"no versions stored below {self.root}")
        data = parts[0]
        for p in parts[1:]:
            data = data.unionByName(p, allowMissingColumns=True)
        if upto is not None:
            data = data.where(F.col("version") <= upto)
        if after is not None:
            data = data.where(F.col("version") > after)
        committed = self.manifests().select("version")
        return data.join(committed, "version", "left_semi")


def latest_committed(versions: DataFrame) -> DataFrame:
    """Per model, the committed version with the greatest committed_at.

    Ties go to the greater version_id. Uncommitted versions (committed_at
    NULL) are never chosen. The version table is metadata: one row per stored
    state.
    """
    committed = versions.where(F.col("committed_at").isNotNull())
    pick = F.max_by(
        F.struct("version_id", "run_id", "version", "last_batch"),
        F.struct("committed_at", "version_id"),
    )
    return committed.groupBy("model").agg(pick.alias("_v")).select("model", "_v.*")


def weight_rows(weights: DataFrame) -> DataFrame:
    """Stored weights with repeated copies of one (version, label, feature) dropped."""
    return weights.dropDuplicates(["version_id", "label", "feature"])


def version_audit(versions: DataFrame, weights: DataFrame) -> DataFrame:
    """Per training run: versions, committed, incomplete, replayed, empty committed.

    A version is replayed when its last_batch equals that of the run's
    previous version (in version order). Versions are numbered within their
    run by distributed numbering and joined to their predecessor on (run,
    number - 1), so a run with most of the versions is not one task's work.
    """
    numbered = ordinal_within(
        versions.select("version_id", "run_id", "model", "version", "last_batch", "committed_at"),
        ["run_id"], ["version", "version_id"], name="_k",
    )
    previous = numbered.select("run_id", (F.col("_k") + 1).alias("_k"), F.col("last_batch").alias("_prev"))
    with_weights = weights.select("version_id").distinct().withColumn("_has", F.lit(True))
    flagged = (
        numbered.join(previous, ["run_id", "_k"], "left")
        .withColumn("_replayed", F.col("_prev").isNotNull() & (F.col("last_batch") == F.col("_prev")))
        .join(with_weights, "version_id", "left")
    )
    committed = F.col("committed_at").isNotNull()
    return flagged.groupBy("run_id").agg(
        F.first("model").alias("model"),
        F.count(F.lit(1)).alias("n_versions"),
        F.count_if(committed).alias("n_committed"),
        F.count_if(~committed).alias("n_incomplete"),
        F.count_if(F.col("_replayed")).alias("n_replayed"),
        F.count_if(committed & F.col("_has").isNull()).alias("n_empty_committed"),
        F.max(F.when(committed, F.col("version"))).alias("newest_committed"),
    )
