"""Mini-batch k-means over a stream, with a state that is a sum.

A centre is the mean of all rows that joined it, so the state holds sums and counts,
document frequencies and label votes. Each micro-batch stores only what it adds, and
the state is the sum of all versions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlearn.operators import kmeans as km
from streamlearn.operators.features import smoothed_idf, term_counts, tfidf
from streamlearn.operators.model_store import VersionedStore
from streamlearn.plans.inputs import with_terms
from streamlearn.session import materialize
from streamlearn.sources import envelopes as env
from streamlearn.streaming.envelope_stream import (
    RECORD_ID, TRAIN_TOPIC, each_envelope_once, run_micro_batches, stream_records,
)

# ``part`` says what a row adds to: start (a first centre), sum, count, df, corpus or vote.
STATE_KEYS = ("part", "cluster", "term", "label")
STATE_SCHEMA = "part string, cluster int, term string, label string, value double, n bigint"


def body_terms(docs: DataFrame, stop_words) -> DataFrame:
    """Occurrences of each TF-IDF term in the records' bodies."""
    return term_counts(with_terms(docs, stop_words, RECORD_ID), RECORD_ID, F.col("terms"))


def cluster_state(store: VersionedStore) -> DataFrame:
    """The sum of all committed changes; empty before the first."""
    latest = store.latest()
    if latest is None:
        return store.spark.createDataFrame([], STATE_SCHEMA)
    return store.load(latest["version"], keys=STATE_KEYS)


def running_idf(state: DataFrame) -> DataFrame:
    """(term, df, idf) over all rows seen so far."""
    n = state.where("part = 'corpus'").agg(F.sum("n")).first()[0] or 0
    return smoothed_idf(state.where("part = 'df'").select("term", F.col("n").alias("df")), n)


def cluster_centres(state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cluster, term, value) and (cluster, n); a centre without rows is still its first vector."""
    counts = state.where("part = 'count'").select("cluster", "n")
    members = F.broadcast(counts.withColumnRenamed("n", "members"))
    joined = F.col("members") > 0
    held = state.where("part in ('start', 'sum')").join(members, "cluster").select(
        "cluster", "term", F.when(joined, F.col("value") / F.col("members")).otherwise(F.col("value")).alias("value"),
        (F.col("part") == F.when(joined, "sum").otherwise("start")).alias("valid"),
    )
    return held.where("valid and value <> 0").select("cluster", "term", "value"), counts


def _part(name: str, rows: DataFrame, **columns: str) -> DataFrame:
    kinds = {"cluster": "int", "term": "string", "label": "string", "value": "double", "n": "bigint"}
    values = [F.col(columns[c]).cast(kind).alias(c) if c in columns else F.lit(None).cast(kind).alias(c) for c, kind in kinds.items()]
    return rows.select(F.lit(name).alias("part"), *values)


def train_clusters_stream(
    spark: SparkSession, stream: DataFrame, root: str, stop_words, k: int = 2, seed: int = 0,
    processing_time: str | None = None, labelled_only: bool = True,
) -> VersionedStore:
    """Per training micro-batch: update running document frequencies, build
    TF-IDF vectors with them and take one mini-batch k-means step.

    The first micro-batch with any term gives the starting centres; rows before it
    don't count. Labels only vote for what a cluster stands for. With
    ``labelled_only`` other rows are left out.
    """
    store = VersionedStore(spark, f"{root}/model")

    def process(batch: DataFrame, batch_id: int, key: str) -> None:
        if store.has_source(key):
            return
        path = f"{root}/batches/{key}"
        records = stream_records(env.with_parsed(batch.where(F.col("topic") == TRAIN_TOPIC)))
        docs = materialize(records.where("label is not null") if labelled_only else records, f"{path}/records")
        counts = materialize(body_terms(docs, stop_words), f"{path}/terms")
        started = store.latest() is not None
        if docs.isEmpty() or (not started and counts.isEmpty()):
            return
        added = [
            _part("df", counts.groupBy("term").agg(F.count("*").alias("n")), term="term", n="n"),
            _part("corpus", docs.agg(F.count("*").alias("n")), n="n"),
        ]
        state = reduce(DataFrame.unionByName, [cluster_state(store), *added]).groupBy(*STATE_KEYS).agg(
            F.sum("value").alias("value"), F.sum("n").alias("n")
        )
        # Summing all versions is the costly part, and the steps below read the sum several times.
        state = materialize(state, f"{path}/state")
        vectors = tfidf(counts, running_idf(state), RECORD_ID).select(RECORD_ID, "term", "weight")
        vectors = materialize(vectors, f"{path}/vectors")
        if started:
            centres, sizes = cluster_centres(state)
            clusters = sorted(row.cluster for row in sizes.collect())
        else:
            first = km.kmeans_plus_plus(vectors, vectors.select(RECORD_ID).distinct(), RECORD_ID, k, seed)
            centres = materialize(first.select("cluster", "term", "value"), f"{path}/start")
            added.append(_part("start", centres, cluster="cluster", term="term", value="value"))
            clusters = sorted(row.cluster for row in centres.select("cluster").distinct().collect())
        assigned = materialize(km.assign(vectors, docs.select(RECORD_ID), centres, RECORD_ID, clusters), f"{path}/assigned")
        sums = vectors.join(assigned.select(RECORD_ID, "cluster"), RECORD_ID).groupBy("cluster", "term").agg(F.sum("weight").alias("value"))
        every = spark.createDataFrame([(c,) for c in clusters], "cluster int")
        members = every.join(assigned, "cluster", "left").groupBy("cluster").agg(F.count(RECORD_ID).alias("n"))
        votes = assigned.join(docs.where("label is not null").select(RECORD_ID, "label"), RECORD_ID).groupBy("cluster", "label").agg(F.count("*").alias("n"))
        added += [
            _part("sum", sums, cluster="cluster", term="term", value="value"),
            _part("count", members, cluster="cluster", n="n"),
            _part("vote", votes, cluster="cluster", label="label", n="n"),
        ]
        store.commit_next(reduce(DataFrame.unionByName, added), STATE_KEYS, kind="delta", source=key, rows=docs.count())

    run_micro_batches(each_envelope_once(stream), process, f"{root}/_checkpoint", processing_time)
    return store
