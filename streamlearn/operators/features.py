"""Sparse feature tables: hashed term frequencies and TF-IDF.

A feature table is long and sparse: one row per non-zero (document, feature).
Documents are hash-partitioned by id once, before tokenizing; tokens are then
exploded, counted and normalised inside those partitions, so the per-document
aggregate and the unit-length window reuse that partitioning and add no
shuffle of their own.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlearn.functions.hashing import N_FEATURES, bucket_of, sign_of, token_hashes
from streamlearn.operators.skew import salted_join

# Vocabularies up to this many terms are broadcast into the TF-IDF join.
MAX_BROADCAST_TERMS = 2_000_000
# Above it, terms with df of at least 1/HOT_TERM_SHARE of the top df are salted.
HOT_TERM_SHARE = 1_000
HOT_TERM_SALTS = 64
CHARACTERS_PER_TASK = 8_000_000


def by_document(docs: DataFrame, id_col: str) -> DataFrame:
    """Hash-partition documents by id so per-document work stays local.

    Call this on the raw documents, before adding token columns: expressions
    added after the exchange are evaluated in the (many) shuffle partitions,
    not in the scan tasks.

    Tokens take about thirty times the memory of their text, so the number of
    partitions follows the length of all texts, which is measured first.
    """
    words = [f.name for f in docs.schema if f.dataType in (T.StringType(), T.ArrayType(T.StringType()))]
    length = docs.agg(F.sum(F.length(F.concat_ws(" ", *words)))).first()[0] or 0
    least = docs.sparkSession.sparkContext.defaultParallelism
    return docs.repartition(max(least, math.ceil(length / CHARACTERS_PER_TASK)), id_col)


def l2_normalize(
    features: DataFrame, group: Sequence[str], value: str = "value", out: str = "value"
) -> DataFrame:
    """Divide ``value`` by the Euclidean norm of its group (rows of one vector)."""
    w = Window.partitionBy(*group)
    norm = F.sqrt(F.sum(F.col(value) * F.col(value)).over(w))
    return features.withColumn(out, F.col(value) / norm)


def hash_features(
    docs: DataFrame,
    id_col: str,
    fields: Mapping[str, Column],
    n_features: int = N_FEATURES,
    hash_name: str = "md5",
    carry: Sequence[str] = (),
    partitioned: bool = False,
) -> DataFrame:
    """Signed hashed term frequencies, unit length per (document, field).

    ``fields`` maps a field name to a token-array column of ``docs``. A token
    with signed hash h adds sign(h) to bucket |h| mod ``n_features``; zero sums
    are dropped. ``partitioned`` says ``docs`` is already hash-partitioned by
    id (see ``by_document``). Columns: id, carry..., field, feature, value.
    """
    if not partitioned:
        docs = by_document(docs, id_col)
    per_field = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("field"), tokens.alias("tokens"))
                for name, tokens in fields.items()
            ]
        )
    ).alias("_f")
    rows = docs.select(id_col, *carry, per_field).select(
        id_col, *carry, "_f.field", F.col("_f.tokens").alias("tokens")
    )
    hashed = rows.select(
        id_col,
        *carry,
        "field",
        F.explode(token_hashes(F.col("tokens"), hash_name)).alias("_h"),
    )
    counts = (
        hashed.groupBy(id_col, *carry, "field", bucket_of(F.col("_h"), n_features).alias("feature"))
        .agg(F.sum(sign_of(F.col("_h"))).alias("_tf"))
        .where(F.col("_tf") != 0)
    )
    out = l2_normalize(
        counts.withColumn("_tf", F.col("_tf").cast("double")), [id_col, "field"], "_tf", "_tf"
    )
    return out.select(id_col, *carry, "field", "feature", F.col("_tf").alias("value"))


def term_counts(
    docs: DataFrame, id_col: str, terms: Column, carry: Sequence[str] = (), partitioned: bool = False
) -> DataFrame:
    """Occurrences of each term per document. Columns: id, carry..., term, count."""
    if not partitioned:
        docs = by_document(docs, id_col)
    exploded = docs.select(id_col, *carry, F.explode(terms).alias("term"))
    return exploded.groupBy(id_col, *carry, "term").agg(F.count(F.lit(1)).alias("count"))


def document_frequency(counts: DataFrame, id_col: str) -> DataFrame:
    """Documents containing each term: (term, df). Partial aggregation map-side."""
    return counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def smoothed_idf(df_table: DataFrame, n_docs: Column | int) -> DataFrame:
    """idf = ln((1 + n) / (1 + df)) + 1 for every term of ``df_table``."""
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    idf = F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return df_table.withColumn("idf", idf)


def tfidf(
    counts: DataFrame,
    idf: DataFrame,
    id_col: str,
    carry: Sequence[str] = (),
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
    salts: int = HOT_TERM_SALTS,
) -> DataFrame:
    """Unit-length TF-IDF per document over the terms of ``idf``.

    Terms missing from ``idf`` are ignored. ``idf`` holds one row per
    vocabulary term (term, df, idf). A vocabulary of at most
    ``max_broadcast_terms`` terms is broadcast. A larger one is joined by
    shuffle, and then a term found in many documents would land in one task:
    terms whose df is at least 1/``HOT_TERM_SHARE`` of the largest df are
    salted over ``salts`` tasks. There are few such terms (their document
    frequencies sum to at most the number of (document, term) pairs), so the
    hot list itself is broadcast safely.
    """
    vocab = idf.select("term", "df", "idf")
    if vocab.count() <= max_broadcast_terms:
        joined = counts.join(F.broadcast(vocab.select("term", "idf")), "term")
    else:
        top = vocab.agg(F.max("df")).first()[0] or 0
        hot = vocab.where(F.col("df") * HOT_TERM_SHARE >= top).select("term")
        joined = salted_join(counts, vocab.select("term", "idf"), "term", hot, salts, F.col(id_col))
    weighted = joined.select(id_col, *carry, "term", (F.col("count") * F.col("idf")).alias("weight"))
    return l2_normalize(weighted, [id_col], "weight", "weight")
