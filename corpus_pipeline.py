"""From raw documents to tokens: the corpus operators one after the other.

Each stage reads what the stage before it kept, from Parquet. A null id is an id
like others. Exact deduplication keeps one row of each text, also of rows that were
loaded twice; in all other stages documents that share an id stay or go together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlearn.llm import bpe, language
from streamlearn.llm.contamination import contaminated_passages
from streamlearn.llm.exact_duplicates import exact_duplicates
from streamlearn.llm.jobs import tokenizer_file
from streamlearn.llm.near_duplicates import near_duplicates
from streamlearn.session import materialize, new_work_path
from streamlearn.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.5


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose id is among those kept."""
    kept = kept.select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language is doubtful."""
    found = language.identify_languages(docs, language.fit_languages(docs))
    return _only(docs, found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)))


def without_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each text; a null text is an empty one."""
    def row(text_sha256: Column) -> Column:
        return F.concat_ws(":", text_sha256, F.col("doc_id").cast("string")).alias("row")

    kept = exact_duplicates(docs).where("kept").select(row(F.col("text_sha256")))
    rows = docs.select("*", row(F.sha2(F.coalesce("text", F.lit("")), 256)))
    # Rows that repeat both id and text are left, and are next to each other after the join.
    return rows.join(kept, "row", "left_semi").dropDuplicates(["row"]).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _only(docs, near_duplicates(docs).where("kept"))


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = contaminated_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return _only(docs, found.where(F.size("hits") == 0))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and the text that they decode to."""
    tokenizer = tokenizer_file()
    return bpe.decode(bpe.encode(docs, tokenizer), tokenizer)


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", without_exact_duplicates),
    ("near deduplication", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_text),
    ("byte-pair encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a data folder."""
    docs, path = read_table(spark, sf_dir, "documents"), new_work_path(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{path}/{number}")
    return docs
