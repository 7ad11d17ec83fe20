"""The corpus jobs over a data folder, one function ``(spark, data_dir) -> DataFrame`` each."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlearn.llm import bpe, katz, language, quality, quality_rules
from streamlearn.llm.contamination import contaminated_passages
from streamlearn.llm.exact_duplicates import exact_duplicates
from streamlearn.llm.main_text import extract_main_text
from streamlearn.llm.near_duplicates import near_duplicates
from streamlearn.llm.repeated_lines import line_report
from streamlearn.llm.repeated_passages import repeated_passages
from streamlearn.llm.token_alignment import align_tokens
from streamlearn.session import materialize, new_work_path
from streamlearn.sources.tables import read_table


def id_fold(folds: int, id_col: str = "doc_id") -> Column:
    """Fold of a document, from the checksum of its id."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds))


def tokenizer_file() -> str:
    """Content of the word-level BPE vocabulary in the folder ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_languages(docs.where(id_fold(3) != 1))
    return language.identify_languages(docs, model).select("doc_id", (id_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document that an earlier line of the corpus makes redundant."""
    return line_report(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    texts = quality.text_statistics(read_table(spark, data_dir, "documents"))
    # Counting, learning and scoring all read the statistics.
    texts = materialize(texts, new_work_path(spark, "text-statistics"))
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality").where(id_fold(5) != 0)
    model = quality.fit_quality(texts.join(labels, "doc_id"), "quality")
    scored = texts.select("doc_id", (id_fold(5) == 0).alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the same text, and the one of each group that stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return contaminated_passages(docs, items).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    return katz.score_texts(docs, id_fold(7) != 2).select(
        "doc_id", (id_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of earlier documents."""
    return repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = bpe.token_arrays(batch.column(1))
        yield pa.record_batch(
            {
                "doc_id": batch.column(0),
                "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids], pa.string()),
                "decoded_sha256": batch.column(2),
            }
        )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    tokenizer = tokenizer_file()
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), tokenizer)
    decoded = bpe.decode(encoded, tokenizer).select("doc_id", "tokens", F.sha2("decoded", 256))
    return decoded.mapInArrow(_digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def aligned_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    folder = Path(os.environ["TOKENIZER_DIR"])
    files = (folder / "byte_bpe_50k.json").read_text(), (folder / "piece_bpe_32k.model").read_bytes()
    aligned = align_tokens(read_table(spark, data_dir, "documents"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def documents_by_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that pass fixed limits and rules whose cutoffs spare good texts of each language."""
    docs = read_table(spark, data_dir, "documents").withColumn("lang", F.col("lang").cast("string"))
    measured = quality_rules.measure_texts(docs, keep=("doc_id", "lang"))
    measured = materialize(measured, new_work_path(spark, "text-measures"))
    too_short, repetitive = F.col("n_words") < 20, 100 * F.col("n_repeat_words") > 30 * F.col("n_words")
    measured = measured.withColumn("base_failed", too_short | repetitive)
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    cutoffs = quality_rules.fit_cutoffs(measured.where("not base_failed").join(labels, "doc_id"), "quality", "lang")
    judged = quality_rules.apply_cutoffs(measured, cutoffs, "lang")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules",
    )
