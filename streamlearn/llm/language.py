"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlearn.llm.words import chunks

UNKNOWN = "und"
BUCKETS = 1 << 16
TRAINING_ROWS = 20_000
"""About so many labelled texts are learned from, spread evenly over all of them."""
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def character_ngrams(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Bounds of each text, and the bucket of each 1-, 2- and 3-gram that starts in it.

    Texts are put in lower case and followed by two spaces, which end the last grams.
    """
    padded = pc.binary_join_element_wise(pc.utf8_lower(texts.fill_null("")), "", "  ")
    bounds = np.concatenate([[0], np.cumsum(pc.utf8_length(padded).to_numpy())]).astype(np.int64)
    codes = np.frombuffer("".join([*padded.to_pylist(), "  "]).encode("utf-32-le", "surrogatepass"), np.uint32)
    grams, out = np.zeros(len(codes) - 2, np.uint32), []
    for n, factor in enumerate(_FACTORS):
        grams = (grams ^ (codes[n : len(codes) - 2 + n] + np.uint32(n + 1))) * factor
        out.append((grams ^ (grams >> np.uint32(15))) >> np.uint32(16))
    return bounds, out


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each bucket by language."""
    for chunk in chunks(batches):
        languages = chunk.column(0)
        for language in languages.unique():
            _, grams = character_ngrams(chunk.column(1).filter(pc.equal(languages, language)))
            counts = np.bincount(np.concatenate(grams), minlength=BUCKETS)
            seen = np.flatnonzero(counts)
            yield pa.record_batch(
                {"lang": pa.array([language.as_py()] * len(seen)), "bucket": pa.array(seen), "n": pa.array(counts[seen])}
            )


class LanguageModel:
    """Log probabilities of all buckets by language."""

    def __init__(self, languages: list[str], counts: np.ndarray) -> None:
        self.languages = np.array(languages, object)
        smooth = counts + 0.5
        self.log_prob = np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text and its posterior probability."""
        bounds, grams = character_ngrams(texts)
        joint = np.zeros((len(self.languages), len(texts)))
        for k, table in enumerate(self.log_prob):
            for buckets in grams:
                joint[k] += np.add.reduceat(table[buckets], bounds[:-1], dtype=np.float64)
        best = joint.argmax(axis=0)
        score = 1 / np.exp(joint - joint.max(axis=0)).sum(axis=0)
        return self.languages[best], score


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from rows with a text and a language.

    Of more than ``TRAINING_ROWS`` such rows, about so many are used, chosen by
    the hash of their id. Every language counts as equally likely beforehand.
    """
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("h"))
    known = known.where("lang is not null and text is not null")
    chosen = known.where(F.pmod("h", F.lit(max(known.count(), 1))) < TRAINING_ROWS).select("lang", "text")
    counts = chosen.mapInArrow(_counts, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counts.toPandas()
    languages = sorted(table["lang"].unique())
    matrix = np.zeros((len(languages), BUCKETS))
    matrix[np.searchsorted(languages, table["lang"]), table["bucket"]] = table["n"]
    return LanguageModel(languages, matrix)


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Predict the language of every whole text.

    Returns one row per input row: the id, ``lang_pred`` (a learned language) and
    ``score`` (its posterior probability). Texts that are null or have no letter,
    and all texts if the model knows no language, get ``und`` and 0. Only the
    text is looked at; other columns of ``docs`` are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            known = chunk.column(2).to_numpy(zero_copy_only=False) & bool(len(model.languages))
            found, score = np.full(chunk.num_rows, UNKNOWN, object), np.zeros(chunk.num_rows)
            if known.any():
                found[known], score[known] = model.predict(chunk.column(1).filter(pa.array(known)))
            yield pa.record_batch({id_col: chunk.column(0), "lang_pred": pa.array(found, pa.string()), "score": pa.array(score)})

    texts = docs.select(id_col, F.col(text_col).alias("text"), has_letters(F.col(text_col)).alias("letters"))
    return texts.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double")
