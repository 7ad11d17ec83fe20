"""The corpus pipeline as a whole, and what its stages do with odd rows."""

from __future__ import annotations

import os
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_one_row_of_each_text_stays(spark: SparkSession, tmp_path) -> None:
    rows = [
        (1, "twice loaded"), (1, "twice loaded"), (2, "shared text"), (2, "of its own"), (3, "shared text"),
        (None, "without id"), (None, "without id"), (None, "shared text"), (4, None), (5, ""), (6, "Shared text"),
    ]
    docs = spark.createDataFrame([(i, text, None, "web", None) for i, text in rows], SCHEMA)
    kept = corpus_pipeline.without_exact_duplicates(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    want = [(1, "twice loaded"), (3, "shared text"), (2, "of its own"), (None, "without id"), (5, ""), (6, "Shared text")]
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(want)
    assert corpus_pipeline.without_exact_duplicates(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_each_stage_removes_what_it_is_for(spark: SparkSession, sf0001: str) -> None:
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    texts = {r.doc_id: r.text for r in documents.collect()}
    found = corpus_pipeline.run(spark, sf0001).collect()
    kept = {r.doc_id: texts[r.doc_id] for r in found}
    assert len(kept) == len(found) and len(set(kept.values())) == len(kept)
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for r in found:
        ids = tokenizer.encode(kept[r.doc_id], add_special_tokens=False).ids
        assert r.tokens == ids and r.decoded == tokenizer.decode(ids, skip_special_tokens=False)

    words = lambda text: re.findall(r"[a-z0-9\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = set()
    for item in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect():
        item = words(item.text)
        windows |= {tuple(item[i : i + 10]) for i in range(max(1, len(item) - 9)) if item}
    lengths = {len(window) for window in windows}
    for text in kept.values():
        text = words(text)
        assert not any(tuple(text[i : i + n]) in windows for n in lengths for i in range(len(text) - n + 1))
    # Every text without letters is gone, and most documents stay.
    assert all(any(c.isalpha() for c in text) for text in kept.values())
    assert len(kept) > len(set(texts.values())) / 2
