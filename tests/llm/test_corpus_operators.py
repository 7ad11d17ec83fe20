"""Corpus operators against plain Python versions, on small rows that hold odd cases."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamlearn.llm import bpe, katz, language, quality
from streamlearn.llm.contamination import contaminated_passages
from streamlearn.llm.exact_duplicates import exact_duplicates
from streamlearn.llm.near_duplicates import near_duplicates
from streamlearn.llm.repeated_lines import line_report, remove_lines, repeated_lines
from streamlearn.llm.repeated_passages import repeated_passages

LONG = " ".join(f"word{i * i % 997}" for i in range(3000))
PASSAGE = " ".join(f"shared{i}" for i in range(20))
# Made-up documents: nulls, blanks, copies, near copies, one very long text and shared passages.
TEXTS = {
    1: "the quick brown fox jumps over the lazy dog again and again until night falls",
    2: "The quick brown fox jumps over the lazy dog again and again until night falls",
    3: "the quick brown fox jumps over the lazy dog again and again until night comes",
    4: None,
    5: "",
    6: " \n\t ",
    7: LONG,
    8: LONG.replace("word4 ", "changed "),
    9: f"before {PASSAGE} after\nsecond line",
    10: f"elsewhere {PASSAGE} ends\nsecond line",
    11: "a b",
    12: "a b",
    13: "a b",
    14: "Ünïcode çafé ßtraße 12345 !!!",
    15: "12345 !!!",
}
# Columns with names that operators use themselves must not disturb them.
EXTRA = "doc_id long, text string, lang string, id string, n long, hashes string, row int"


@pytest.fixture(scope="module")
def docs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(i, t, "en", "x", None, None, 0) for i, t in TEXTS.items()], EXTRA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], EXTRA)


@pytest.fixture(scope="module")
def tokenizer() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def by_id(frame: DataFrame) -> dict:
    rows = frame.collect()
    found = {row.doc_id: row for row in rows}
    assert len(found) == len(rows)
    return found


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_near_duplicates_equal_all_pairs(docs: DataFrame) -> None:
    sets = {}
    for i, text in TEXTS.items():
        words = words_of(lower(text))
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and sets[b]:
                component[a] = component[b] = min(component[a], component[b])
    found = by_id(near_duplicates(docs, shingle_words=3, percent=85))
    assert {i: r.component_id for i, r in found.items()} == component
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.component_id == i) for i, r in found.items())


def test_large_group_of_near_copies_is_one_component(spark: SparkSession) -> None:
    base = [f"w{i}" for i in range(200)]
    rows = [(k, " ".join("x%d" % k if i == k % 200 else w for i, w in enumerate(base))) for k in range(400)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


@pytest.mark.parametrize("block_shingles", [1 << 20, 20_000])
def test_links_within_a_large_family(spark: SparkSession, monkeypatch: pytest.MonkeyPatch, block_shingles: int) -> None:
    """Made-up texts from one template, just too different to be linked but for some pairs."""
    monkeypatch.setattr("streamlearn.llm.near_duplicates.BLOCK_SHINGLES", block_shingles)
    rng = random.Random(3)
    texts = []
    for k in range(400):
        changed = {at: f"x{k}-{at}" for at in rng.sample(range(200), 10)}
        texts.append([changed.get(at, f"w{at}") for at in range(200)])
        if k % 20 == 0:
            again = dict(list(changed.items())[:4]) | {at: f"y{k}-{at}" for at in rng.sample(range(200), 6)}
            texts.append([again.get(at, f"w{at}") for at in range(200)])
    rng.shuffle(texts)
    sets, component = [set(text) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 86 * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=1, percent=86)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(component))


def test_exact_duplicates(docs: DataFrame, spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> None:
    groups = Counter(text or "" for text in TEXTS.values())
    for slice_rows in (1000, 1):  # with and without slices
        monkeypatch.setattr("streamlearn.llm.exact_duplicates.SLICE_ROWS", slice_rows)
        found = by_id(exact_duplicates(docs))
        for i, text in TEXTS.items():
            keep = max(j for j, other in TEXTS.items() if (other or "") == (text or ""))
            assert (found[i].keep_id, found[i].group_size, found[i].kept) == (keep, groups[text or ""], keep == i)
    repeated = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    kept = [(r.doc_id, r.keep_id) for r in exact_duplicates(repeated).collect() if r.kept]
    assert sorted(kept, key=str) == [(1, 1), (None, None)]


def test_contaminated_passages(docs: DataFrame, spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> None:
    items = [(1, PASSAGE.upper()), (2, "a b"), (3, None), (4, "!!"), (5, "QUICK brown fox"), (5, "QUICK brown fox")]
    table = spark.createDataFrame(items, "item_id long, text string")
    find = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    for block_chars in (8_000_000, 1):  # all items at once, and one after the other
        monkeypatch.setattr("streamlearn.llm.contamination.BLOCK_CHARS", block_chars)
        found = by_id(contaminated_passages(docs, table))
        for i, text in TEXTS.items():
            words, hit, ids = find(text), set(), set()
            for item, item_text in items:
                own = find(item_text)
                n = min(10, len(own))
                runs = {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if n else set()
                for k in range(len(words) - n + 1):
                    if tuple(words[k : k + n]) in runs:
                        hit |= set(range(k, k + n))
                        ids.add(str(item))
            assert {w for span in found[i].hits for w in range(span.start, span.stop)} == hit
            assert (found[i].n_words, found[i]["items"]) == (len(words), sorted(ids))


def test_repeated_passages(docs: DataFrame) -> None:
    first: dict[tuple, int] = {}
    found = by_id(repeated_passages(docs))
    for i, text in TEXTS.items():
        words = words_of(text)
        gone = {k + j for k in range(len(words) - 12) if first.setdefault(tuple(words[k : k + 13]), i) < i for j in range(13)}
        assert found[i].text == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(gone))


def one_edit(a: list[str], b: list[str]) -> bool:
    """Whether one word replaced, added or left out makes the lines equal."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def test_repeated_lines_match_brute_force(spark: SparkSession) -> None:
    """Made-up lines around the lengths at which more words are compared at the ends."""
    rng = random.Random(5)
    lines = []
    for n in (6, 7, 8, 11, 12, 13, 23, 24, 25, 47, 48, 49, 60, 257, 400):
        base = [rng.choice("abcdefgh") for _ in range(n)]
        for _ in range(12):
            line, at = list(base), rng.randrange(n)
            for _ in range(rng.choice((0, 1, 1, 2))):
                edit = rng.choice(("replace", "add", "leave out"))
                line[at : at + (edit != "add")] = [] if edit == "leave out" else [rng.choice("xyz")]
                at = rng.randrange(len(line))
            lines.append(line)
    rng.shuffle(lines)
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    expected = {}
    for i, line in enumerate(lines):
        for j, other in enumerate(lines[:i]):
            if one_edit(line, other):
                expected[i] = j
                break
    assert {r.doc_id: r.first_id for r in repeated_lines(docs).collect()} == expected


def test_short_lines_may_differ_by_a_word(spark: SparkSession) -> None:
    lines = [
        "all rights reserved here", "all rights reserved there", "all rights reserved", "no rights reserved",
        "rights all reserved here now", "all rights are reserved here",
    ]
    found = repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    # Lines of three words must be equal; moving a word is not one edit.
    assert {r.doc_id: r.first_id for r in found.collect()} == {1: 0, 5: 0}


def test_repeated_lines(docs: DataFrame) -> None:
    report = line_report(docs)
    found = {i: r.removed_lines for i, r in by_id(report).items() if r.n_removed}
    # 3 differs from 1 by one word; 9 and 10 share their second line; lines of up to three words must be equal.
    assert found == {2: [0], 3: [0], 10: [1], 12: [0], 13: [0]}
    assert by_id(remove_lines(docs, report))[2].text == ""


def test_language_of_held_out_texts(spark: SparkSession, docs: DataFrame, no_docs: DataFrame) -> None:
    samples = {"en": "the weather is nice and the children are playing", "de": "das wetter ist schön und die kinder spielen draußen"}
    rows = [(k, " ".join(text.split()[k % 4 :]), lang) for lang, text in samples.items() for k in range(8)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "the children"), (2, "die kinder"), (3, None), (4, "12 !")], "doc_id long, text string")
    found = by_id(language.identify_languages(asked, model))
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())
    untrained = language.identify_languages(docs, language.fit_languages(no_docs))
    assert {r.lang_pred for r in untrained.collect()} == {"und"}


def test_quality_rules_separate_labels(spark: SparkSession, docs: DataFrame) -> None:
    good = "Plain words make a sentence, and number {} is one more of them."
    rows = [(k, good.format(k) if k % 3 else f"$$$ ### buy{k} !!! *** $$$", int(k % 3 > 0)) for k in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    texts = quality.text_statistics(table).join(table.drop("text"), "doc_id")
    model = quality.fit_quality(texts.where("doc_id < 90"), "quality")
    held_out = texts.where("doc_id >= 90").select("quality", model.score().alias("score")).collect()
    assert model.weights
    assert all((r.score >= 0.5) == bool(r.quality) for r in held_out)
    scores = quality.text_statistics(docs).select(model.score().alias("score")).collect()
    assert len(scores) == len(TEXTS) and all(0 <= r.score <= 1 for r in scores)


def katz_by_hand(training: list[list[str | None]], texts: dict[int, list[str | None]]) -> dict[int, float]:
    """The same model in plain Python; None is the end of a text."""
    words = Counter(w for text in training for w in text)
    pairs = Counter(p for text in training for p in zip([None, *text], text))
    total = sum(words.values())
    seen = lambda counts: [sum(n == r for n in counts.values()) for r in range(katz.DISCOUNTED + 2)]
    word_factors, pair_factors = (katz.good_turing(seen(counts)) for counts in (words, pairs))
    discounted = lambda n, factors: n * factors[min(n, katz.DISCOUNTED + 1)]
    left = 1 - sum(discounted(n, word_factors) for n in words.values()) / total
    unknown = left if left > 1e-12 else 1 / (total + 1)
    known = sum(discounted(n, word_factors) for n in words.values())
    alone = {w: (1 - unknown) * discounted(n, word_factors) / known for w, n in words.items()}
    given = {(a, b): discounted(n, pair_factors) / (words[a] + katz.SET_ASIDE) for (a, b), n in pairs.items()}
    weight = {
        a: (1 - sum(p for (x, _), p in given.items() if x == a)) / (1 - sum(alone[b] for x, b in given if x == a)) for a in words
    }
    for a in words:
        after = sum(given.get((a, b), weight[a] * alone[b]) for b in words) + weight[a] * unknown
        assert after == pytest.approx(1)
    return {
        i: sum(math.log10(given.get((a, b)) or weight.get(a, 1) * alone.get(b, unknown)) for a, b in zip([None, *text], text))
        for i, text in texts.items()
    }


@pytest.mark.parametrize("small", [False, True])
def test_katz_scores_equal_a_plain_version(docs: DataFrame, small: bool, monkeypatch: pytest.MonkeyPatch) -> None:
    if small:
        monkeypatch.setattr(katz, "RANGE_TOKENS", 1 << 18)
        monkeypatch.setattr(katz, "COMMON_SHARE", 10)
    texts = {i: [*words_of(lower(text)), None] for i, text in TEXTS.items()}
    training = [text for i, text in texts.items() if i not in (3, 8, 10)]
    counts = Counter(w for text in training for w in text)
    total, types = sum(counts.values()), len(counts)
    scores = katz_by_hand(training, texts)
    found = by_id(katz.score_texts(docs, ~F.col("doc_id").isin(3, 8, 10)))
    for i, text in texts.items():
        assert found[i].score == pytest.approx(scores[i])
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in text))
        assert (found[i].n_tokens, found[i].n_known) == (len(text), sum(counts[w] > 0 for w in text))
        assert found[i].train_tokens == total


def test_katz_without_training_texts(docs: DataFrame) -> None:
    found = by_id(katz.score_texts(docs, F.lit(None).cast("boolean")))
    assert len(found) == len(TEXTS)
    assert all(row.n_known == row.train_tokens == 0 for row in found.values())


def test_tokens_equal_the_tokenizers_library(docs: DataFrame, spark: SparkSession, tokenizer: Path) -> None:
    known = Tokenizer.from_file(str(tokenizer))
    odd = ["<|endoftext|>x", "it's WE'LL", "ΑΣ Σ İ", "x\x1cy\x85z", "aaaaaaaaaaaaaaaaaaaa", "日本語 ①½ 😀", "</w> a</w>b", "a\x00b"]
    more = spark.createDataFrame([(100 + k, text) for k, text in enumerate(odd)], "doc_id long, text string")
    texts = TEXTS | {100 + k: text for k, text in enumerate(odd)}
    content = tokenizer.read_text()
    found = by_id(bpe.decode(bpe.encode(docs.select("doc_id", "text").union(more), content), content))
    for i, text in texts.items():
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert found[i].tokens == ids
        assert found[i].decoded == known.decode(ids, skip_special_tokens=False)


def test_empty_tables(no_docs: DataFrame, tokenizer: Path) -> None:
    content = tokenizer.read_text()
    items = no_docs.select("doc_id", "text").toDF("item_id", "text")
    for found in (
        near_duplicates(no_docs), exact_duplicates(no_docs), contaminated_passages(no_docs, items), repeated_passages(no_docs),
        line_report(no_docs), katz.score_texts(no_docs, F.lit(True)), bpe.decode(bpe.encode(no_docs, content), content),
        quality.text_statistics(no_docs),
    ):
        assert found.count() == 0
