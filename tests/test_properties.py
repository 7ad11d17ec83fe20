"""Property tests: Spark expressions against plain Python on random inputs."""

from __future__ import annotations

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamlearn.functions.text import clean_analyzer, strip_punctuation, whitespace_tokens, word_tokens
from streamlearn.operators.features import hash_features

# Letters (accented, Greek, Cyrillic, CJK), digits, punctuation, Unicode spaces,
# control white space, emoji and an underscore.
ALPHABET = list("abcXYZéüßΣσДж中文0123459_") + list("!\"#$%&'()*+,-./:;<=>?@[\\]^`{|}~") + [
    " ", "\t", "\n", "\r", "\x0b", "\x0c", "\x1c", "\x85", "\xa0", " ", "　", " ", "🎉", "—", "¡",
]
texts = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=25)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

WS = regex.compile(r"[^\t-\r\x1c-\x1f\x85\p{Z}]+")
WORD = regex.compile(r"[\p{L}\p{N}_]{2,}")
PUNCT = set("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
STOP = ["the", "a", "é", "x"]


def python_clean(t: str) -> list[str]:
    stripped = "".join(" " if c in PUNCT else c for c in t)
    return [w for w in WS.findall(stripped) if w.lower() not in STOP]


@SETTINGS
@given(texts)
def test_tokenizers_match_python(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    rows = df.select(
        "i",
        whitespace_tokens("t").alias("ws"),
        word_tokens("t").alias("words"),
        strip_punctuation("t").alias("stripped"),
        clean_analyzer("t", STOP).alias("clean"),
    ).orderBy("i").collect()
    for t, r in zip(batch, rows):
        assert r.ws == WS.findall(t)
        assert r.words == WORD.findall(t.lower())
        assert r.stripped == "".join(" " if c in PUNCT else c for c in t)
        assert r.clean == python_clean(t)


@SETTINGS
@given(texts, st.integers(min_value=1, max_value=7))
def test_hashed_features_ignore_partitioning(spark, batch, parts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "id long, t string")
    one = hash_features(df.coalesce(1).withColumn("tok", whitespace_tokens("t")), "id", {"t": F.col("tok")})
    many = hash_features(df.repartition(parts).withColumn("tok", whitespace_tokens("t")), "id", {"t": F.col("tok")})
    a = sorted((r.id, r.feature, round(r.value, 12)) for r in one.collect())
    b = sorted((r.id, r.feature, round(r.value, 12)) for r in many.collect())
    assert a == b
    norms = {}
    for i, _, v in a:
        norms[i] = norms.get(i, 0.0) + v * v
    assert all(abs(n - 1.0) < 1e-9 for n in norms.values())
