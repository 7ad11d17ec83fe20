"""Text cleaning and tokenizing as Spark column expressions.

Everything here stays inside the JVM (regular expressions and higher-order
array functions), so it runs in whole-stage code generation where possible and
never round-trips through Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation marks !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~ (Java's POSIX class).
PUNCTUATION_PATTERN = r"\p{Punct}"

# White space for tokenizing: U+0009..U+000D, U+001C..U+001F, U+0085 and every
# character of Unicode category Z. A token is a maximal run of anything else.
WHITESPACE_TOKEN_PATTERN = r"[^\t-\r\x1c-\x1f\x85\p{Z}]+"

# The same with punctuation marks as white space.
CLEAN_TOKEN_PATTERN = r"[^\t-\r\x1c-\x1f\x85\p{Z}\p{Punct}]+"

# TF-IDF terms: runs of two or more Unicode letters, Unicode digits or '_'.
WORD_TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Leading or trailing white space, Unicode spaces included.
EDGE_SPACE_PATTERN = r"^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$"

# Text values that stand for a missing cell: the spelling pandas writes for
# NaN, bare or with its JSON quote marks kept.
MISSING_TEXT_MARKERS = ("NaN", '"NaN"')


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def guard_missing_text(c: Column | str) -> Column:
    """NULL, ``NaN`` and ``"NaN"`` become empty text; anything else is kept."""
    c = _col(c)
    return F.when(c.isNull() | c.isin(*MISSING_TEXT_MARKERS), F.lit("")).otherwise(c)


def strip_punctuation(c: Column | str) -> Column:
    """Replace each ASCII punctuation mark by one space; length is preserved."""
    return F.regexp_replace(_col(c), PUNCTUATION_PATTERN, " ")


def _extract_all(c: Column, pattern: str) -> Column:
    found = F.regexp_extract_all(c, F.lit(pattern), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def whitespace_tokens(c: Column | str) -> Column:
    """Maximal runs of non-white-space characters, case and punctuation kept."""
    return _extract_all(_col(c), WHITESPACE_TOKEN_PATTERN)


def unpunctuated_tokens(c: Column | str) -> Column:
    """What ``whitespace_tokens`` finds after ``strip_punctuation``, in one pass over the text."""
    return _extract_all(_col(c), CLEAN_TOKEN_PATTERN)


def word_tokens(c: Column | str) -> Column:
    """Lower-cased runs of two or more letters, digits or underscores."""
    return _extract_all(F.lower(_col(c)), WORD_TOKEN_PATTERN)


def drop_words(tokens: Column | str, words: Iterable[str]) -> Column:
    """Drop tokens whose lower-cased form is one of ``words``.

    ``words`` is a bounded parameter list (a stop list); Catalyst turns the
    membership test into a hash-set lookup. Order and repeats of the remaining
    tokens are kept.
    """
    words = sorted(set(words))
    if not words:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(*words))


def clean_analyzer(c: Column | str, stop_words: Iterable[str]) -> Column:
    """Punctuation to spaces, white-space split, stop words removed."""
    return drop_words(unpunctuated_tokens(c), stop_words)


def analyze_text(c: Column | str, mode: str = "clean", stop_words: Iterable[str] = ()) -> Column:
    """The analyzer handed to feature hashing.

    ``clean`` strips punctuation, splits at white space and drops stop words;
    ``literal`` only splits at white space. A callable ``mode`` is applied to
    the column as is.
    """
    if callable(mode):
        return mode(_col(c))
    if mode == "clean":
        return clean_analyzer(c, stop_words)
    if mode == "literal":
        return whitespace_tokens(c)
    raise ValueError(f"unknown analyzer mode {mode!r}")
