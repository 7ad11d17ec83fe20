"""The stop list, read from a table of (word, lang)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlearn.functions.text import trim_space

# Stop lists up to this size are inlined into the token filter as literals
# (Catalyst turns the membership test into a hash-set lookup). Larger lists
# are joined instead.
MAX_INLINE_STOP_WORDS = 100_000


def stop_word_table(stop_words: DataFrame, lang: str = "en") -> DataFrame:
    """Distinct trimmed, lower-cased, non-empty words of one language."""
    word = F.lower(trim_space("word"))
    return (
        stop_words.where(F.col("lang") == lang)
        .select(word.alias("word"))
        .where(F.length("word") > 0)
        .distinct()
    )


@dataclass(frozen=True)
class StopList:
    """A stop list: inlined ``words`` when small, else a ``table`` of words to join."""

    words: tuple[str, ...] | None = None
    table: DataFrame | None = None


def load_stop_list(stop_words: DataFrame, lang: str = "en", max_inline: int = MAX_INLINE_STOP_WORDS) -> StopList:
    """The stop list of one language, inlined when it has at most ``max_inline`` words."""
    table = stop_word_table(stop_words, lang)
    rows = table.limit(max_inline + 1).collect()
    if len(rows) <= max_inline:
        return StopList(words=tuple(sorted(r.word for r in rows)))
    return StopList(table=table)
