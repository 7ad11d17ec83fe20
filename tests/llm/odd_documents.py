"""Small made-up documents with the cases that corpus operators meet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PASSAGE = " ".join(f"shared{i}" for i in range(20))
TEXTS = {
    1: "the quick brown fox jumps over the lazy dog again and again until night falls",
    2: "The quick brown fox, jumps over the lazy dog!\nagain and again\nagain and again\n\nagain and again ",
    3: None,
    4: "",
    5: " \n\t ",
    6: "  two  spaces and a no-break one　 x ",
    7: " ".join(f"word{i * i % 997}" for i in range(3000)),
    8: f"before {PASSAGE} after {PASSAGE} {PASSAGE}",
    9: "a " * 40,
    10: "nowhiteſpace" * 3000,
    11: "Ünïcode çafé ßtraße 12345 !!! \U0001f469‍\U0001f4bb 你好 สวั é",
    12: "control\x00\x01\x1f\x7f\x85 marks\r\n\x0b\x0ctabs\t<s> <|endoftext|> </s>",
    13: "a piece ▁ of ▁text",
    14: "###&&& %%% | | <p> a b c",
    15: "x y z x y z x y z x y z x y z w x y z",
    16: " " * 20_000 + "much space",
}
# Columns with names that operators use themselves must not disturb them.
EXTRA = "doc_id long, text string, lang string, id string, n long, runs string, block int, stratum int, ids int"


def odd_documents(spark: SparkSession, repeated: tuple[int, ...] = (2, 3)) -> DataFrame:
    """``TEXTS`` with some rows twice, over several partitions."""
    rows = [*TEXTS.items(), *((i, TEXTS[i]) for i in repeated)]
    return spark.createDataFrame([(i, text, "en", "x", 1, None, 0, 0, 0) for i, text in rows], EXTRA).repartition(3)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], EXTRA)
