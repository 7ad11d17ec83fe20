"""Files stored whole in a table column: CSV records and plain lines.

A file is one row, so cutting it into records or lines happens inside that
row with JVM regular expressions and array functions; no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One CSV record: runs of unquoted characters other than line breaks (a '\r'
# not followed by '\n' is text), and quoted fields that may hold commas, line
# breaks and doubled quotes. Possessive quantifiers keep very long fields from
# exhausting the regex stack.
CSV_RECORD_PATTERN = r'(?:[^"\r\n]++|\r(?!\n)|"(?:[^"]++|"")*+"?)++'
QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"?'
LINE_BREAK_PATTERN = r"\r\n|\n|\r"
BYTE_ORDER_MARK = "\ufeff"

POSITIONAL_FIELDS = ("feature0", "feature1", "feature2")
RECORD_SCHEMA = ", ".join(f"{f} STRING" for f in POSITIONAL_FIELDS)
# Unquoted empty cells read as NULL, quoted empty cells as ''. The sentinel
# never occurs in text, so only truly empty unquoted cells become NULL.
CSV_OPTIONS = {"escape": '"', "nullValue": "\u0000", "emptyValue": "", "mode": "PERMISSIVE"}


def csv_records(content: Column) -> Column:
    """Non-blank CSV records of a file text, header included, in file order."""
    text = F.regexp_replace(content, f"^{BYTE_ORDER_MARK}", "")
    records = F.regexp_extract_all(text, F.lit(CSV_RECORD_PATTERN), F.lit(0))
    return F.filter(F.coalesce(records, F.array().cast("array<string>")),
                    lambda r: F.length(F.regexp_replace(r, r"^[ \t]+|[ \t]+$", "")) > 0)


def field_count(record: Column) -> Column:
    """Number of comma-separated fields, commas inside quotes not counted."""
    unquoted = F.regexp_replace(record, QUOTED_FIELD_PATTERN, "")
    return F.size(F.split(unquoted, ",", -1))


def parse_record(record: Column) -> Column:
    """The three positional fields of a record as a struct."""
    return F.from_csv(record, RECORD_SCHEMA, CSV_OPTIONS)


def parsed_records(files: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Per file: ``records`` = array of (record_no, n_fields, text, fields)."""
    records = csv_records(F.col("content"))
    body = F.slice(records, 2, F.greatest(F.size(records) - 1, F.lit(0)))
    numbered = F.transform(
        body,
        lambda r, i: F.struct(
            (i + 1).cast("bigint").alias("record_no"),
            field_count(r).alias("n_fields"),
            r.alias("text"),
        ),
    )
    return files.select(*keep, numbered.alias("records"))


def file_lines(content: Column) -> Column:
    """Lines of a text, terminators removed; a final line break adds no line."""
    parts = F.split(content, LINE_BREAK_PATTERN, -1)
    n = F.size(parts)
    last_empty = F.element_at(parts, -1) == ""
    return F.when(n == 0, F.array().cast("array<string>")).when(
        last_empty, F.slice(parts, 1, F.greatest(n - 1, F.lit(0)))
    ).otherwise(parts)


def exploded_lines(files: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """One row per (file, line_no) with ``line``; line_no from 1."""
    return files.select(*keep, F.posexplode(file_lines(F.col("content"))).alias("_pos", "line")).select(
        *keep, (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line"
    )


RECORD_STRUCT = T.StructType([T.StructField(f, T.StringType()) for f in POSITIONAL_FIELDS])
