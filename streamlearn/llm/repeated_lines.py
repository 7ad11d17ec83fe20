"""Lines that repeat an earlier line of the corpus, give or take a word.

Two lines are near copies if one word replaced, added or left out turns one into
the other. Every line is therefore known by its deletion neighbourhood: the line
itself and all versions with one word left out. Lines that share a version are
joined through its hash, the place of the word left out and the version itself are
compared, and the earliest line stays. The earliest line of each version and place
answers for all others, so a line that thousands of documents vary is never
compared pair by pair.

Most lines have no near copy, and listing all their versions would be wasted. An
edit in one place leaves the first or the last half of a line alone, so only lines
that share one of those with a different line are expanded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlearn.session import materialize, new_work_path

EDGE_WORDS = (2, 3, 6, 12, 24, 48, 96)
"""Numbers of words compared at each end of a line: the most that fit in it twice."""
LEAST_WORDS = 2 * EDGE_WORDS[0]
"""Shorter lines must be equal to count as copies: unrelated lines of up to three words often differ by one word only."""


def _part(content: Column, n_words: Column) -> Column:
    """The first words of a line, or the last ones for a negative number; null for none."""
    return F.when(n_words != 0, F.call_function("substring_index", content, F.lit(" "), n_words))


def _without(at: Column, content: Column, n_words: Column) -> Column:
    """The line but for the word at this position (from 1); all of it for 0."""
    return F.when(at == 0, content).otherwise(
        F.concat_ws(" ", _part(content, at - 1), _part(content, at - n_words))
    )


def _edges(content: Column, n_words: Column) -> Column:
    """Hashes of both ends of a line.

    Lines that differ by a word may be on both sides of a step in the length of
    the ends, so the first lines above a step have the shorter ends as well.
    """
    def longest(n: Column) -> Column:
        return F.coalesce(*[F.when(n >= 2 * size, size) for size in reversed(EDGE_WORDS)])

    def ends(size: Column) -> Column:
        return F.array(F.xxhash64(F.lit(0), size, _part(content, size)), F.xxhash64(F.lit(1), size, _part(content, -size)))

    own, below = longest(n_words), longest(n_words - 1)
    return F.when(below < own, F.concat(ends(own), ends(below))).otherwise(ends(own))


def _versions(lines: DataFrame) -> DataFrame:
    """Each line once for every word left out, and once in full, as (line, place, removed, version).

    ``removed`` is the position of the word left out, from 1, or 0. A version's hash
    combines the hashes of its words and their positions. Words after the gap move up
    by one, so running hashes give all versions at the cost of one number a word.
    """
    # The item after the last word is null: leaving it out leaves the whole line.
    words = F.concat(F.split("content", " "), F.array(F.lit(None).cast("string")))
    words = lines.repartition("place").select("line", "place", F.posexplode(words).alias("at", "word"))
    here, moved = (F.when(F.col("word").isNull(), 0).otherwise(F.xxhash64("word", F.col("at") - back)) for back in (0, 1))
    words = words.select("line", "place", "at", F.col("word").isNull().alias("last"), here.alias("here"), moved.alias("moved"))
    line = Window.partitionBy("place").orderBy("at")
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_all = line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Words before the gap stay where they are; those up to it drop out of the sum of moved words.
    before = F.bit_xor(F.col("here").bitwiseXOR(F.col("moved"))).over(so_far).bitwiseXOR(F.col("here"))
    return words.select(
        "line", "place", F.when(F.col("last"), 0).otherwise(F.col("at") + 1).alias("removed"),
        before.bitwiseXOR(F.bit_xor("moved").over(in_all)).alias("version"),
    )


def text_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Non-blank lines as (place, content, n_words, line).

    ``place`` is the id and the line number from 0, ``line`` a 128-bit hash of the
    content. Case and white space at the ends make no difference.
    """
    trimmed = F.transform(F.split(F.lower(text_col), "\n"), lambda line: F.btrim(line, F.lit(" \t\r")))
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(trimmed).alias("line_no", "content")).where("content <> ''")
    # Exploding a single value keeps Spark from counting the words again wherever the number is used.
    n_words = F.explode(F.array(F.length("content") - F.length(F.replace("content", F.lit(" "), F.lit(""))) + 1))
    return lines.select(F.struct("id", "line_no").alias("place"), "content", n_words.alias("n_words")).select(
        "*", F.struct(F.xxhash64("content").alias("a"), F.xxhash64(F.lit(1), "content").alias("b")).alias("line")
    )


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every line that repeats an earlier one.

    Lines are in order of document id and line number. Lines of at least
    ``LEAST_WORDS`` words may differ by one word, others must be equal.
    Returns (id, ``line_no``, ``first_id``, ``first_line_no``): the line and the
    earliest one it repeats. Null and empty texts and blank lines repeat nothing;
    a null id comes before all others. Rows that repeat an id count as one
    document. Other columns of ``docs`` are not read.
    """
    path = new_work_path(docs.sparkSession, "repeated-lines")
    lines = text_lines(docs, id_col, text_col)
    comparable = F.col("n_words") >= LEAST_WORDS
    edges = F.when(comparable, _edges(F.col("content"), F.col("n_words")))
    placed = materialize(lines.select("place", "line", edges.alias("edges")), f"{path}/placed")
    first = placed.groupBy("line").agg(F.min("place").alias("first"), F.min("edges").alias("edges"))
    first = materialize(first, f"{path}/first")

    edge = first.select("line", F.explode("edges").alias("edge"))
    shared = edge.groupBy("edge").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low < high").select("edge")
    expand = edge.join(shared, "edge").select("line").distinct().join(first.select("line", F.col("first").alias("place")), "line")
    unlike = materialize(
        expand.join(lines.where(comparable).select("place", "content", "n_words"), "place").dropDuplicates(["place"]), f"{path}/unlike"
    )

    versions = materialize(_versions(unlike), f"{path}/versions")
    several = versions.groupBy("version").count().where("count > 1").select("version")
    met = materialize(versions.join(several, "version"), f"{path}/met")
    earliest = met.groupBy("version", F.col("removed").alias("theirs")).agg(F.min("place").alias("earliest"))
    one_edit = (F.col("removed") == F.col("theirs")) | (F.col("removed") == 0) | (F.col("theirs") == 0)
    claims = (
        met.join(earliest, "version")
        .where(one_edit & (F.col("earliest") < F.col("place")))
        .groupBy("line", "place")
        .agg(F.min(F.struct(F.col("earliest").alias("place"), "theirs", F.col("removed").alias("own"))).alias("claim"))
    )
    theirs = unlike.select(F.col("place").alias("at"), F.col("content").alias("their_content"), F.col("n_words").alias("their_n"))
    near = (
        claims.join(unlike.select("place", "content", "n_words"), "place")
        .join(theirs, F.col("claim.place") == F.col("at"))
        .where(
            _without(F.col("claim.own"), F.col("content"), F.col("n_words"))
            == _without(F.col("claim.theirs"), F.col("their_content"), F.col("their_n"))
        )
        .select("line", F.col("claim.place").alias("near"))
    )
    source = first.select("line", "first").join(near, "line", "left").select("line", F.least("first", "near").alias("source"))
    return placed.select("place", "line").join(source, "line").where("source < place").select(
        F.col("place.id").alias(id_col), "place.line_no", F.col("source.id").alias("first_id"), F.col("source.line_no").alias("first_line_no")
    )


def line_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the id, ``n_lines``, ``n_removed`` and ``removed_lines`` (sorted line numbers)."""
    removed = repeated_lines(docs, id_col, text_col).groupBy(id_col).agg(F.sort_array(F.collect_set("line_no")).alias("removed_lines"))
    n_lines = F.coalesce(F.size(F.split(text_col, "\n")), F.lit(0))
    n_lines = F.when(F.length(text_col) > 0, n_lines).otherwise(0)
    counted = docs.select(id_col, n_lines.cast("long").alias("n_lines")).join(removed, id_col, "left")
    none = F.expr("cast(array() as array<int>)")
    return counted.select(
        id_col, "n_lines", F.coalesce(F.size("removed_lines"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("removed_lines", none).alias("removed_lines"),
    )


def remove_lines(docs: DataFrame, report: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the lines that ``line_report`` lists; other columns stay."""
    kept = F.expr(f"filter(split(`{text_col}`, '\\n'), (line, i) -> not array_contains(_removed, i))")
    listed = report.select(id_col, F.col("removed_lines").alias("_removed"))
    return docs.join(listed, id_col, "left").withColumn(
        text_col, F.when(F.size("_removed") > 0, F.array_join(kept, "\n")).otherwise(F.col(text_col))
    ).select(docs.columns)
