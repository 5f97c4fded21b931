"""Dropping lines that many documents repeat: menus, licence notes, footers.

Lines are compared by a key: white space at both ends removed and A-Z in lower
case. Lines are exploded as hashes of their keys with their position, so no text is
shuffled; each document is then put together again from the positions that stay.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.operators.joins import join_lookup

BLANKS = " \t\n\v\f\r"


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other letter as it is."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def line_keys(text: Column) -> Column:
    """The key of each line of ``text``, in order."""
    return F.transform(F.split(ascii_lower(text), "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)))


def line_hashes(text: Column) -> Column:
    """64-bit hashes of the line keys. Of a million million different lines, a ten-millionth of
    them frequent, fewer than one is expected to be taken for a frequent one."""
    return F.transform(line_keys(text), lambda key: F.xxhash64(key))


def repeated_lines(docs: DataFrame, text: str = "text", min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Hashes of the line keys of ``min_chars`` or more code points found in ``min_docs`` or more rows.

    A row counts a line once however often it repeats it. Spark adds up the
    counts of each task before the shuffle, so a line that every document has
    costs no more than any other.
    """
    long_enough = F.filter(line_keys(F.col(text)), lambda key: F.char_length(key) >= min_chars)
    hashes = F.transform(long_enough, lambda key: F.xxhash64(key))
    lines = docs.select(F.explode(F.array_distinct(hashes)).alias("line"))
    return lines.groupBy("line").agg(F.count(F.lit(1)).alias("n_docs")).where(F.col("n_docs") >= min_docs)


def drop_repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_docs: int = 10, min_chars: int = 1
) -> DataFrame:
    """All columns of ``docs`` without the repeated lines in ``text``, as ``row``; ``n_lines`` and ``n_dropped``.

    ``row`` is a struct, so no column of ``docs`` can clash with the counts.
    Every row counts as a document of its own, also if its key or text repeats
    or its key is null. Null and empty texts are one empty line, which is never
    dropped. ``n_lines`` counts the lines before dropping. An empty table gives
    an empty result.
    """
    key_, text_ = F.col(f"row.`{key}`"), F.coalesce(F.col(f"row.`{text}`"), F.lit(""))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    frequent = repeated_lines(docs, text, min_docs, min_chars).select("line")
    # Rows that share a key are told apart by their text. It is hashed before the lines are exploded, so once.
    placed = rows.select(key_.alias("key"), F.xxhash64(text_).alias("own"), line_hashes(text_).alias("lines"))
    placed = placed.select("key", "own", F.posexplode("lines").alias("at", "line"))
    found = join_lookup(placed, frequent, ["line"]).groupBy("key", "own").agg(F.collect_set("at").alias("drop"))
    joined = rows.join(found, key_.eqNullSafe(found["key"]) & (F.xxhash64(text_) == found["own"]), "left")

    def remaining(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("drop"))
        return F.transform(places, lambda at: F.get(lines, at))

    lines = F.split(text_, "\n", -1)
    # The outer array splits a text once for all of its lines.
    kept = F.transform(F.array(lines), remaining)[0]
    joined = joined.select("row", F.size(lines).alias("n_lines"), F.when(F.col("drop").isNotNull(), kept).alias("kept"))
    new_text = F.when(F.col("kept").isNull(), F.col(f"row.`{text}`")).otherwise(F.array_join("kept", "\n"))
    return joined.select(
        F.struct(*[(new_text if c == text else F.col(f"row.`{c}`")).alias(c) for c in docs.columns]).alias("row"),
        F.col("n_lines").cast("long"),
        F.coalesce(F.col("n_lines") - F.size("kept"), F.lit(0)).cast("long").alias("n_dropped"),
    )
