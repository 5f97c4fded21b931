"""Matching names that differ by a few typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.operators.joins import join_lookup


def _one_shorter(name: Column) -> Column:
    """All strings that ``name`` turns into when it loses one character."""
    every = F.transform(
        F.sequence(F.lit(1), F.greatest(F.char_length(name), F.lit(1))),
        lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.char_length(name))),
    )
    return F.array_distinct(every)


def shortened(name: Column, errors: int) -> Column:
    """Hashes of ``name`` and of all it turns into by losing up to ``errors`` characters.

    Two names at most ``errors`` insertions, deletions or replacements apart have
    one of these in common: each error is undone by leaving out one character of
    either name or of both.
    """
    found = newest = F.array(name)
    for _ in range(errors):
        newest = F.array_distinct(F.flatten(F.transform(newest, _one_shorter)))
        found = F.concat(found, newest)
    return F.array_distinct(F.transform(found, lambda s: F.xxhash64(s)))


def nearest_names(typed: DataFrame, known: DataFrame, name: str, known_name: str, errors: int = 2) -> DataFrame:
    """Rows of ``typed`` with each nearest name of ``known`` at most ``errors`` errors away, and the ``distance``.

    Names are compared as they are, character by character. Candidates are found
    by an equality join on shortened names and then measured exactly, so the work
    grows with the names that are alike, not with all pairs; a name of n characters
    has about n^errors / errors! short forms. Each name is looked up once however
    often it occurs. Rows without a name, or with none near enough, are left out.
    """
    wanted, given = (
        df.select(F.col(column).alias(side)).where(F.col(side).isNotNull()).distinct().select(
            side, F.explode(shortened(F.col(side), errors)).alias("short")
        )
        for df, column, side in ((typed, name, name), (known, known_name, known_name))
    )
    pairs = wanted.join(given, "short").select(name, known_name).distinct()
    near = pairs.withColumn("distance", F.levenshtein(name, known_name, errors)).where("distance >= 0")
    best = near.groupBy(name).agg(F.min("distance").alias("distance"))
    return join_lookup(typed, near.join(best, [name, "distance"]), [name])
