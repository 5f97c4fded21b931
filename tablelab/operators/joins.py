"""Joining a large table to a per-key lookup (an aggregate or a vocabulary).

A lookup built by grouping has one row per key, but the large side may put a third
of its rows on one key. Each key is therefore joined in several parts: rows of
the large side take a part by a hash of their content, and the lookup has every
key once in each part. Spark still broadcasts a lookup that its own size checks
find small, and no key depends on that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(big: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner", parts: int = 16) -> DataFrame:
    """Join ``big`` to ``lookup`` (one row per key) on ``on``, each key in ``parts`` parts."""
    salted = big.withColumn("_part", F.pmod(F.xxhash64(*big.columns), F.lit(parts)))
    repeated = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    return salted.join(repeated, [*on, "_part"], how).drop("_part")
