"""Ordering, top-k and per-group extremes without single-partition windows.

A window with no partition key moves every row into one task, and a window
partitioned by a skewed key gives one task most of the data. The operators
here use plans that stay parallel:

- ``top_n``: ``orderBy().limit(n)`` plans as a per-partition top-k merge.
- ``with_position``: a range-partitioned sort, materialised once, whose
  partition sizes give each partition's offset.
- ``first_by_group``: partial (map-side) aggregation of ``max(struct)``, so a
  hot group is combined before it is shuffled.
- ``top_k_by_group``: ``row_number() <= k`` per group, which Spark plans
  with a partial group limit before the shuffle, so each map task forwards
  at most k rows of any group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def top_n(df: DataFrame, order: Sequence[Column], n: int, pos: str = "pos") -> DataFrame:
    """The first ``n`` rows under ``order`` with their 1-based position.

    ``order`` must be a total order (end it with a unique key) so the result
    is deterministic.
    """
    head = df.orderBy(*order).limit(n)
    # The window sees at most n rows, after the limit.
    return head.select(F.row_number().over(Window.orderBy(*order)).alias(pos), *df.columns)


def with_position(df: DataFrame, order: Sequence[Column], pos: str = "pos") -> DataFrame:
    """Every row with its 1-based position under a total ``order``.

    The sorted data is checkpointed to the session's checkpoint folder so
    that the partition layout used for counting is the same one used for
    numbering (range bounds come from sampling and would differ on a
    recomputation); the checkpoint also cuts the lineage, so a lost executor
    re-reads it instead of re-sorting. Offsets come from one row per
    partition, a table bounded by the partition count, and are broadcast.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_rid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_rid"), 33)).withColumn(
        "_local", F.col("_rid").bitwiseAND(F.lit(_LOW_BITS))
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total is computed on that tiny table.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).select("_part", F.coalesce(F.col("_off"), F.lit(0)).alias("_off"))
    joined = tagged.join(F.broadcast(offsets), "_part")
    return joined.select(
        (F.col("_off") + F.col("_local") + F.lit(1)).cast("long").alias(pos), *df.columns
    )


def first_by_group(df: DataFrame, keys: Sequence[str], rank: Sequence[Column], fields: Sequence[str]) -> DataFrame:
    """Per group, the row that is largest under ``rank`` (a total order).

    ``rank`` lists sort expressions compared left to right, largest wins; to
    prefer the earliest date on ties pass the negated day number. Returns the
    keys and ``fields`` of the winning row.
    """
    packed = F.struct(*[r.alias(f"_r{i}") for i, r in enumerate(rank)], *[F.col(f) for f in fields])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{f}").alias(f) for f in fields])


def top_k_by_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """Per group, the first ``k`` rows under ``order`` with their 1-based rank.

    ``order`` should be total within a group (end it with a unique key).
    The filter on ``row_number`` lets the optimizer insert a partial
    ``WindowGroupLimit`` ahead of the exchange: every map task keeps only its
    own top ``k`` rows of each group, so the shuffle moves at most
    ``k * tasks`` rows for a group however large it is.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= F.lit(k))


def day_number(c: str) -> Column:
    """Days since 1970-01-01; negate it to prefer earlier dates in a max."""
    return F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))
