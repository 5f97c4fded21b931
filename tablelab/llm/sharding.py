"""Splitting a corpus into shards that all hold the same mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked. A row's rank
over the size of its source tells how far through its source it lies; sorted by
that fraction, sources interleave in proportion, and equal cuts of the order
give every shard the mixture of the whole.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _numbered(rows: DataFrame, group: str, bucket: str, order: list[Column]) -> DataFrame:
    """Adds ``rank_`` (from 0) and ``size_``: place within the group, and rows of the group.

    A group is ranked bucket by bucket: buckets are small however large the
    group is, and only their sizes are summed up in order.
    """
    sizes = rows.groupBy(group, bucket).agg(F.count(F.lit(1)).alias("n_"))
    before = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        group, bucket,
        F.coalesce(F.sum("n_").over(before), F.lit(0)).alias("before_"),
        F.sum("n_").over(Window.partitionBy(group)).alias("size_"),
    )
    place = F.row_number().over(Window.partitionBy(group, bucket).orderBy(*order))
    return rows.join(sizes, [group, bucket]).withColumn("rank_", F.col("before_") + place - 1).drop("before_")


def interleaved_shards(
    docs: DataFrame, n_shards: int, key: str = "doc_id", source: str = "source", seed: int = 0, bucket_rows: int = 10_000
) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with its ``shard`` and its ``slot`` in it, both from 0.

    Shard sizes differ by one row at most, and slots have no gap. A null source
    is a source of its own. Rows that share a key (null included) are separate
    rows, in either order. With fewer rows than shards some shards are empty; an
    empty table gives an empty result.
    """
    n = docs.count()
    buckets = max(1, ceil(n / bucket_rows))
    shuffled = F.xxhash64(F.lit(seed), F.col(f"row.`{key}`"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row")).select(
        "row", F.xxhash64(f"row.`{source}`").alias("source_"), shuffled.alias("hash_")
    )
    ranked = _numbered(
        rows.withColumn("bucket_", F.pmod("hash_", F.lit(buckets))), "source_", "bucket_", [F.col("hash_"), F.col(f"row.`{key}`")]
    )
    # Each source starts at an offset of its own, else many small sources would all lie in the middle.
    offset = F.pmod(F.xxhash64(F.lit(seed), "source_"), F.lit(1 << 20)) / F.lit(1 << 20)
    through = ranked.select("row", "source_", "hash_", ((F.col("rank_") + offset) / F.col("size_")).alias("through_"))
    through = through.withColumn("all_", F.lit(0)).withColumn(
        "bucket_", F.least(F.floor(F.col("through_") * buckets), F.lit(buckets - 1)).cast("long")
    )
    order = [F.col("through_"), F.col("source_"), F.col("hash_"), F.col(f"row.`{key}`")]
    place = _numbered(through, "all_", "bucket_", order)
    shard = F.expr(f"cast((rank_ * {n_shards}) div {max(n, 1)} as int)")
    return place.select("row", shard.alias("shard"), "rank_").select(
        "row", "shard", F.expr(f"rank_ - (shard * {n}L + {n_shards - 1}) div {n_shards}").alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes the rows of each shard, in slot order, under ``path/shard=N``."""
    ordered = sharded.repartition("shard").sortWithinPartitions("shard", "slot")
    ordered.select("row.*", "shard").write.partitionBy("shard").parquet(path)
