"""Comparing the documents of each group, also of groups too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelab.llm.bitmaps import likely_members
from tablelab.llm.components import components
from tablelab.operators.joins import join_lookup

#: Takes texts, the label of what each is known to be linked with, and its side; returns positions of linked pairs.
Linker = Callable[[list[str], list[int], list[int]], list[tuple[int, int]]]
#: Documents of one group that are compared in one task.
TILE = 4000


def _compared(texts: DataFrame, rows: DataFrame, link: Linker) -> DataFrame:
    """Links found in the tiles of ``rows`` (group, x, y, side, node, label)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []

        def links() -> pa.RecordBatch:
            keys, labels, sides, some = map(list, zip(*held, strict=True))
            found = link(some, labels, sides)
            return pa.RecordBatch.from_arrays([pa.array([keys[pair[i]] for pair in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

        for batch in batches:
            for group, x, y, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if (group, x, y) != now:
                    if held:
                        yield links()
                    now, held = (group, x, y), []
                held.append(row)
        if held:
            yield links()

    tiles = rows.join(texts, rows["node"] == texts["doc_id"]).select("group", "x", "y", "node", "label", "side", "text")
    return tiles.repartition("group", "x", "y").sortWithinPartitions("group", "x", "y").mapInArrow(run, "a long, b long")


def links_in_groups(texts: DataFrame, groups: DataFrame, link: Linker, tile: int = TILE, pivots: int = 20) -> DataFrame:
    """Links ``a``, ``b`` that tie together all documents of a group that are linked, directly or through others.

    ``texts`` holds ``doc_id`` and ``text``, ``groups`` a ``node`` (such an id)
    and its ``component``. Groups of more than ``tile`` documents are dealt into
    blocks, and a few documents of the group, the pivots, are in every block.
    Copies of one another are mostly linked through these. What then stands apart
    from the largest set of linked documents, and only that, is compared with
    every other block. So a group of very many copies costs little more than one
    look at each, and no pair is left out.
    """
    texts = likely_members(texts, "doc_id", groups.select("node"))
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("blocks"))
    dealt = join_lookup(groups, sizes, ["component"]).select(
        F.col("component").alias("group"), "node", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("own")
    )
    large = dealt.where("blocks > 1")
    place = Window.partitionBy("group").orderBy(F.xxhash64("node", F.lit(1)), "node")
    chosen = large.withColumn("place", F.row_number().over(place)).where(F.col("place") <= pivots)
    chosen = chosen.select("group", "node", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("x")).where("x != own")
    rows = dealt.select("group", F.col("own").alias("x"), "node").union(chosen.select("group", "x", "node"))
    links = _compared(texts, rows.select("*", F.lit(0).alias("y"), F.lit(0).alias("side"), F.col("node").alias("label")), link).checkpoint()
    if large.isEmpty():
        return links

    known = components(links).select("node", F.col("component").alias("label"))
    large = large.join(known, "node", "left").withColumn("label", F.coalesce("label", "node"))
    parts = large.groupBy("group", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("group").agg(
        F.max_by("label", F.struct("n", "label")).alias("main"), F.ceil((F.sum("n") - F.max("n")) / tile).cast("int").alias("shares")
    )
    large = join_lookup(large, parts.where("shares > 0"), ["group"])
    every = large.select("group", F.col("own").alias("x"), F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("y"), F.lit(0).alias("side"), "node", "label")
    apart = large.where("label != main").select(
        "group", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("x"),
        F.pmod(F.xxhash64("node", F.lit(2)), F.col("shares")).cast("int").alias("y"), F.lit(1).alias("side"), "node", "label",
    )
    return links.union(_compared(texts, every.union(apart), link))
