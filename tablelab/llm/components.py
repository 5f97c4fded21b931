"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edges that a task joins up at once.
EDGES_AT_ONCE = 1 << 20


def stars(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the edges but the least ones, and the least node of its component."""
    nodes, ends = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = ends[: len(u)], ends[len(u) :]
    least, before = np.arange(len(nodes)), None
    while before is None or (least != before).any():
        before = least.copy()
        low = np.minimum(least[a], least[b])
        for end in (a, b):
            np.minimum.at(least, before[end], low)
            np.minimum.at(least, end, low)
        least = least[least]
    tied = least != np.arange(len(nodes))
    return nodes[tied], nodes[least[tied]]


def _joined_up(batches: Iterator[pa.RecordBatch], at_once: int) -> Iterator[pa.RecordBatch]:
    """Stars in place of the edges (u, v) of a task, taken ``at_once`` at a time."""
    held, size = [], 0

    def joined() -> pa.RecordBatch:
        found = stars(*(np.concatenate([batch.column(i).to_numpy() for batch in held]) for i in (0, 1)))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["u", "v"])

    for batch in batches:
        if held and size + batch.num_rows > at_once:
            yield joined()
            held, size = [], 0
        held.append(batch)
        size += batch.num_rows
    if held:
        yield joined()


def _with_least(edges: DataFrame) -> DataFrame:
    """Adds ``m``, the least of ``u`` and all its ``v``. Spark takes minima before the shuffle, so hubs cost no more."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    return edges.join(least, "u").select("u", "v", F.least("u", "least").alias("m"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first())


def components(edges: DataFrame, a: str = "a", b: str = "b", at_once: int = EDGES_AT_ONCE) -> DataFrame:
    """``node`` and ``component``, the least node of its component, for every node of ``edges`` but the least ones.

    Each task first joins up the edges that it holds, ``at_once`` at a time, which
    leaves one edge for each node. Where there are more edges than that, what the
    tasks found is joined in rounds: edges turn into stars around ever smaller
    nodes, as each node's larger neighbours, then its smaller ones, are tied to the
    least node it knows. The rounds needed grow with the logarithm of the longest
    path. Each is checkpointed, so a lost executor costs one round at most.
    """
    edges = edges.select(F.greatest(a, b).cast("long").alias("u"), F.least(a, b).cast("long").alias("v")).where("u != v").checkpoint()
    tasks = -(-edges.count() // at_once)
    edges = edges.coalesce(max(1, tasks)).mapInArrow(lambda batches: _joined_up(batches, at_once), "u long, v long")
    edges = (edges.distinct() if tasks > 1 else edges).checkpoint()
    state = None
    while tasks > 1 and (now := _state(edges)) != state:
        state = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _with_least(large)
        tied = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", F.col("m").alias("v")))
        edges = tied.where("u != v").distinct().checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
