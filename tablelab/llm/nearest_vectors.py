"""Nearest vectors by cosine, found by counting collisions on random lines.

Every vector is projected on a number of random lines, and each line keeps its
projections sorted. Around a query's own projections windows open and widen from
radius to radius. Near vectors fall into most of the windows; those that fall
into enough are measured exactly. A query is done once as many vectors as asked
for lie within the radius reached.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINES = 48
#: Share of the lines on which a vector must fall into the window. One that lies as far
#: as the window is wide does so on 68 percent of them, one twice as far on 38.
COLLIDE = 0.5
RADII = np.array([0.0, 0.15, 0.3, 0.45, 0.6, 0.75, 0.9, 1.05, 1.2, 1.4, np.inf])
BLOCK = 8192


def nearest_in_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, seed: int = 0
) -> list[tuple[int, int, float]]:
    """(query id, id, cosine) of the ``k`` vectors found nearest to each query, of all if there are fewer."""
    lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], LINES))
    lengths, query_lengths = (np.sqrt((x * x).sum(axis=1)) for x in (vectors, queries))
    placed = (vectors / lengths[:, None]) @ lines
    order = np.argsort(placed, axis=0, kind="stable")
    centres = (queries / query_lengths[:, None]) @ lines
    edges = np.stack([
        np.stack([np.searchsorted(placed[order[:, j], j], centres[:, j, None] + sign * RADII, side) for sign, side in ((-1, "left"), (1, "right"))])
        for j in range(LINES)
    ])  # line, start or end, query, radius
    columns, found = [np.ascontiguousarray(order[:, j]) for j in range(LINES)], []
    for q in range(len(queries)):
        hits = np.zeros(len(ids), np.int64)
        near_ids, near = np.empty(0, np.int64), np.empty(0)
        starts, ends = edges[:, 0, q], edges[:, 1, q]
        seen = ids == query_ids[q]
        for level, radius in enumerate(RADII):
            if level:
                slices = [s for j, c in enumerate(columns) for s in (c[starts[j, level] : starts[j, level - 1]], c[ends[j, level - 1] : ends[j, level]])]
            else:
                slices = [c[starts[j, 0] : ends[j, 0]] for j, c in enumerate(columns)]
            hits += np.bincount(np.concatenate(slices), minlength=len(ids))
            new = np.flatnonzero((hits >= COLLIDE * LINES) & ~seen)
            seen[new] = True
            cosines = (vectors[new] * queries[q]).sum(axis=1) / (lengths[new] * query_lengths[q])
            near_ids, near = np.concatenate([near_ids, ids[new]]), np.concatenate([near, cosines])
            if len(near) > k:
                best = np.lexsort((near_ids, -near))[:k]
                near_ids, near = near_ids[best], near[best]
            # On the unit sphere, the squared distance is 2 - 2 cosines.
            if len(near) == k and 2 - 2 * near.min() <= radius * radius:
                break
        found += zip([int(query_ids[q])] * len(near), near_ids.tolist(), near.tolist(), strict=True)
    return found


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: neither null nor empty or zero, and all components finite."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    flat = table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(table.num_rows, -1)


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (cosine) of the ``k`` nearest vectors of each query.

    Queries are the rows of ``vectors`` where ``is_query`` holds; their own row
    is no neighbour. Ties go to the smaller key. Unusable vectors and null keys
    take no part, and vectors are compared with those of their own length only.

    Both sides are dealt into blocks that fit into a task, and every block of
    vectors meets every block of queries once.
    """
    rows = vectors.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.size(vector).alias("dim"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    n, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, query_blocks = max(1, ceil(n / BLOCK)), max(1, ceil(asking / BLOCK))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.select(
            "id", "vector", "dim", F.pmod(F.xxhash64("id"), F.lit(n_own)).alias(own), F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other)
        )

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and block.num_rows:
            ids, query_ids = block.column("id").to_numpy(), queries.column("id").to_numpy()
            found = nearest_in_block(ids, _matrix(block, "vector"), query_ids, _matrix(queries, "vector"), k)
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table({name: pa.array([x[i] for x in found], kind) for i, (name, kind) in enumerate(zip(("query_id", "vec_id", "score"), kinds, strict=True))})

    sides = ["a", "b", "dim"]
    queries = dealt(rows.where("asks"), "a", query_blocks, "b", blocks).select("id", "vector", F.col("a").cast("long"), F.col("b").cast("long"), "dim")
    others = dealt(rows, "b", blocks, "a", query_blocks).select("id", "vector", F.col("a").cast("long"), F.col("b").cast("long"), "dim")
    found = queries.groupBy(*sides).cogroup(others.groupBy(*sides)).applyInArrow(search, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(nearest).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
