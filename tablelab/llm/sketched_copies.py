"""Near copies found through bottom-k sketches.

One hash function is applied to all word n-grams of a document, and the ``k``
least values are its sketch. The least ``k`` values of two sketches together are a
random sample of both sets' union, so the share of them that both hold estimates
how alike the sets are.

1. Documents with equal sets form one class; one of each class goes on.
2. Inverted lists tell which documents retain the same value. Alike documents
   share at least a known number of values, so each needs to be looked up by its
   rarest ones only: values of much-copied passages are seldom among these.
3. Documents tied by lists form groups; large ones are divided by the full sets.
   Within them the estimate is taken for pairs not linked through others yet whose
   bitmaps do not tell them apart, and where it is high enough, the full sets are
   intersected.
"""

from __future__ import annotations

from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.llm.arrow_rows import map_column
from tablelab.llm.bitmaps import likely_members
from tablelab.llm.components import components
from tablelab.llm.group_links import TILE, links_in_groups
from tablelab.llm.rare_values import tied_by_rare_values
from tablelab.llm.similar_documents import digest, ngram_sets, not_too_different, parity_bits, short_name, ties
from tablelab.operators.joins import join_lookup

#: Chance that two documents just alike enough share fewer values than is asked for.
MISSED = 1e-12


def least_shared(k: int, percent: int) -> int:
    """Values of a union sketch of size ``k`` that alike sets share, but for a chance of ``MISSED``."""
    p, below, least = percent / 100, 0.0, 0
    while (below := below + comb(k, least) * p**least * (1 - p) ** (k - least)) < MISSED:
        least += 1
    return max(1, least)


def shared_in_union(one: np.ndarray, others: np.ndarray, k: int) -> np.ndarray:
    """How many of the ``k`` least values of ``one`` and each row of ``others`` together are in both.

    Rows are sorted and filled up with the largest value, which counts as none.
    """
    at = np.minimum(np.searchsorted(one, others), len(one) - 1)
    both = (one[at] == others) & (others != np.iinfo(np.uint64).max)
    place = np.arange(others.shape[1]) + np.searchsorted(one, others) - (np.cumsum(both, axis=1) - both)
    return (both & (place < k)).sum(axis=1)


def linked_pairs(texts: list[str], labels: list[int], sides: list[int], n: int, percent: int, k: int) -> list[tuple[int, int]]:
    """Pairs of alike texts that tie together all that are linked; texts of one label are linked already.

    With texts on two sides, only pairs of one from each are compared.
    """
    sets = ngram_sets(texts, n)
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes, side = np.array([len(sets[i]) for i in order]), np.array(sides)[order]
    label = np.unique(np.array(labels)[order], return_inverse=True)[1]
    sketches = np.full((len(order), k), np.iinfo(np.uint64).max, np.uint64)
    for row, i in enumerate(order):
        sketches[row, : min(k, len(sets[i]))] = sets[i][:k]
    bits = parity_bits([sets[i] for i in order])
    across, least, links = len(set(sides)) > 1, least_shared(k, percent), []
    for i in range(len(order)):
        end = np.searchsorted(sizes, sizes[i] * 100 // percent, side="right")
        open_ = np.flatnonzero((label[i + 1 : end] != label[i]) & ((side[i + 1 : end] != side[i]) | (not across))) + i + 1
        open_ = not_too_different(i, open_, bits, sizes, percent)
        if not len(open_):
            continue
        # Sketches of small sets hold all of them, and alike sets then share this part of the smaller one.
        enough = min(least, -(-int(sizes[i]) * percent // 100))
        for j in open_[shared_in_union(sketches[i], sketches[open_], k) >= enough]:
            if label[i] == label[j]:
                continue
            a, b = sets[order[i]], sets[order[j]]
            shared = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
            if 100 * shared >= percent * (len(a) + len(b) - shared):
                links.append((order[i], order[j]))
                label[label == label[j]] = label[i]
    return links


SKETCH = T.StructType([
    T.StructField("n_shingles", T.LongType()), T.StructField("equal", T.BinaryType()), T.StructField("node", T.LongType()),
    T.StructField("sketch", T.ArrayType(T.LongType())),
])


def _sketch(texts: list, n: int, k: int) -> dict:
    sets = ngram_sets(texts, n)
    equal = [digest(s) for s in sets]
    return {
        "n_shingles": [len(s) for s in sets], "equal": equal, "node": [short_name(e) for e in equal],
        "sketch": pa.array([s[:k].view(np.int64) for s in sets], pa.list_(pa.int64())),
    }


def sketch_ties(classes: DataFrame, percent: int, k: int) -> DataFrame:
    """Ties (``a``, ``b``) that connect all ``classes`` (head, sketch) that share enough retained values."""
    least = F.least(F.lit(least_shared(k, percent)), F.ceil(F.size("sketch") * percent / 100))
    return tied_by_rare_values(classes.select(
        F.col("head").alias("node"), F.lit(0).alias("band"), least.alias("least"), F.explode("sketch").alias("value")
    ))


def divided(groups: DataFrame, texts: DataFrame, classes: DataFrame, n: int, percent: int, tile: int = TILE) -> DataFrame:
    """``groups`` (node, component), those of more than ``tile`` documents divided by their full sets.

    Sketches are small, and documents that have half their text in common can be
    tied by them. Such ties add up to groups that grow with the table.
    """
    sizes = groups.groupBy("component").agg((F.count(F.lit(1)) > tile).alias("large"))
    sized = join_lookup(groups, sizes, ["component"]).checkpoint()
    small, large = (sized.where(which).select("node", "component") for which in ("not large", "large"))
    if large.isEmpty():
        return groups
    finer = components(ties(likely_members(texts, "doc_id", large.select("node")), "text", n, percent))
    finer = finer.union(finer.select(F.col("component").alias("node"), "component").distinct())
    named = classes.join(finer, classes["set"] == finer["node"]).select(F.col("head").alias("node"), finer["component"])
    return small.union(named.join(large.select("node").distinct(), "node")).checkpoint()


def sketched_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80, k: int = 48) -> DataFrame:
    """Per row of ``docs``: ``key`` (as ``doc_id``), ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if the n-grams they share are at least ``percent``
    percent of those that either has; ``component_id`` is the least key that can be
    reached over links, and that document is ``kept``. Documents without words
    (null, empty) are linked with nothing and kept. Keys are whole numbers; rows
    that share a key are compared with all their texts, and rows without a key
    have neither a component nor a decision. An empty table gives an empty result.
    """
    own = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = map_column(own, "text", ["doc_id"], lambda: partial(_sketch, n=n, k=k), SKETCH).checkpoint()
    classes = sketches.where("equal is not null and doc_id is not null").groupBy("equal").agg(
        F.min("doc_id").alias("head"), F.first("sketch").alias("sketch"), F.first("node").alias("set")
    )
    groups = components(sketch_ties(classes, percent, k))
    groups = groups.union(groups.select(F.col("component").alias("node"), "component").distinct()).checkpoint()
    groups = divided(groups, own.where("doc_id is not null"), classes, n, percent)
    linked = components(links_in_groups(own, groups, partial(linked_pairs, n=n, percent=percent, k=k)))
    heads = classes.select("equal", "head").join(linked, F.col("head") == F.col("node"), "left")
    found = sketches.select("doc_id", "n_shingles", "equal").join(
        heads.select("equal", F.coalesce("component", "head").alias("component")), "equal", "left"
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
