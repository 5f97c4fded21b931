"""Documents whose sets of word n-grams are nearly equal (exact Jaccard join).

1. Documents with equal sets form one class; one of each class goes on.
2. Sets that are alike differ in few n-grams. Dealt by hash over more parts than
   they can differ in, they agree in some parts as a whole. Hashes of parts, made
   for each band of set sizes, tell which documents may be alike. Each document is
   looked up by its rarest parts, as those of much-copied passages tie too many.
3. Documents tied by such hashes are compared tile by tile. A bitmap of each set
   bounds the overlap of two sets from above by counting bits; only pairs that
   pass, and are not linked through others yet, have their sorted n-grams
   intersected.

No pair that reaches the threshold is lost, and no group is ever listed as pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.llm.arrow_rows import map_column
from tablelab.llm.bitmaps import likely_members
from tablelab.llm.components import components
from tablelab.llm.rare_values import tied_by_rare_values

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
#: Documents of one group that are compared in one task with as many others.
TILE = 2000


def _mix(x: np.ndarray, by: np.uint64) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * by
    return x ^ (x >> np.uint64(29))


def ngram_sets(texts: list[str | None], n: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of the distinct runs of ``n`` words of each text.

    Words are divided by ASCII white space, and A-Z count as lower case. A text
    with fewer words has all of them as its only run; one without words has none.
    """
    words = [(text or "").encode().lower().split() for text in texts]
    flat = np.array([w for ws in words for w in ws] or [b""], dtype=object)
    hashes, at, sets = hash_array(flat, categorize=False), 0, []
    for ws in words:
        h, at = hashes[at : at + len(ws)], at + len(ws)
        size = min(n, len(ws))
        if not size:
            sets.append(np.empty(0, np.uint64))
            continue
        runs = np.full(len(h) - size + 1, np.uint64(size))
        for k in range(size):
            runs = _mix(runs * _A + h[k : len(h) - size + 1 + k], _B)
        sets.append(np.unique(runs))
    return sets


def _differences(a: int, b: int, percent: int) -> int:
    """The most elements that only one of two sets of sizes ``a`` and ``b`` holds if they are alike."""
    return (a + b) * (100 - percent) // (100 + percent)


def size_bands(size: int, percent: int) -> list[int]:
    """Largest sizes of the bands in which a set of this size is compared: its own, and those that alike sets reach."""
    lower, top = 1, 8
    while top < size:
        lower, top = top + 1, ceil(top * 1.5)
    bands = []
    while size and (not bands or 100 * size >= percent * lower):
        bands.append(top)
        lower, top = top + 1, ceil(top * 1.5)
    return bands


def part_hashes(ngrams: np.ndarray, percent: int) -> list[tuple[int, int, np.ndarray]]:
    """For each band of set sizes: its largest size, how many parts it shares with any alike set, and hashes of its parts.

    Sets of a band that are alike differ in at most d elements, and are dealt over
    more than d parts. This set differs in e elements at most, e <= d, from any that
    is alike, so at most e of its parts are unequal. Parts without elements say
    little and are left out, unless there may be no other equal ones.
    """
    found = []
    for top in size_bands(len(ngrams), percent):
        parts = _differences(top, top, percent) + 1
        parts += parts // 4  # with as many parts as are needed, one equal part would do for the largest sets
        part, sums = (_mix(ngrams, _C) % np.uint64(parts)).astype(np.int64), np.zeros(parts, np.uint64)
        np.add.at(sums, part, _mix(ngrams, _A))
        hashes = _mix(sums + np.arange(parts, dtype=np.uint64) * _B + np.uint64(top), _C).view(np.int64)
        filled = np.bincount(part, minlength=parts) > 0
        least = int(filled.sum()) - _differences(len(ngrams), min(top, len(ngrams) * 100 // percent), percent)
        found.append((top, least, hashes[filled]) if least > 0 else (top, 1, hashes))
    return found


DIGEST = T.StructType([
    T.StructField("n_ngrams", T.LongType()), T.StructField("equal", T.BinaryType()), T.StructField("node", T.LongType())
])


def digest(ngrams: np.ndarray) -> bytes | None:
    """Tells different sets apart; a set without n-grams has none."""
    return hashlib.blake2b(ngrams.tobytes(), digest_size=16).digest() if len(ngrams) else None


def short_name(whole: bytes | None) -> int | None:
    """A short name for all documents with equal sets."""
    return None if whole is None else int.from_bytes(whole[:8], "little", signed=True)


def _digests(texts: list, n: int) -> dict:
    sets = ngram_sets(texts, n)
    equal = [digest(s) for s in sets]
    return {"n_ngrams": [len(s) for s in sets], "equal": equal, "node": [short_name(e) for e in equal]}


def _parts(batches: Iterator[pa.RecordBatch], n: int, percent: int) -> Iterator[pa.RecordBatch]:
    """A row (node, band, least, value) for each part hash of each different set that a task meets."""
    seen = set()
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            found = [(np.empty(0, np.int64),) * 4]
            for ngrams in ngram_sets(batch.column(0).slice(at, 512).to_pylist(), n):
                node = short_name(digest(ngrams))
                if node is not None and node not in seen:
                    seen.add(node)
                    for top, least, hashes in part_hashes(ngrams, percent):
                        found.append((*(np.full(len(hashes), x) for x in (node, top, least)), hashes))
            columns = [pa.array(np.concatenate(x)) for x in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "band", "least", "value"])


def ties(docs: DataFrame, text: str, n: int, percent: int) -> DataFrame:
    """Ties (``a``, ``b``) between sets of n-grams, named by their digests, that connect all that are alike."""
    parts = docs.select(text).mapInArrow(lambda batches: _parts(batches, n, percent), "node long, band long, least long, value long")
    return tied_by_rare_values(parts)


def parity_bits(sets: list[np.ndarray]) -> np.ndarray:
    """A bitmap for each set, in which a bit is set if an odd number of n-grams falls on it.

    N-grams that only one of two sets holds number at least as many as the bits that differ.
    """
    width = min(4096, max(64, 1 << max(map(len, sets), default=0).bit_length()))
    bits = np.zeros((len(sets), width // 64), np.uint64)
    for row, ngrams in enumerate(sets):
        fallen = np.bincount((_mix(ngrams, _B) % np.uint64(width)).astype(np.int64), minlength=width)
        bits[row] = np.packbits((fallen % 2).astype(np.uint8)).view(np.uint64)
    return bits


def not_too_different(i: int, others: np.ndarray, bits: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Those of ``others`` whose set may be alike that of ``i``, as far as their bitmaps tell."""
    apart = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1)
    return others[apart <= (sizes[others] + sizes[i]) * (100 - percent) // (100 + percent)]


def links_in_tile(keys: list, sides: list[int], sets: list[np.ndarray], percent: int) -> list[tuple]:
    """Links that tie together all documents of a tile that are alike, directly or through others.

    With documents of two ``sides``, only pairs of one from each are compared.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    side = np.array([sides[i] for i in order])
    bits = parity_bits([sets[i] for i in order])
    group = np.arange(len(order))
    both, links = len(set(sides)) > 1, []
    for i in range(len(order)):
        end = np.searchsorted(sizes, sizes[i] * 100 // percent, side="right")
        open_ = np.flatnonzero((group[i + 1 : end] != group[i]) & ((side[i + 1 : end] != side[i]) | (not both))) + i + 1
        if not len(open_):
            continue
        for j in not_too_different(i, open_, bits, sizes, percent):
            if group[i] == group[j]:
                continue
            a, b = sets[order[i]], sets[order[j]]
            shared = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
            if 100 * shared >= percent * (len(a) + len(b) - shared):
                links.append((keys[order[i]], keys[order[j]]))
                group[group == group[j]] = group[i]
    return links


def _compare(batches: Iterator[pa.RecordBatch], n: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Compares the rows of each tile; they follow one another."""
    tile: tuple | None = None
    keys, sides, sets = [], [], []

    def links() -> pa.RecordBatch:
        found = links_in_tile(keys, sides, sets, percent)
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512).to_pydict()
            new = ngram_sets(part["text"], n)
            for group, x, y, side, key, ngrams in zip(*(part[c] for c in ("group", "x", "y", "side", "key")), new, strict=True):
                if (group, x, y) != tile:
                    if keys:
                        yield links()
                    tile, keys, sides, sets = (group, x, y), [], [], []
                keys.append(key)
                sides.append(side)
                sets.append(ngrams)
    if keys:
        yield links()


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 3, percent: int = 90) -> DataFrame:
    """Per row of ``docs``: ``key`` (as ``doc_id``), ``n_ngrams`` and ``component_id``.

    Two documents are linked if the n-grams they share are at least ``percent``
    percent of those that either has; ``component_id`` is the least key that can
    be reached over links. Documents without words are linked with nothing. Keys
    are whole numbers; rows that share a key are one document with several
    texts, and rows without a key have a null component. An empty table gives an
    empty result.
    """
    own = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    digests = map_column(own, "text", ["doc_id"], lambda: partial(_digests, n=n), DIGEST).checkpoint()
    classes = digests.where("equal is not null and doc_id is not null").groupBy("equal").agg(
        F.min("doc_id").alias("head"), F.first("node").alias("set")
    )
    groups = components(ties(own.where("doc_id is not null"), "text", n, percent))
    groups = groups.union(groups.select(F.col("component").alias("node"), "component").distinct())
    groups = groups.join(classes, F.col("node") == F.col("set")).select(F.col("head").alias("node"), "component").checkpoint()

    tiles = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("blocks"))
    dealt = groups.join(tiles, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = dealt.select("component", "node", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    likely = likely_members(own, "doc_id", groups.select("node"))
    rows = likely.join(dealt, likely["doc_id"] == dealt["node"]).select(
        F.col("component").alias("group"), F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"),
        (F.col("own") > F.col("other")).cast("int").alias("side"), F.col("node").alias("key"), "text",
    )
    rows = rows.repartition("group", "x", "y").sortWithinPartitions("group", "x", "y")
    links = rows.mapInArrow(lambda batches: _compare(batches, n, percent), "a long, b long")

    linked = components(links)
    heads = classes.select("equal", "head").join(linked, F.col("head") == F.col("node"), "left")
    heads = heads.select("equal", F.coalesce("component", "head").alias("component"))
    found = digests.select("doc_id", "n_ngrams", "equal").join(heads, "equal", "left")
    return found.select("doc_id", "n_ngrams", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
