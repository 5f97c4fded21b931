"""Ranking all documents for each of many queries (top-k search in K2-treaps).

Each task turns its documents, some thousands at a time, into a grid: a row for
each term that a query holds, a column for each document, and in a cell the
term's impact on the document's score. The grid is kept as a tree of quarters. A
quarter without impacts is not stored, and every other one knows the largest
impact within it.

A query follows the paths of all its terms at once. For a range of documents, the
maxima of the quarters in which its terms lie bound the score of every document
there. The most promising ranges are halved first, and those that cannot reach the
documents found so far are never opened. A task hands on its best documents only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tablelab.llm.benchmark_leaks import words_of

#: Impacts from which on a grid takes no more documents.
GRID_CELLS = 1_000_000
#: Ranges of documents that are halved at once.
RANGES = 128


class Query(NamedTuple):
    """One query: its id, the grid rows of its terms, and the weight of each times its occurrences."""

    item: object
    rows: np.ndarray
    weights: np.ndarray


class ImpactTree:
    """A grid of impacts (above 0) as a tree of quarters. Node 0 stands for all quarters without impacts."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        self.height = max(1, int(max(rows.max(initial=0), columns.max(initial=0))).bit_length())
        path = np.zeros(len(rows), np.int64)
        for bit in range(self.height):
            path |= (rows >> bit & 1) << (2 * bit + 1) | (columns >> bit & 1) << (2 * bit)
        order = np.argsort(path)
        path, most = path[order], impacts[order]
        tops, quarters = [np.zeros(1, np.int64), most], [np.zeros((1 + len(path), 4), np.int32)]
        first = 1
        for _ in range(self.height):
            begins = np.flatnonzero(np.diff(path >> 2, prepend=-1))
            above = np.zeros((len(begins), 4), np.int32)
            above[np.cumsum(np.diff(path >> 2, prepend=-1) != 0) - 1, path & 3] = first + np.arange(len(path))
            first += len(path)
            path, most = path[begins] >> 2, np.maximum.reduceat(most, begins)
            tops.append(most)
            quarters.append(above)
        self.top, self.quarters, self.root = np.concatenate(tops), np.concatenate(quarters), first

    def best(self, query: Query, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores of the ``k`` best documents that reach ``least``, and of all that tie with the last."""
        nodes = np.full((1, len(query.rows)), self.root)
        level, start = np.full(1, self.height), np.zeros(1, np.int64)
        bound = self.top[nodes] @ query.weights
        columns, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        while len(nodes):
            order = np.argsort(-bound, kind="stable")
            now, later = order[:RANGES], order[RANGES:]
            below = level[now] - 1
            lower_half = (query.rows >> below[:, None] & 1) * 2
            halves = [self.quarters[nodes[now], lower_half + side] for side in (0, 1)]
            new = np.concatenate(halves)
            new_level, new_start = np.tile(below, 2), np.concatenate([start[now], start[now] + (1 << below)])
            new_bound = self.top[new] @ query.weights
            done = (new_level == 0) & (new_bound >= least)
            if done.any():
                columns, scores = np.concatenate([columns, new_start[done]]), np.concatenate([scores, new_bound[done]])
                if len(scores) > k:
                    least = max(least, int(np.partition(scores, -k)[-k]))
                    columns, scores = columns[scores >= least], scores[scores >= least]
            open_ = (new_level > 0) & (new_bound >= least)
            later = later[bound[later] >= least]
            nodes, level = np.concatenate([nodes[later], new[open_]]), np.concatenate([level[later], new_level[open_]])
            start, bound = np.concatenate([start[later], new_start[open_]]), np.concatenate([bound[later], new_bound[open_]])
        return columns, scores


def _query_blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """The distinct rows of ``items``, dealt by id into blocks of about ``block_bytes`` of text."""
    items = items.where("item is not null and text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, ceil(total / block_bytes))
    return [items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block) for block in range(blocks)]


def term_statistics(docs: DataFrame, terms: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents that have terms, all their terms with repeats, and the documents that hold each of ``terms``."""
    sent = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        n_docs = n_terms = 0
        for batch in batches:
            for text in batch.column(0):
                words = words_of(text.as_py())
                n_docs, n_terms = n_docs + bool(words), n_terms + len(words)
                held.update(sent.value.intersection(words))
        # No term is empty or holds a space, so these two names are free for the totals.
        rows = [(b"", n_docs), (b" ", n_terms), *held.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.int64())], names=["term", "n"])

    counts = docs.select("text").mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {bytes(row["term"]): row["n"] for row in counts.collect()}
    return found.get(b"", 0), found.get(b" ", 0), {t: found.get(t, 0) for t in terms}


def _prepared(texts: list[tuple], n_docs: int, df: dict[bytes, int]) -> tuple[dict[bytes, int], list[Query]]:
    """The grid row of each term, frequent terms first, and the queries."""
    row_of = {term: i for i, term in enumerate(sorted((t for t in df if df[t]), key=lambda t: (-df[t], t)))}
    weight = {t: int(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in row_of}
    held: dict = {}
    for item, text in texts:
        held.setdefault(item, Counter()).update(t for t in words_of(text) if t in row_of)
    return row_of, [
        Query(item, np.array([row_of[t] for t in terms], np.int64), np.array([weight[t] * n for t, n in terms.items()], np.int64))
        for item, terms in held.items() if terms
    ]


def search(
    docs: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text", item: str = "item_id",
    item_text: str = "text", block_bytes: int = 4_000_000, grid_docs: int = 4096,
) -> DataFrame:
    """The ``k`` best documents of each item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    A term of an item adds more to the score the fewer documents hold it, the
    more often the document has it, and the shorter the document is. Documents
    that score 0 are left out; ties go to the smaller key. Texts of one item id
    count as one item, repeated rows once. Null or empty texts have no terms.
    Items without an id take no part; documents without a key count in the
    statistics but are not found, and repeated documents are ranked one by one.
    Without items or documents the result is empty.

    Items are sent to the tasks in blocks of about ``block_bytes`` of text, with
    two passes over the documents for each block. A grid holds up to ``grid_docs`` documents.
    """
    spark = docs.sparkSession
    own = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    named = items.select(F.col(item).alias("item"), F.col(item_text).alias("text"))
    schema = T.StructType([T.StructField("item_id", named.schema["item"].dataType), *(T.StructField(n, T.LongType()) for n in ("doc_id", "score"))])
    found = spark.createDataFrame([], schema)
    for block in _query_blocks(named, block_bytes):
        texts = [tuple(row) for row in block.collect()]
        n_docs, n_terms, df = term_statistics(own, {term for _, text in texts for term in words_of(text)})
        sent = spark.sparkContext.broadcast((texts, n_docs, n_terms, df))
        found = found.union(own.where("doc_id is not null").mapInArrow(_searcher(sent, k, schema, grid_docs), schema))
    place = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _searcher(sent: Broadcast, k: int, schema: T.StructType, grid_docs: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    item_type = to_arrow_type(schema["item_id"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, n_docs, n_terms, df = sent.value
        row_of, queries = _prepared(texts, n_docs, df)
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]
        for keys, tree in _trees(batches, row_of, n_docs, n_terms, grid_docs):
            for i, query in enumerate(queries):
                ids, scores = best[i]
                columns, new = tree.best(query, k, int(scores[-1]) if len(scores) == k else 1)
                ids, scores = np.concatenate([ids, keys[columns]]), np.concatenate([scores, new])
                order = np.lexsort((ids, -scores))[:k]
                best[i] = ids[order], scores[order]
        for query, (ids, scores) in zip(queries, best, strict=True):
            yield pa.RecordBatch.from_arrays([pa.array([query.item] * len(ids), item_type), pa.array(ids), pa.array(scores)], names=schema.names)

    return run


def _trees(
    batches: Iterator[pa.RecordBatch], row_of: dict[bytes, int], n_docs: int, n_terms: int, grid_docs: int
) -> Iterator[tuple[np.ndarray, ImpactTree]]:
    """Documents of a task, some thousands at a time: their keys and the tree of their impacts."""
    keys, rows, columns, times, lengths = [], [], [], [], []

    def tree() -> tuple[np.ndarray, ImpactTree]:
        tf, column = np.array(times, np.int64), np.array(columns, np.int64)
        impacts = 1_000_000_000 * tf // (1000 * tf + 12 * np.array(lengths, np.int64)[column])
        some = impacts > 0
        return np.array(keys, np.int64), ImpactTree(np.array(rows, np.int64)[some], column[some], impacts[some])

    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1), strict=True):
            words = words_of(text.as_py())
            held = Counter(map(row_of.get, words))
            held.pop(None, None)
            if not held:
                continue
            rows.extend(held)
            times.extend(held.values())
            columns.extend([len(keys)] * len(held))
            keys.append(key.as_py())
            # The length of the document against the mean, of which a quarter counts, in percent.
            lengths.append(75 + 25 * len(words) * n_docs // n_terms)
            if len(keys) == grid_docs or len(rows) >= GRID_CELLS:
                yield tree()
                keys, rows, columns, times, lengths = [], [], [], [], []
    if keys:
        yield tree()
