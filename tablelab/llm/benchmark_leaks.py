"""Finding passages of benchmark items in documents (Wu-Manber search over words).

Patterns are runs of words from the items. A document is read from left to right
by the last two words of a window: a shift table says how far the window can move
on without missing a pattern, and for pairs that end patterns a bucket lists
those, which are then compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import lru_cache, partial
from math import ceil

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.llm.arrow_rows import map_column

#: In UTF-8, keeps digits, lower-case letters and all bytes of other scripts; A-Z becomes lower case.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII digits, letters and non-ASCII characters, with A-Z in lower case; null has none."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class PatternSearch:
    """Finds every occurrence of many word patterns of one length."""

    def __init__(self, patterns: dict[tuple[bytes, ...], frozenset], length: int):
        self.length, self.block = length, min(2, length)
        self.buckets: dict = defaultdict(list)
        self.shifts: dict = {}
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block : end]
                self.shifts[block] = min(self.shifts.get(block, length), length - end)
            self.buckets[pattern[length - self.block :]].append((pattern, items))

    def occurrences(self, words: list[bytes]) -> Iterable[tuple[int, frozenset]]:
        """(position of the first word, items that hold the pattern) of each occurrence."""
        length, block, shifts = self.length, self.block, self.shifts
        furthest, end, n = length - block + 1, length, len(words)
        while end <= n:
            last = tuple(words[end - block : end])
            shift = shifts.get(last, furthest)
            if shift:
                end += shift
                continue
            for pattern, items in self.buckets[last]:
                if tuple(words[end - length : end]) == pattern:
                    yield end - length, items
            end += 1


def item_patterns(items: Iterable[tuple[object, str | None]], window: int) -> list[PatternSearch]:
    """One search for each pattern length: ``window`` words, or all words of an item that has fewer."""
    by_length: dict = defaultdict(dict)
    for item, text in items:
        alone = frozenset([item])
        words = tuple(words_of(text))
        length = min(window, len(words))
        for at in range(len(words) - length + 1 if words else 0):
            pattern = words[at : at + length]
            holders = by_length[length].get(pattern, alone)
            by_length[length][pattern] = holders if item in holders else holders | alone
    return [PatternSearch(patterns, length) for length, patterns in by_length.items()]


HITS = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("hits", T.ArrayType(T.LongType())),
    T.StructField("items", T.ArrayType(T.StringType())),
])


#: A worker keeps its search for the next task.
_searches = lru_cache(maxsize=1)(item_patterns)


def _search(sent: Broadcast, window: int) -> Callable[[list], dict]:
    searches = _searches(sent.value, window)

    def compute(texts: list) -> dict:
        found: dict = {"n_words": [], "hits": [], "items": []}
        for text in texts:
            words, spans, items = words_of(text), [], set()
            for search in searches:
                for start, holders in search.occurrences(words):
                    spans.append((start, start + search.length))
                    items |= holders
            found["n_words"].append(len(words))
            found["hits"].append([x for span in joined(spans) for x in span])
            found["items"].append(sorted(items - {None}))
        return found

    return compute


def joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans (start, end) in order, those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def item_blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """The distinct rows of ``items`` (item, text), dealt into blocks of about ``block_bytes`` of text.

    They are dealt by item and text together, so that a text of many items is spread over all blocks.
    """
    items = items.where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, ceil(total / block_bytes))
    return [items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block) for block in range(blocks)]


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text", item: str = "item_id",
    item_text: str = "text", window: int = 10, block_bytes: int = 4_000_000,
) -> DataFrame:
    """Each row of ``docs``: the columns ``keep``, ``n_words``, ``hits`` and ``items``.

    ``hits`` holds the word positions covered by occurrences, as start, end (end
    exclusive), start, end and so on; ``items`` the sorted ids, as strings, of
    the benchmark items found. An item with fewer words than ``window`` is found
    as a whole; one without words never is. Null or empty documents have no
    words and no hits; rows and items that repeat are treated alike. The text of an
    item without an id is found like any other, but ``items`` cannot name it. No
    documents give no rows, and no items no hits.

    The items are sent to the tasks in blocks of about ``block_bytes`` of text,
    with one pass over the documents for each block, so a benchmark of any size
    fits into memory.
    """
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text"))
    parts = item_blocks(items, block_bytes)
    blocks = len(parts)
    found = docs if blocks == 1 else docs.select(*keep, F.col(text).alias("text_"))
    for block, part in enumerate(parts):
        sent = docs.sparkSession.sparkContext.broadcast(tuple(tuple(row) for row in part.collect()))
        start = partial(_search, sent, window)
        if block == 0:
            found = map_column(found, *((text, keep) if blocks == 1 else ("text_", [*keep, "text_"])), start, HITS)
            continue
        before = found.select(*keep, "text_", F.struct("hits", "items").alias("before_"))
        found = map_column(before, "text_", [*keep, "text_", "before_"], start, HITS).select(
            *keep, "text_", "n_words", F.concat("before_.hits", "hits").alias("hits"),
            F.array_sort(F.array_union("before_.items", "items")).alias("items"),
        )
    if blocks > 1:
        found = map_column(found, "hits", [*keep, "n_words", "items"], lambda: _join_hits, HITS[1:2])
    return found.select(*keep, "n_words", "hits", "items")


def _join_hits(rows: list[list[int]]) -> dict:
    return {"hits": [[x for span in joined(zip(r[::2], r[1::2], strict=True)) for x in span] for r in rows]}
