"""Ranked search, against scores of all documents on made-up texts."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import pytest

from tablelab.llm import ranked_search

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def ranked(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    """Every document scored for every item, one by one."""
    held = [(key, Counter(terms(text))) for key, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for key, c in held:
            m = 75 + 25 * c.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t]
            )
            scores.append((-score, key))
        out += [(item, i, key, -score) for i, (score, key) in enumerate(sorted(s for s in scores if s[0])[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize(("grid", "block_bytes"), [(4096, 4_000_000), (16, 200)])
def test_search_matches_scores_of_all_documents(spark, grid, block_bytes):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(80)] + ["ÉTÉ", "Bridge", "42", "你好"]
    odds = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(rng.choices(words, odds, k=rng.randint(1, 80))) for _ in range(300)]
    texts += texts[:30] + [None, "", "-- !", "Bridge " * 20_000, "a_b\x00w3"]
    docs = list(enumerate(texts))
    items = [(f"i{i}", " ".join(rng.choices(words, k=rng.randint(1, 30)))) for i in range(12)] + [("none", "unseen"), ("empty", ""), ("twice", "w70 W70 w1")]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item string").repartition(3)
    asked = spark.createDataFrame([*items, items[0], ("null", None), (None, "w1")], "item_id string, text string")
    rows = ranked_search.search(frame, asked, k=7, block_bytes=block_bytes, grid_docs=grid).collect()
    assert sorted(map(tuple, rows)) == ranked(docs, items, 7)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "a")], "item_id long, text string")
    assert [(r.item_id, r["rank"], r.doc_id) for r in ranked_search.search(docs, items).collect()] == [(7, 1, 1), (7, 2, 1)]
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0
