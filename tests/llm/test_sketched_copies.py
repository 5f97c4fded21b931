"""Near copies through sketches, against all pairs of made-up texts."""

from __future__ import annotations

import random
from functools import partial

import numpy as np
import pytest

from tablelab.llm import group_links, similar_documents, sketched_copies
from tablelab.llm.components import components


def shingles(text: str | None, n: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def least_reachable(texts: list[str | None], n: int, percent: int) -> list[int]:
    sets = [shingles(t, n) for t in texts]
    least = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                new, old = sorted((least[i], least[j]))
                least = [new if x == old else x for x in least]
    return least


def made_up_copies(seed: int) -> list[str | None]:
    """Texts of all lengths, most with copies in which some words differ, and many around one passage."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    passage = rng.choices(words, k=120)
    texts = []
    for i in range(40):
        base = rng.choices(words, k=rng.choice([1, 2, 4, 9, 30, 60, 300, 900]))
        if i % 3 == 0:
            base = passage + base
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(copy) // 40)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return [*texts, None, "", " \n", texts[0], texts[0].upper(), "a", "a b", "A  b", "long " * 20_000]


@pytest.mark.parametrize(("n", "percent"), [(3, 85), (5, 80)])
def test_components_match_all_pairs(spark, n, percent):
    texts = made_up_copies(n)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, equal string")
    rows = sketched_copies.sketched_copies(docs, n=n, percent=percent).collect()
    want = least_reachable(texts, n, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(shingles(t, n)), want[i], want[i] == i) for i, t in enumerate(texts)
    }
    assert len(rows) == len(texts)


def test_groups_larger_than_a_tile_lose_no_link(spark):
    texts = [t for t in made_up_copies(9) if shingles(t, 3)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = spark.createDataFrame([(i, 0) for i in range(len(texts))], "node long, component long")
    link = partial(sketched_copies.linked_pairs, n=3, percent=85, k=48)
    links = group_links.links_in_groups(frame, groups, link, tile=25, pivots=3)
    found = {r.node: r.component for r in components(links).collect()}
    assert [found.get(i, i) for i in range(len(texts))] == least_reachable(texts, 3, 85)


def test_shared_values_of_the_union():
    rng = np.random.default_rng(1)
    top = np.iinfo(np.uint64).max
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 30))).astype(np.uint64) for _ in range(50)]
    rows = np.array([np.concatenate([s[:8], np.full(8 - len(s[:8]), top)]) for s in sets])
    found = sketched_copies.shared_in_union(rows[0], rows, 8)
    assert found.tolist() == [sum(v in sets[0] and v in s for v in sorted({*sets[0], *s})[:8]) for s in sets]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(3, "a b c"), (3, "a b c"), (None, "a b c"), (5, "a b c")], "doc_id long, text string")
    rows = sketched_copies.sketched_copies(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in rows if r.doc_id) == [(3, 3, True), (3, 3, True), (5, 3, False)]
    assert [(r.component_id, r.kept) for r in rows if r.doc_id is None] == [(None, None)]
    assert sketched_copies.sketched_copies(docs.limit(0)).count() == 0


def test_large_groups_are_divided_where_documents_only_share_a_passage(spark):
    texts = [" ".join([*(f"p{i}" for i in range(60)), *(f"{d // 2}-{i}" for i in range(60)), f"end{d}"]) for d in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    names = [similar_documents.short_name(similar_documents.digest(s)) for s in similar_documents.ngram_sets(texts, 3)]
    classes = spark.createDataFrame(list(enumerate(names)), "head long, set long")
    groups = spark.createDataFrame([(i, 0) for i in range(40)], "node long, component long")
    rows = sketched_copies.divided(groups, docs, classes, 3, 85, tile=30).collect()
    found = {}
    for r in rows:
        found.setdefault(r.component, []).append(r.node)
    assert sorted(map(sorted, found.values())) == [[d, d + 1] for d in range(0, 40, 2)]


def test_bitmaps_tell_apart_texts_that_share_most_of_a_passage():
    words = [f"w{i}" for i in range(150)]
    texts = [" ".join([*words[:110], *(f"{d}-{i}" for i in range(40))]) for d in range(200)] + [" ".join(words), " ".join([*words[:-1], "end"])]
    sets = similar_documents.ngram_sets(texts, 3)
    bits, sizes = similar_documents.parity_bits(sets), np.array([len(s) for s in sets])
    left = [similar_documents.not_too_different(i, np.arange(i + 1, len(sets)), bits, sizes, 85).tolist() for i in range(len(sets))]
    assert left[200] == [201]
    assert sum(map(len, left)) == 1
    assert sketched_copies.linked_pairs(texts, list(range(len(texts))), [0] * len(texts), 3, 85, 48) == [(200, 201)]
