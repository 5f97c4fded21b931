"""Drawing documents that resemble a target, against plain counts with zlib on made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelab.llm import target_sampling

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None, longest: int) -> list[str]:
    words = WORD.findall((text or "").translate(LOWER))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def test_crc_of_spans_is_that_of_zlib():
    rng = np.random.default_rng(0)
    data = rng.integers(0, 256, 700_000).astype(np.uint8)
    spans = [(0, 1), (3, 66), (3, 67), (3, 68), (5, 5 + 4096), (7, 700_000), *((a, a + a % 300 + 1) for a in range(0, 9000, 37))]
    starts, ends = np.array(spans).T
    assert target_sampling.crc32_of_spans(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in spans]


@pytest.mark.parametrize(("longest", "buckets"), [(1, 10_000), (3, 50)])
def test_draw_matches_a_plain_count(spark, longest, buckets):
    rng = random.Random(2)
    words = "river Bridge water ÉTÉ dam boat night 42 spring old".split()
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(150)]
    texts += [None, "", "--", "a_b\x00c", "x" * 5000, "long " * 30_000, texts[0], texts[0]]
    items = ["Water under the bridge", None, "boat, boat... river", ""]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, score long")
    benchmark = spark.createDataFrame([(t,) for t in items], "text string")
    rows = target_sampling.resemble_target(docs, benchmark, longest=longest, buckets=buckets, percent=30).collect()

    s, t = (Counter(zlib.crc32(f.encode()) % buckets for x in side for f in features(x, longest)) for side in (texts, items))
    n_s, n_t = s.total() + buckets, t.total() + buckets
    want = {}
    for i, text in enumerate(texts):
        mine = [math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in (zlib.crc32(f.encode()) % buckets for f in features(text, longest))]
        weight = sum(mine) // len(mine) if mine else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(mine), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    enough = sorted((i for i, text in enumerate(texts) if len(features(text, 1)) >= 20), key=lambda i: (-want[i][2], i))
    for rank, i in enumerate(enough[: 30 * len(enough) // 100], 1):
        want[i][3] = rank
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in rows} == want


def test_odd_tables(spark):
    text = "word " * 25
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text), (3, "few")], "doc_id long, text string")
    nothing = docs.limit(0).select("text")
    rows = target_sampling.resemble_target(docs, nothing, percent=100).collect()
    assert sorted((r.doc_id or 0, r["rank"] is not None, r.score is None) for r in rows) == [
        (0, False, True), (1, True, False), (1, True, False), (2, True, False), (3, False, False)
    ]
    assert target_sampling.resemble_target(docs.where(F.lit(False)), nothing).count() == 0
