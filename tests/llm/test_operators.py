"""Operators over texts, pages and vectors, each against a plain version on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

import corpus_pipeline
from tablelab.llm import (
    benchmark_leaks, jobs, nearest_vectors, page_examples, page_text, personal_data, pieces, repeated_lines, sharding, similar_documents,
    token_files, toxicity,
)
from tablelab.llm.arrow_rows import map_column

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORDS = "river Bridge water ÉTÉ dam boat night 42 spring old".split()


def made_up_texts() -> list[str | None]:
    rng = random.Random(7)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 40))) for _ in range(60)]
    texts += [t.replace(" ", "\n", 2) for t in texts[:15]] + texts[:5]
    return [*texts, None, "", " ", "\n\n", "a  b \t c\n", "▁ <|endoftext|> 🙂 你好", "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with odd cases, and columns named like results."""
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, i) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_lines long")


def test_pieces_give_back_every_text(docs):
    model = jobs.tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode_texts(docs, model, ["doc_id", "text"])
    rows = pieces.decode_ids(encoded, model, ["doc_id", "text", "n_tokens"]).collect()
    assert len(rows) == docs.count()
    assert all(r.decoded == (r.text or "") and (r.n_tokens > 0) == bool(r.text) for r in rows)


def test_division_has_the_best_score():
    scored = [("a", -1.0), ("b", -1.5), ("ab", -2.0), ("ba", -1.2), ("aba", -2.9), (" ", -0.5), (" a", -1.1)]
    codec = pieces.PieceCodec([*scored, *[(bytes([b]), None) for b in range(256)]])
    scores = dict(scored)

    def best(text: str) -> float:
        return max([scores[p] + best(text[len(p):]) for p in scores if text.startswith(p)], default=0.0 if not text else -1e9)

    for text in ("aba", "abab", "bbaab", "a ba ab"):
        ids = codec.encode(text).tolist()
        assert sum(scored[i][1] for i in ids) == pytest.approx(best(f" {text}"))
        assert codec.decode(ids) == text


def test_benchmark_passages_match_a_plain_search(spark, docs):
    texts = made_up_texts()
    items = [(0, texts[3]), (1, "Water, DAM"), (2, None), (3, "..."), (4, texts[8]), (10, texts[8])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    want = {}
    for i, text in enumerate(texts):
        words, hits, found = word.findall((text or "").translate(LOWER)), set(), set()
        for item, passage in items:
            ws = word.findall((passage or "").translate(LOWER))
            n = min(4, len(ws))
            for at in range(len(ws) - n + 1 if ws else 0):
                for k in range(len(words) - n + 1):
                    if words[k : k + n] == ws[at : at + n]:
                        hits.update(range(k, k + n))
                        found.add(str(item))
        want[i] = (len(words), hits, sorted(found))
    for block_bytes in (1 << 20, 40):  # one block, and several passes
        rows = benchmark_leaks.find_benchmark_text(docs, benchmark, ["doc_id"], window=4, block_bytes=block_bytes).collect()
        got = {r.doc_id: (r.n_words, {x for a, b in zip(r.hits[::2], r.hits[1::2]) for x in range(a, b)}, r["items"]) for r in rows}
        assert got == want


def test_benchmark_text_of_many_items_is_spread_over_blocks(spark):
    items = spark.createDataFrame([(str(i % 400), "the text they share") for i in range(800)], "item string, text string")
    sizes = [block.count() for block in benchmark_leaks.item_blocks(items, 100 * 19)]
    assert len(sizes) == 4 and sum(sizes) == 400 and max(sizes) < 150


def test_repeated_lines_match_a_plain_count(docs):
    texts = made_up_texts()

    def key(line: str) -> str:
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    counts = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")} - {""})
    rows = repeated_lines.drop_repeated_lines(docs, min_docs=3).select("row.*", F.col("n_lines").alias("lines"), "n_dropped").collect()
    assert len(rows) == len(texts) and any(r.n_dropped for r in rows)
    for r in rows:
        lines = (texts[r.doc_id] or "").split("\n")
        kept = [line for line in lines if counts[key(line)] < 3]
        assert ((r.text or ""), r.lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_page_model_knows_pages_it_was_not_trained_on(spark):
    # The pages are made up by the same rules, with another seed.
    model, right, n = page_text.train(), 0, 0
    for html in page_examples.labelled_pages(40, seed=5):
        page = page_text.read_page(html)
        labels = [re.search('data-main="([01])"', attributes) for _, attributes in page.tags]
        page.tags = [(name, re.sub(' ?data-main="."', "", attributes)) for name, attributes in page.tags]
        odds = page_text.beliefs(page.parents, model.unary(page), model.pairs)[0]
        for label, x, words in zip(labels, odds, page.words, strict=True):
            if label and words:
                n, right = n + 1, right + ((x > 0) == (label[1] == "1"))
    assert right / n > 0.95


def test_page_text_of_odd_pages(spark):
    article = "<nav><a href='/'>Menu</a></nav><article><h1>T &amp; U</h1><p>One <b>b</b>old<br>line of text.<p>Two</article><footer>(c)</footer>"
    pages = [(0, article), (1, None), (2, ""), (3, "plain &lt;text"), (4, "<p>cut off <a href='"), (5, "<" * 500)]
    rows = page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, html string"), ["page_id"]).collect()
    got = {r.page_id: r.main_text for r in rows}
    assert got[0] == "T & U One bold line of text. Two"
    assert (got[1], got[2], got[3], got[4]) == ("", "", "plain <text", "cut off")


def test_text_directly_in_the_page_can_be_main_text():
    line = "the river rose after three days of rain and people moved their boats uphill"
    page = f"<body><h1>Title</h1>{line},<br>{line} <b>aga</b>in, {line}.<div class='footer'>All rights</div></body>"
    assert page_text.main_text(page, page_text.train()) == f"Title {line}, {line} again, {line}."


def test_beliefs_match_all_labellings():
    parents, unary, pairs = [-1, 0, 0, 2], [0.3, -1.0, 0.5, 2.0], (0.7, -0.2, 0.1, 0.9)
    total, ones = 0.0, np.zeros(4)
    for labels in np.ndindex(2, 2, 2, 2):
        weight = np.exp(sum(u * y for u, y in zip(unary, labels)) + sum(pairs[2 * labels[p] + labels[i]] for i, p in enumerate(parents) if p >= 0))
        total, ones = total + weight, ones + weight * np.array(labels)
    assert [1 / (1 + np.exp(-x)) for x in page_text.beliefs(parents, unary, pairs)[0]] == pytest.approx(list(ones / total))


def test_toxicity_learns_terms_and_sees_through_disguise(spark):
    # Made-up insults, so that only learning can find them.
    rng = random.Random(1)
    texts = [(" ".join([*rng.choices(WORDS, k=30), *(["grumpfel" + rng.choice(["s", "ig", ""])] if i % 4 == 0 else [])]), int(i % 4 == 0)) for i in range(200)]
    model = toxicity.fit(texts)
    lexicon = toxicity.Lexicon(model)

    def score(text: str | None) -> float:
        return model.score(lexicon.density(text))

    assert score("you grumpfelig boat") > 0.3 and score("you Grumpf3l!") > 0.3 and score("an idi0t") > 0.3
    assert max(score(None), score(""), score("old river boat"), score("an idiot proof bridge")) < 0.3


def test_labelled_texts_are_one_for_each_key(spark):
    docs = spark.createDataFrame([(i if i < 20 else 7, f"text {i}") for i in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in [*range(20), *[7] * 50]], "doc_id long, toxic int")
    texts = toxicity.labelled_texts(docs, labels, lambda key: F.lit(True), most=20)
    assert len(texts) == 20 and {(f"text {i}", i % 2) for i in range(20) if i != 7} < set(texts)


def test_personal_data_matches_plain_patterns(spark):
    # All addresses and numbers are made up.
    texts = [
        "mail a.b@x-y.example.org, or c@d", "host 10.0.0.255 not 10.0.0.256 or 1.2.3", "card 4242 4242 4242 4242 and 4242-4242-4242-4241",
        "call +1 (555) 010-9999 now é +12", "IBAN GB82 WEST 1234 5698 7654 32", "9" * 5000, "a@" * 3000, "1.2.3.4.5.6.7.8", None, "",
        "é🙂 z@q.example", "1 2 3 4 5 6 7 8 9 0 1 2 3 4",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = df.select("doc_id", personal_data.find_personal_data(F.col("text")).alias("found")).collect()
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def confirmed(kind: str, match: str) -> bool:
        digits = [int(c) for c in re.sub("[^0-9]", "", match)]
        if kind == "card":
            return 14 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
        return {"email": True, "ip": all(int(x) < 256 for x in match.split(".")) if kind == "ip" else True, "phone": 10 <= len(digits) <= 15}[kind]

    for r in rows:
        text = texts[r.doc_id] or ""
        want = {(k, m.start(), m.end()) for k, p in patterns.items() if len(text) < 4000 for m in re.finditer(p, text) if confirmed(k, m[0])}
        assert {(s["kind"], s["start"], s["end"]) for s in r.found if s["kind"] != "iban"} == want
    assert [s["kind"] for s in rows[4].found] == ["iban"]
    masked = personal_data.mask_personal_data(df.where("doc_id in (0, 8, 10)")).orderBy("doc_id").collect()
    assert [r.text for r in masked] == ["mail <email>, or c@d", None, "é🙂 <email>"]


def test_token_files_hold_the_tokenizers_ids(spark, docs, tmp_path):
    with open(jobs.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    path = os.path.join(tmp_path, "ids")
    token_files.write_token_files(docs, path, content, 2)
    rows = sorted(token_files.read_token_files(spark, path).collect())
    start = 0
    for text, row in zip(made_up_texts(), rows, strict=True):
        ids = [*Tokenizer.from_str(content).encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids, row.ids_crc32) == (start, len(ids), ids, zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_similar_documents_match_all_pairs(spark):
    rng, texts = random.Random(3), made_up_texts()
    base = [f"w{i}" for i in range(200)]
    for _ in range(40):
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(200)] = f"x{rng.random()}"
        texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        n = min(3, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]) and group[i] != group[j]:
                least, most = sorted((group[i], group[j]))
                group = [least if g == most else g for g in group]
    df = spark.createDataFrame([*enumerate(texts), (None, "w")], "doc_id long, text string")
    rows = similar_documents.similar_documents(df).collect()
    got = {r.doc_id: (r.n_ngrams, r.component_id) for r in rows}
    assert got.pop(None) == (1, None)
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_common_passages_are_known_in_large_tables(spark):
    shared = F.when(F.col("id") < similar_documents.TILE, F.lit("a passage that many share ")).otherwise(F.lit(""))
    docs = spark.range(40_000).select(F.concat(shared, F.col("id").cast("string")).alias("text"))
    assert similar_documents.ties(docs, "text", 3, 90).count() == 0
    # Made-up texts, half of them the same passage: it is known as common wherever it stands, and ties nothing.
    words = F.transform(F.sequence(F.lit(0), F.lit(99)), lambda i: F.when(i < 50, i).otherwise(F.xxhash64("id", i)).cast("string"))
    halves = spark.range(3000).select(F.array_join(words, " ").alias("text"))
    assert similar_documents.ties(halves, "text", 3, 90).count() == 0
    assert similar_documents.ties(halves.union(halves.limit(1).select(F.concat("text", F.lit(" x")))), "text", 3, 90).count() == 1


def test_tiles_of_two_blocks_compare_across_only():
    a, b = np.arange(100, dtype=np.uint64), np.arange(1, 101, dtype=np.uint64)
    assert similar_documents.links_in_tile([1, 2, 3], [0, 0, 1], [a, a, b], 90) == [(1, 3), (2, 3)]


def test_nearest_vectors_find_nine_tenths(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9050, [0.0] * 16), (9100, [float("nan")] * 16), (9150, [1.0, None] * 8), (9200, [float("inf")] * 16), (9250, [])]
    df = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    got = nearest_vectors.nearest_vectors(df, F.col("vec_id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    found = 0
    for q in range(0, 1500, 50):
        cosines = unit @ unit[q]
        cosines[q] = -2
        mine = sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r for r, _, _ in mine] == [1, 2, 3, 4, 5] and all(s == pytest.approx(cosines[i]) for _, i, s in mine)
        found += len({i for _, i, _ in mine} & set(np.argsort(-cosines)[:5].tolist()))
    assert len(got) == 150 and found >= 0.9 * 150


def test_shards_are_equal_and_mixed(docs):
    rows = sharding.interleaved_shards(docs, 4, bucket_rows=10).select("row.*", "shard", "slot").collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == docs.count() and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    for source in ("s0", "s1", "s2", None):
        share = [sum(r.source == source for r in rows if r.shard == s) for s in sizes]
        assert max(share) - min(share) <= 2


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert repeated_lines.drop_repeated_lines(none).count() == 0
    assert similar_documents.similar_documents(none).count() == 0
    assert sharding.interleaved_shards(none, 4).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert nearest_vectors.nearest_vectors(vectors, F.lit(True)).count() == 0


def test_pipeline_keeps_clean_documents(spark, small_dir):
    kept = corpus_pipeline.run(spark, small_dir).collect()
    n = spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert 0.6 * n < len(kept) <= n and all(r.restored for r in kept)


def test_pipeline_drops_near_copies_from_four_fifths_on(spark, small_dir):
    # 96 and 100 five-word runs, 88 in both: similarity 0.81. The third text shares 83 of 100 with the first: 0.71.
    words = [f"w{i}" for i in range(104)]
    texts = [words, [*words[:92], *(f"x{i}" for i in range(8))], [*words[:87], *(f"y{i}" for i in range(17))]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.without_near_copies(spark, docs, small_dir).collect()) == [0, 2]


def test_pipeline_drops_near_copies_by_row(spark, small_dir):
    a, b, c = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    rows = [(1, a), (2, a), (2, b), (2, b), (None, b), (None, c), (None, c), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.without_near_copies(spark, docs, small_dir).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (2, b), (None, c), (3, None), (3, None)], key=str)


def test_numbered_rows_are_dropped_without_moving_texts(spark, capsys):
    numbers = [0, 7, 8, 32767, 32768, 40000, (1 << 40) + 8, (3 << 40) + 32769]
    docs = spark.createDataFrame([(n, f"text {n}") for n in numbers], "number long, text string")
    dropped = spark.createDataFrame([(n,) for n in (7, 32768, (1 << 40) + 8)], "number long")
    kept = corpus_pipeline._without_numbers(docs, "number", dropped)
    assert sorted(r.number for r in kept.collect()) == [0, 8, 32767, 40000, (3 << 40) + 32769]
    kept.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_digest_of_kept_lines(spark, small_dir):
    rows = jobs.documents_without_repeated_lines(spark, small_dir).where("n_dropped = 0").collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert rows and all(r.kept_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest() for r in rows)


def test_benchmark_text_without_an_id_is_found(spark):
    words = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"a {words} b"), (2, "clean"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(None, words), ("x", words)], "item_id string, text string")
    found = {r.doc_id: (r.hits, r["items"]) for r in benchmark_leaks.find_benchmark_text(docs, items, ["doc_id"]).collect()}
    assert found == {1: ([1, 13], ["x"]), 2: ([], []), 3: ([], [])}
    none = benchmark_leaks.find_benchmark_text(docs, items.limit(0), ["doc_id"]).collect()
    assert len(none) == 3 and not any(r.hits for r in none)
    assert benchmark_leaks.find_benchmark_text(docs.limit(0), items, ["doc_id"]).count() == 0


def test_rows_that_share_an_id_lose_their_own_repeated_lines(spark):
    rows = [(i, f"own {i}\nMenu ") for i in range(9)] + [(7, "menu\nfirst\n menu\nlast"), (None, "x\nMENU"), (None, "menu\ny"), (None, None)]
    docs = spark.createDataFrame([*rows, rows[9]], "doc_id long, text string")
    got = sorted((str(r.row.doc_id), str(r.row.text), r.n_lines, r.n_dropped) for r in repeated_lines.drop_repeated_lines(docs).collect())
    want = [(str(i), f"own {i}", 2, 1) for i in range(9)] + 2 * [("7", "first\nlast", 4, 2)]
    assert got == sorted([*want, ("None", "x", 2, 1), ("None", "y", 2, 1), ("None", "None", 1, 0)])


def test_long_texts_take_time_in_proportion(spark):
    """Work that grew with the square would take far longer here."""
    start = time.monotonic()
    lines = "\n".join(f"line {i}" for i in range(60_000))
    docs = spark.createDataFrame([(i, lines if i < 2 else "line 5\nline 7") for i in range(12)], "doc_id long, text string")
    got = {r.row.doc_id: r.n_dropped for r in repeated_lines.drop_repeated_lines(docs).collect()}
    assert got == dict.fromkeys(range(12), 2)
    page = page_text.read_page("<p>text</p>" + "<a " * 300_000)
    assert [t for _, t in page.texts if t.strip()] == ["text"]
    assert time.monotonic() - start < 30


def test_a_kept_text_is_sent_to_python_once(spark, capsys):
    rows = spark.createDataFrame([(1, "two words"), (2, None), (3, "")], "id long, text string")
    rows = rows.select(F.struct("id", "text").alias("row"))
    length = T.StructType([T.StructField("length", T.LongType())])
    found = map_column(rows, "row.text", ["row"], lambda: lambda texts: {"length": [len(t or "") for t in texts]}, length)
    found.explain()
    assert "value_" not in capsys.readouterr().out
    assert sorted(found.select("row.id", "row.text", "length").collect()) == [(1, "two words", 9), (2, None, 0), (3, "", 0)]
