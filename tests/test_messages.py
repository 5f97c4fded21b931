"""Message jobs against expected-result SQL, plus tokenizer and hashing edge cases."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tablelab.operators import text as tx
from tablelab.plans import messages as M
from tests.sql_check import assert_same, duck

PARITY = [
    (M.spam_telling_terms, M.SPAM_TELLING_TERMS_SQL),
    (M.message_lengths, M.MESSAGE_LENGTHS_SQL),
    (M.length_by_class, M.LENGTH_BY_CLASS_SQL),
    (M.recode_message_class, M.RECODE_MESSAGE_CLASS_SQL),
    (M.tokenize_messages, M.TOKENIZE_MESSAGES_SQL),
    (M.regex_tokenize_messages, M.REGEX_TOKENIZE_MESSAGES_SQL),
    (M.message_token_counts, M.MESSAGE_TOKEN_COUNTS_SQL),
    (M.remove_stop_words, M.REMOVE_STOP_WORDS_SQL),
    (M.message_bigrams, M.MESSAGE_BIGRAMS_SQL),
    (M.token_frequencies, M.TOKEN_FREQUENCIES_SQL),
    (M.message_vocabulary, M.MESSAGE_VOCABULARY_SQL),
    (M.message_tf_idf, M.MESSAGE_TF_IDF_SQL),
    (M.message_time_parts, M.MESSAGE_TIME_PARTS_SQL),
    (M.sender_spam_share, M.SENDER_SPAM_SHARE_SQL),
]


@pytest.mark.parametrize("job,sql", PARITY, ids=[j.__name__ for j, _ in PARITY])
@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, scale, job, sql):
    base = request.getfixturevalue(scale)
    assert_same(job(spark, base), duck(base), sql)


def test_stop_words_match_spark_default():
    from pyspark.ml.feature import StopWordsRemover

    assert M.ENGLISH_STOP_WORDS == StopWordsRemover.loadDefaultStopWords("english")


def test_tokenizer_edge_cases(spark):
    # Invented texts covering leading, doubled and trailing separators.
    df = spark.createDataFrame(
        [(1, " a  b\tC "), (2, ""), (3, "   "), (4, "x\u000by"), (5, "Ok. café £5 😀")], "id long, text string"
    )
    got = {r.id: r.tokens for r in tx.tokenize(df, "text").collect()}
    assert got[1] == ["", "a", "", "b", "c"]
    assert got[2] == [""]
    assert got[3] == []
    assert got[4] == ["x", "y"]
    assert got[5] == ["ok.", "café", "£5", "😀"]
    rx = {r.id: r.tokens for r in tx.regex_tokenize(df, "text").collect()}
    assert rx[5] == ["ok", "caf", "5"] and rx[3] == [] and rx[2] == []


def _murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86_32, written out for the test."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i: 4 * i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_hashed_counts_match_brute_force(spark, mid_dir):
    hashed = M.hashed_term_counts(spark, mid_dir)
    tokens = {r.msg_id: r.tokens for r in M.tokenize_messages(spark, mid_dir).collect()}
    want = {}
    for mid, toks in tokens.items():
        for t in toks:
            b = _murmur3_32(t.encode("utf-8")) % (1 << 18)
            want[(mid, b)] = want.get((mid, b), 0) + 1
    got = {(r.msg_id, r.bucket): r["count"] for r in hashed.collect()}
    assert got == want


def test_hashed_tf_idf_matches_brute_force(spark, mid_dir):
    import math

    tokens = {r.msg_id: r.tokens for r in M.tokenize_messages(spark, mid_dir).collect()}
    n = len(tokens)
    counts, docs = {}, {}
    for mid, toks in tokens.items():
        seen = set()
        for t in toks:
            b = _murmur3_32(t.encode("utf-8")) % (1 << 18)
            counts[(mid, b)] = counts.get((mid, b), 0) + 1
            seen.add(b)
        for b in seen:
            docs[b] = docs.get(b, 0) + 1
    got = {(r.msg_id, r.bucket): (r.tf, r.idf, r.tf_idf) for r in M.hashed_tf_idf(spark, mid_dir).collect()}
    assert set(got) == set(counts)
    for (mid, b), c in counts.items():
        idf = math.log((n + 1) / (docs[b] + 1))
        tf, got_idf, w = got[(mid, b)]
        assert tf == c and got_idf == pytest.approx(idf, abs=1e-12) and w == pytest.approx(c * idf, abs=1e-12)


def test_tf_idf_weights(spark):
    # Two invented documents: the shared term gets idf ln(3/3) = 0.
    # Three invented documents, one without terms: N is 3.
    df = spark.createDataFrame(
        [(1, ["spark", "fast", "fast"]), (2, ["spark"]), (3, [])], "doc_id long, terms array<string>"
    )
    rows = {(r.doc_id, r.term): (r.tf, r.idf) for r in tx.tf_idf(df, "doc_id", "terms").collect()}
    assert set(rows) == {(1, "spark"), (1, "fast"), (2, "spark")}
    assert rows[(1, "fast")] == (2.0, pytest.approx(tx.idf_value(3, 1)))
    assert rows[(2, "spark")][1] == pytest.approx(tx.idf_value(3, 2))


def test_terms_are_counted_within_each_row(spark, capsys):
    df = spark.createDataFrame([(1, ["b", "a", "b", None, None]), (2, []), (3, None), (4, ["a"])], "id long, terms array<string>")
    counts = tx.term_counts(df, "id", "terms")
    assert {(r.id, r.term, r.tf) for r in counts.collect()} == {(1, "b", 2), (1, "a", 1), (1, None, 2), (4, "a", 1)}
    counts.explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_tf_idf_groups_nothing_by_message_and_term(spark, small_dir, capsys):
    M.message_tf_idf(spark, small_dir).explain()
    assert not re.search(r"keys=\[msg_id#\d+L?, ", capsys.readouterr().out)


def test_token_frequencies_group_nothing_by_message_and_token(spark, small_dir, capsys):
    M.token_frequencies(spark, small_dir).explain()
    assert not re.search(r"keys=\[msg_id#\d+L?, ", capsys.readouterr().out)


def test_distinct_senders_within_five_percent(spark, mid_dir):
    est = {r.day: r.n_senders for r in M.approx_distinct_senders(spark, mid_dir).collect()}
    raw = M.distinct_messages(spark, mid_dir).where(F.col("sender").isNotNull())
    exact = {r.day: r.n for r in raw.groupBy(F.to_date("received_at").alias("day"))
             .agg(F.count_distinct("sender").alias("n")).collect()}
    assert set(est) == set(exact)
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n
