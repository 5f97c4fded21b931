"""Text features over a table of documents.

Tokenising, stop-word removal, n-grams and term hashing run as Spark ML
transformers inside the JVM, row by row, with no shuffle. Corpus-level
statistics (term frequencies, document frequencies, the vocabulary and
TF-IDF weights) are grouped aggregations:

- per-document term counts are taken within each row, which holds a whole
  document, and need neither a shuffle nor memory for more than one row;
- per-term totals then combine map-side, so a very common term is summed
  before it is shuffled;
- weights reach the documents by a join in which each term is dealt into
  several parts, so a very common term is spread over tasks.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.operators.joins import join_lookup

# Separator of the regex tokenizer by default: anything but an ASCII word character.
NON_WORD = "[^A-Za-z0-9_]"

# Default size of the hashed term space (2^18).
DEFAULT_BUCKETS = 1 << 18


def tokenize(df: DataFrame, input_col: str, output_col: str = "tokens") -> DataFrame:
    """Lower-case and split at each ASCII white-space character.

    Empty tokens at the start and between adjacent separators are kept,
    trailing ones dropped; rows with null text must be removed first.
    """
    return Tokenizer(inputCol=input_col, outputCol=output_col).transform(df)


def regex_tokenize(df: DataFrame, input_col: str, output_col: str = "tokens", pattern: str = NON_WORD) -> DataFrame:
    """Lower-case, cut at every match of ``pattern`` and drop empty pieces."""
    tok = RegexTokenizer(inputCol=input_col, outputCol=output_col, pattern=pattern, gaps=True, minTokenLength=1)
    return tok.transform(df)


def remove_stop_words(df: DataFrame, input_col: str, output_col: str = "filtered") -> DataFrame:
    """Drop English stop words, ignoring case; the rest keep order and repeats."""
    return StopWordsRemover(inputCol=input_col, outputCol=output_col).transform(df)


def ngrams(df: DataFrame, input_col: str, output_col: str = "ngrams", n: int = 2) -> DataFrame:
    """Runs of ``n`` consecutive tokens joined by one space."""
    return NGram(n=n, inputCol=input_col, outputCol=output_col).transform(df)


def sparse_entries(vec: Column) -> Column:
    """The (indices, values) of an ML vector column as a struct of arrays, without a dense form of wide vectors."""
    plain = F.unwrap_udt(vec)
    dense_idx = F.sequence(F.lit(0), F.size(plain["values"]) - 1)
    idx = F.when(plain["type"] == 1, dense_idx).otherwise(plain["indices"])
    return F.struct(idx.alias("indices"), plain["values"].alias("values"))


def hashed_term_counts(
    df: DataFrame, id_col: str, tokens_col: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """One row per (document, bucket) with the number of its tokens there.

    The bucket is MurmurHash3 (x86, 32-bit, seed 42) of the token's UTF-8
    bytes modulo ``buckets``, made non-negative: Spark's ``HashingTF``.
    """
    hashed = HashingTF(inputCol=tokens_col, outputCol="_tf", numFeatures=buckets).transform(df)
    entries = hashed.select(id_col, sparse_entries(F.col("_tf")).alias("_e"))
    pairs = entries.select(id_col, F.explode(F.arrays_zip("_e.indices", "_e.values")).alias("_p"))
    return pairs.select(id_col, F.col("_p.indices").alias("bucket"), F.col("_p.values").alias("count"))


def hashed_tf_idf(
    df: DataFrame, id_col: str, tokens_col: str, buckets: int = DEFAULT_BUCKETS, min_docs: int = 0
) -> DataFrame:
    """IDF-weighted hashed term counts: (id, bucket, tf, idf, tf_idf).

    MLlib's IDF learns the document frequency of every bucket in one tree
    aggregate of a fixed-size array (``buckets`` longs, independent of the
    data size) and weights by ln((N + 1) / (df + 1)). Active entries of the
    count and weighted vectors share their order, so they are zipped without
    densifying either vector.
    """
    hashed = HashingTF(inputCol=tokens_col, outputCol="_tf", numFeatures=buckets).transform(df)
    weighted = IDF(inputCol="_tf", outputCol="_w", minDocFreq=min_docs).fit(hashed).transform(hashed)
    entries = weighted.select(id_col, sparse_entries(F.col("_tf")).alias("_c"), sparse_entries(F.col("_w")).alias("_x"))
    zipped = F.arrays_zip(
        F.col("_c.indices").alias("bucket"), F.col("_c.values").alias("tf"), F.col("_x.values").alias("w")
    )
    pairs = entries.select(id_col, F.explode(zipped).alias("_p"))
    tf = F.col("_p.tf")
    w = F.col("_p.w")
    return pairs.select(
        id_col,
        F.col("_p.bucket").alias("bucket"),
        tf.alias("tf"),
        (w / tf).alias("idf"),
        w.alias("tf_idf"),
    )


def term_counts(df: DataFrame, id_col: str, tokens_col: str, term: str = "term") -> DataFrame:
    """Occurrences of each term in each row's document: (id, term, tf).

    A row holds a whole document, so its tokens are sorted and counted within the
    row; nothing is grouped or held in memory across documents.
    """
    ordered = df.select(id_col, F.sort_array(tokens_col).alias("_tokens")).where(F.size("_tokens") > 0)
    tokens = F.col("_tokens")
    first = ordered.withColumn("_first", F.filter(
        F.sequence(F.lit(0), F.size(tokens) - 1), lambda i: (i == 0) | ~F.get(tokens, i).eqNullSafe(F.get(tokens, i - 1))
    ))
    counted = F.transform("_first", lambda i, place: F.struct(
        F.get(tokens, i).alias("term"),
        (F.coalesce(F.get(F.col("_first"), place + 1), F.size(tokens)) - i).cast("long").alias("tf"),
    ))
    return first.select(id_col, F.explode(counted).alias("_t")).select(id_col, F.col("_t.term").alias(term), F.col("_t.tf").alias("tf"))


def corpus_frequencies(per_doc: DataFrame, term: str = "term") -> DataFrame:
    """Per term: total occurrences and number of documents containing it."""
    return per_doc.groupBy(term).agg(
        F.sum("tf").cast("long").alias("total_count"), F.count(F.lit(1)).alias("doc_count")
    )


def top_terms(freq: DataFrame, size: int, min_docs: int = 1, term: str = "term") -> DataFrame:
    """The ``size`` most frequent terms seen in at least ``min_docs`` documents.

    Ranked by total occurrences, then term by code point; ``rank`` counts from
    0. The ordering plans as a top-k, so only ``size`` rows per partition move.
    """
    order = [F.col("total_count").desc(), F.col(term).asc()]
    head = capped_vocabulary(freq, size, min_docs, term)
    return head.select(
        F.col(term),
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("rank"),
        "total_count",
        "doc_count",
    )


def capped_vocabulary(freq: DataFrame, size: int, min_docs: int = 1, term: str = "term") -> DataFrame:
    """At most ``size`` terms with ``doc_count >= min_docs``, most frequent first."""
    cand = freq.where(F.col("doc_count") >= F.lit(min_docs))
    return cand.orderBy(F.col("total_count").desc(), F.col(term).asc()).limit(size)


def tf_idf(docs: DataFrame, id_col: str, terms_col: str, term: str = "term") -> DataFrame:
    """TF-IDF rows (id, term, tf, idf, tf_idf) of every term, with idf = ln((N+1)/(df+1)).

    ``docs`` holds one row per document with its term array; N counts every
    document, also those without terms. Weights join the counts term by term,
    each term in several parts, so one that most documents contain never becomes
    one hot partition and the vocabulary may be of any size.
    """
    n = docs.count()
    per_doc = term_counts(docs, id_col, terms_col, term)
    weights = corpus_frequencies(per_doc, term).select(
        term, F.log(F.lit(n + 1.0) / (F.col("doc_count") + F.lit(1.0))).alias("idf")
    )
    return join_lookup(per_doc, weights, [term]).select(
        id_col,
        term,
        F.col("tf").cast("double").alias("tf"),
        "idf",
        (F.col("tf") * F.col("idf")).alias("tf_idf"),
    )


def idf_value(n_docs: int, doc_count: int) -> float:
    """ln((N + 1) / (df + 1)), the smoothed inverse document frequency."""
    return math.log((n_docs + 1) / (doc_count + 1))
