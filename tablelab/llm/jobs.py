"""Jobs over the document, page and vector tables of one folder.

Each takes the session and the folder, applies one operator to the whole table
and returns one row per document, page or neighbour.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm import (
    benchmark_leaks, nearest_vectors, page_text, personal_data, pieces, ranked_search, repeated_lines, sharding, similar_documents,
    sketched_copies, target_sampling, token_files, toxicity,
)
from tablelab.sources.tables import read_table, run_folder

#: Score from which a text is called toxic.
TOXIC = 0.3
END_OF_TEXT = 2


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file in ``folder``, by default in the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_and_restore(docs: DataFrame) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives back its text."""
    model = tokenizer_file("piece_bpe_32k.model")
    text = F.coalesce("text", F.lit(""))
    ids = pieces.encode_texts(docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("hash")), model, ["doc_id", "hash"])
    decoded = pieces.decode_ids(ids, model, ["doc_id", "n_tokens", "ids", "hash"])
    return decoded.select("doc_id", "n_tokens", "ids", (F.xxhash64("decoded") == F.col("hash")).alias("restored"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of all documents."""
    return encode_and_restore(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten words in a row of a benchmark item, and the items found."""
    docs, items = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    found = benchmark_leaks.find_benchmark_text(docs.select("doc_id", "text"), items, ["doc_id"])
    lengths = F.transform("hits", lambda at, i: F.when(i % 2 == 1, at).otherwise(-at))
    hit = F.aggregate(lengths, F.lit(0).cast("long"), lambda total, at: total + at)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, those dropped because ten or more documents have them, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = F.sha2(F.coalesce("row.text", F.lit("")), 256).alias("kept_sha256")
    return repeated_lines.drop_repeated_lines(docs).select("row.doc_id", "n_lines", "n_dropped", kept)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = page_text.extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"), ["page_id", "url"])
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def held_out(key: Column) -> Column:
    """Whether a document's label is kept for testing, never for learning."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Learns from the labelled documents of ``folder`` that are not held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return toxicity.fit(toxicity.labelled_texts(docs, labels, lambda key: ~held_out(key)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a lexicon learned from the labels that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, folder), ["doc_id"])
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", personal_data.find_personal_data(F.col("text")).alias("found"))
    base = [kind.name for kind in personal_data.BASE_KINDS]

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, base),
        F.sha2(written(F.filter("found", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"), F.array_max(F.transform("found", lambda s: s["score"])).alias("top_score"),
    )


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents as files, reads them back and gives each document's place and checksum."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = run_folder(spark, "token_ids")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer, END_OF_TEXT)
    return token_files.read_token_files(spark, path, ids=False)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    found = similar_documents.similar_documents(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.col("n_ngrams").alias("n_shingles"), "component_id")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    return nearest_vectors.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def mixed_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Puts all documents into 16 shards of equal row counts that all hold the same mixture of sources."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return sharding.interleaved_shards(docs, 16).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draws a tenth of the documents with 20 words or more, those whose words resemble the benchmark's more likely."""
    return target_sampling.resemble_target(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item."""
    return ranked_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def copies_by_sketch(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word runs, and which document of each group is kept."""
    return sketched_copies.sketched_copies(read_table(spark, folder, "documents"), n=3, percent=85)
