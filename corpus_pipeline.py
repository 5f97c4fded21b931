"""From raw documents to training data, stage by stage.

Toxic documents go first, then lines that many documents repeat, then all but one
of each group of near copies, then documents that hold passages of a benchmark.
What is left becomes SentencePiece ids. Run it with ``run``, or apply single
stages: each takes the session, the documents that the stage before it kept, and
the folder with the other tables.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm import benchmark_leaks, bitmaps, jobs, repeated_lines, similar_documents, toxicity
from tablelab.llm.arrow_rows import unused_name
from tablelab.sources.tables import read_table, run_folder


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as one struct, so that no column can clash with results."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))


def without_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the lexicon learned from the labelled ones does not call toxic."""
    scored = toxicity.score_toxicity(_whole_rows(docs), jobs.toxicity_model(spark, sf_dir), ["row"], text="row.text")
    return scored.where(F.col("score") < jobs.TOXIC).select("row.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share; ``n_chars`` is counted anew."""
    kept = repeated_lines.drop_repeated_lines(docs).select("row.*")
    return kept.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else kept


def _placed(docs: DataFrame, number: str) -> DataFrame:
    """``docs`` with a ``number`` for each row: that of its file, then its place in the file."""
    place = docs.metadataColumn("_metadata")
    path = unused_name(docs, "file_path")
    placed = docs.select("*", place["file_path"].alias(path), place["row_index"].alias(number))
    files = sorted(row[0] for row in placed.select(path).distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files)), f"file_number long, {path} string")
    joined = placed.join(F.broadcast(numbers), path)
    return joined.select(*[placed[c] for c in docs.columns], (F.shiftleft("file_number", 40) + placed[number]).alias(number))


def _numbered(spark: SparkSession, docs: DataFrame, number: str) -> DataFrame:
    """``docs`` with a lasting ``number`` for each row. Rows that are not read from files are written first."""
    try:
        return _placed(docs, number)
    except AnalysisException:
        path = run_folder(spark, "numbered")
        docs.write.parquet(path)
        return _placed(spark.read.schema(docs.schema).parquet(path), number)


def _without_numbers(docs: DataFrame, number: str, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``number`` is in ``dropped``.

    The numbers to drop are sent to all tasks as one bit for each row, so that the texts stay where they are.
    """
    return bitmaps.with_places(docs, docs[number], dropped.select(number), kept=False)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies, the one with the least id, and all other rows.

    Near copies share four fifths of their five-word runs. Rows are told apart by
    their place in the files, as ids may repeat or be missing; a row with an id is
    kept rather than one without. Null and empty texts are no copies. An empty table stays empty.
    """
    number = unused_name(docs, "row_number")
    numbered = _numbered(spark, docs, number)
    found = similar_documents.similar_documents(numbered, number, n=5, percent=80).select(F.col("doc_id").alias("row"), "component_id")
    copied = found.where("row != component_id").select("component_id").distinct()
    ids = numbered.select(F.col(number).alias("row"), F.struct(F.col("doc_id").isNull(), "doc_id", number).alias("place"))
    groups = found.join(copied, "component_id").join(ids, "row").select("component_id", "row", "place").checkpoint()
    kept = groups.groupBy("component_id").agg(F.min("place")[number].alias("kept"))
    dropped = groups.join(kept, "component_id").where("row != kept").select(F.col("row").alias(number))
    return _without_numbers(numbered, number, dropped).select(*docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item."""
    found = benchmark_leaks.find_benchmark_text(_whole_rows(docs), read_table(spark, sf_dir, "benchmark"), ["row"], text="row.text")
    return found.where(F.size("hits") == 0).select("row.*")


def as_piece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives back its text."""
    return jobs.encode_and_restore(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("repeated lines", without_repeated_lines),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark_passages),
    ("piece ids", as_piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``; each result is written, and read by the next stage."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
