"""Structured Streaming jobs over arriving message files.

Messages arrive as Parquet files in a landing folder (a path or glob); each
stream reads them with the declared schema, in file order, and keeps its
progress in a checkpoint folder, so a stopped job resumes where it left off.

Exactly-once output does not rely on streaming state. Each micro-batch is
de-duplicated by msg_id and appended with an anti join against the table
already written (``append_new_rows``), partitioned by received date so the
check reads only the days a batch touches. A replayed batch therefore adds
nothing, repeated deliveries in different batches give one row, and late
rows are kept however late they are. No state grows with the number of
messages ever seen; the output table is the only record.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablelab.functions.labels import known_label, normalized_label
from tablelab.operators.cleaning import dedupe
from tablelab.operators.models import positive_probability
from tablelab.sources.ingest import append_new_rows, write_messages
from tablelab.sources.tables import MESSAGES_SCHEMA


def message_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming DataFrame of raw messages landing under ``source``."""
    reader = spark.readStream.schema(MESSAGES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _start(stream: DataFrame, per_batch, checkpoint_dir: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_message_ingest(
    spark: SparkSession,
    source: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Continuously validate and append arriving messages to the clean table.

    Validation, normalisation and quarantine are those of the batch ingest.
    With ``available_now`` the query processes what has landed and stops;
    otherwise it polls every ``interval``.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_messages(batch.sparkSession, batch, table_dir, quarantine_dir)

    return _start(message_stream(spark, source, files_per_batch), per_batch, checkpoint_dir, available_now, interval)


def hour_of(c: str) -> F.Column:
    """The zone-less timestamp truncated to its hour."""
    ts = F.col(c)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def start_class_counts(
    spark: SparkSession,
    source: str,
    accepted_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Maintain the set of counted messages: one (msg_id, hour, label) per message.

    A message counts in the hour it was sent, however late it arrives; rows
    with null text count too. ``hourly_class_counts`` reads the counts.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = dedupe(batch.where(known_label("label")), ["msg_id"]).select(
            "msg_id",
            hour_of("received_at").alias("hour"),
            normalized_label("label").alias("label"),
            F.to_date("received_at").alias("received_day"),
        )
        append_new_rows(batch.sparkSession, rows, accepted_dir, ["msg_id"], partition_by=["received_day"])

    return _start(message_stream(spark, source, files_per_batch), per_batch, checkpoint_dir, available_now, interval)


def hourly_class_counts(
    spark: SparkSession, accepted_dir: str, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Distinct messages per (hour, label) among those counted so far.

    With ``first_day`` or ``last_day`` only the folders of days in that range
    are read, so a report on recent days costs the same however long the history is.
    """
    accepted = spark.read.parquet(accepted_dir)
    if first_day is not None:
        accepted = accepted.where(F.col("received_day") >= F.lit(first_day))
    if last_day is not None:
        accepted = accepted.where(F.col("received_day") <= F.lit(last_day))
    return accepted.groupBy("hour", "label").agg(F.count(F.lit(1)).alias("n_messages"))


def start_spam_scoring(
    spark: SparkSession,
    source: str,
    model: PipelineModel,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Score arriving messages with a fitted spam pipeline, once per msg_id.

    Output rows: msg_id, received_at, spam_probability, predicted ('spam' or
    'ham'), partitioned by received date. Messages without text are skipped.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = dedupe(batch.where(F.col("text").isNotNull()), ["msg_id"]).select("msg_id", "received_at", "text")
        scored = model.transform(rows).select(
            "msg_id",
            "received_at",
            positive_probability().alias("spam_probability"),
            F.when(F.col("prediction") == 1.0, F.lit("spam")).otherwise(F.lit("ham")).alias("predicted"),
            F.to_date("received_at").alias("received_day"),
        )
        append_new_rows(batch.sparkSession, scored, output_dir, ["msg_id"], partition_by=["received_day"])

    return _start(message_stream(spark, source, files_per_batch), per_batch, checkpoint_dir, available_now, interval)
