"""Ingesting raw tables into clean, keyed tables with a quarantine.

Every ingest follows the same steps:

1. read the raw source with a declared schema;
2. tag each row with a rejection reason (or none);
3. keep one row per key (re-sent rows are identical copies);
4. append to the clean table only keys it does not hold yet, and the same
   for the quarantine.

Step 4 makes a rerun, or a restart after a failure between two appends, add
nothing twice: the anti join against the table already written is the
exactly-once guarantee, and it needs no state beyond the table itself. Where
the table is partitioned by a date derived from the row, that date is part
of the join key, so the check only has to read the partitions the new rows
fall in. Nothing already written is ever deleted or overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.labels import MESSAGE_CLASSES, char_count, clean_name, normalized_label
from tablelab.operators.cleaning import dedupe
from tablelab.sources.tables import read_table, run_folder

MESSAGE_COLUMNS = ["msg_id", "received_at", "sender", "label", "text", "n_chars"]
PRICE_COLUMNS = ["ticker", "trade_date", "open", "high", "low", "close", "volume", "adj_close"]
BOOKING_COLUMNS = ["booking_id", "company", "person", "sales", "booked_on"]


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        condition = exc.getCondition() or ""
        if condition in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def append_new_rows(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
) -> None:
    """Append the rows whose key the table at ``path`` does not hold yet.

    ``rows`` must already hold one row per key. For a partitioned table the
    partition values the new rows touch (dates: a set bounded by the
    calendar, not by the data) are collected first and the existing table is
    read only in those partitions, so a small micro-batch never scans the
    whole history. Partition columns are also part of the join key.
    """
    existing = read_if_exists(spark, path)
    if existing is None:
        _write(rows, path, partition_by)
        return
    on = list(dict.fromkeys([*partition_by, *keys]))
    arrived = rows.persist() if partition_by else rows
    try:
        if partition_by:
            touched = arrived.select(*partition_by).distinct().collect()
            existing = existing.where(_partition_filter(partition_by, touched))
        _write(arrived.join(existing.select(*on), on, "left_anti"), path, partition_by)
    finally:
        if partition_by:
            arrived.unpersist()


def _partition_filter(columns: Sequence[str], values) -> Column:
    """Predicate selecting exactly the given partition value tuples."""
    if len(columns) == 1:
        return F.col(columns[0]).isin([v[0] for v in values]) if values else F.lit(False)
    cond = F.lit(False)
    for v in values:
        term = F.lit(True)
        for c, x in zip(columns, v):
            term = term & (F.col(c) == F.lit(x))
        cond = cond | term
    return cond


def _write(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    if partition_by:
        # Cluster rows of a partition value into few tasks (adaptive execution
        # still splits an oversized one), so each date gets a few large files
        # instead of one small file per task.
        rows = rows.hint("rebalance", *partition_by)
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def validate_messages(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw messages into (clean, quarantined) frames.

    A row is rejected for null text, a null label, or a label that is not
    ham or spam after trimming and lower-casing. Clean rows carry the
    normalised label, the text exactly as given, its length in code points
    and ``received_day`` (the partition column of both tables).
    """
    norm = normalized_label("label")
    reason = (
        F.when(F.col("text").isNull(), F.lit("null text"))
        .when(F.col("label").isNull(), F.lit("null label"))
        .when(~norm.isin(*MESSAGE_CLASSES), F.lit("unknown label"))
    )
    tagged = raw.withColumn("reason", reason)
    clean = tagged.where(F.col("reason").isNull()).select(
        "msg_id",
        "received_at",
        "sender",
        norm.alias("label"),
        "text",
        char_count("text").alias("n_chars"),
        F.to_date("received_at").alias("received_day"),
    )
    bad = tagged.where(F.col("reason").isNotNull()).select(
        "msg_id", "received_at", "sender", "label", "text", "reason", F.to_date("received_at").alias("received_day")
    )
    return clean, bad


def write_messages(spark: SparkSession, raw: DataFrame, table_dir: str, quarantine_dir: str) -> None:
    """Validate, de-duplicate and append one batch of raw messages.

    Repeated deliveries are identical, so all copies of a message are valid or
    none is, and each side is de-duplicated on its own.
    """
    clean, bad = validate_messages(raw)
    append_new_rows(spark, dedupe(clean, ["msg_id"]), table_dir, ["msg_id"], partition_by=["received_day"])
    append_new_rows(spark, dedupe(bad, ["msg_id"]), quarantine_dir, ["msg_id"], partition_by=["received_day"])


def _written(spark: SparkSession, path: str, like: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The table at ``path``, read with the types of ``like``, so that one without rows can be read as well."""
    return spark.read.schema(like.schema).parquet(path).select(*columns)


def load_messages(
    spark: SparkSession, base_dir: str, table_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    """Ingest the raw messages; return the clean table as written.

    The clean table is partitioned by received date; rejected rows go to the
    quarantine with their reason. Without explicit folders, both are new
    folders of the shared checkpoint area. A rerun into named folders appends
    only what they do not hold yet.
    """
    table_dir = table_dir or run_folder(spark, "messages_clean")
    quarantine_dir = quarantine_dir or run_folder(spark, "messages_quarantine")
    raw = read_table(spark, base_dir, "messages", declared=True)
    write_messages(spark, raw, table_dir, quarantine_dir)
    return _written(spark, table_dir, validate_messages(raw)[0], MESSAGE_COLUMNS)


def load_daily_prices(
    spark: SparkSession, base_dir: str, table_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    """Ingest daily prices: rows with high below low are quarantined.

    The clean table holds one row per (ticker, trade_date) and is
    partitioned by the year of the trade date.
    """
    table_dir = table_dir or run_folder(spark, "daily_prices_clean")
    quarantine_dir = quarantine_dir or run_folder(spark, "daily_prices_quarantine")
    raw = dedupe(read_table(spark, base_dir, "daily_prices", declared=True), ["ticker", "trade_date"])
    impossible = F.col("high") < F.col("low")
    clean = raw.where(~impossible).withColumn("year", F.year("trade_date"))
    bad = raw.where(impossible).withColumn("reason", F.lit("high below low"))
    append_new_rows(spark, clean, table_dir, ["ticker", "trade_date"], partition_by=["year"])
    append_new_rows(spark, bad, quarantine_dir, ["ticker", "trade_date"])
    return _written(spark, table_dir, clean, PRICE_COLUMNS)


def load_bookings(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Ingest bookings: names trimmed (blank becomes null), one row per booking id."""
    table_dir = table_dir or run_folder(spark, "bookings_clean")
    raw = dedupe(read_table(spark, base_dir, "bookings", declared=True), ["booking_id"])
    clean = raw.select(
        "booking_id", clean_name("company").alias("company"), clean_name("person").alias("person"), "sales",
        "booked_on",
    )
    append_new_rows(spark, clean, table_dir, ["booking_id"])
    return _written(spark, table_dir, clean, BOOKING_COLUMNS)


_NORM = r"lower(regexp_replace(label, '^\s+|\s+$', '', 'g'))"
LOAD_MESSAGES_SQL = f"""
SELECT DISTINCT msg_id, received_at, sender, {_NORM} AS label, text, CAST(length(text) AS INTEGER) AS n_chars
FROM messages WHERE text IS NOT NULL AND {_NORM} IN ('ham', 'spam')
"""
LOAD_DAILY_PRICES_SQL = """
SELECT DISTINCT ticker, trade_date, open, high, low, close, volume, adj_close FROM daily_prices WHERE high >= low
"""
_TRIM = r"nullif(regexp_replace({c}, '^\s+|\s+$', '', 'g'), '')"
LOAD_BOOKINGS_SQL = f"""
SELECT DISTINCT booking_id, {_TRIM.format(c='company')} AS company, {_TRIM.format(c='person')} AS person,
       sales, booked_on
FROM bookings
"""
