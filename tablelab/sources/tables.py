"""Locating and reading the raw Parquet tables, with declared schemas.

Every job receives the folder that holds the tables (one ``<name>.parquet``
each). Reading with a declared schema skips footer-based inference
differences between files and fails fast when a producer changes a type.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("sender", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

DAILY_PRICES_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("adj_close", T.DoubleType()),
    ]
)

BOOKINGS_SCHEMA = T.StructType(
    [
        T.StructField("booking_id", T.LongType()),
        T.StructField("company", T.StringType()),
        T.StructField("person", T.StringType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("booked_on", T.DateType()),
    ]
)

DECLARED_SCHEMAS = {
    "messages": MESSAGES_SCHEMA,
    "daily_prices": DAILY_PRICES_SCHEMA,
    "bookings": BOOKINGS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, declared: bool = False) -> DataFrame:
    """Read one table; with ``declared`` the known schema is imposed."""
    reader = spark.read
    if declared:
        reader = reader.schema(DECLARED_SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for job outputs and checkpoints.

    It is the session's ``spark.checkpoint.dir``, which on a cluster names
    shared storage that every executor can reach. Jobs that write tables put
    them below it, so nothing lands on a machine-local disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for outputs and checkpoints"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` (never reused)."""
    return f"{shared_root(spark)}/tablelab/{job}/run-{uuid.uuid4().hex}"
