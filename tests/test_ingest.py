"""Ingest jobs: expected-result SQL, quarantine disjointness and idempotent reruns."""

from __future__ import annotations

import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from tablelab.sources import ingest as I
from tablelab.streaming.messages import hourly_class_counts
from tests.sql_check import assert_same, duck
from tests.test_plans import plan_of


def fresh(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"tablelab-{name}-") + "/t"


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_load_messages(spark, request, scale):
    base = request.getfixturevalue(scale)
    table, quarantine = fresh("msg"), fresh("msgq")
    out = I.load_messages(spark, base, table, quarantine)
    assert_same(out, duck(base), I.LOAD_MESSAGES_SQL)
    ids = {r.msg_id for r in out.collect()}
    bad = {r.msg_id for r in spark.read.parquet(quarantine).collect()}
    raw = {r.msg_id for r in I.read_table(spark, base, "messages").select("msg_id").distinct().collect()}
    assert ids.isdisjoint(bad) and ids | bad == raw
    again = I.load_messages(spark, base, table, quarantine)
    assert again.count() == len(ids)
    assert spark.read.parquet(quarantine).count() == len(bad)


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_load_daily_prices(spark, request, scale):
    base = request.getfixturevalue(scale)
    table, quarantine = fresh("px"), fresh("pxq")
    out = I.load_daily_prices(spark, base, table, quarantine)
    assert_same(out, duck(base), I.LOAD_DAILY_PRICES_SQL)
    reasons = {r.reason for r in spark.read.parquet(quarantine).collect()}
    assert reasons <= {"high below low"}
    n = out.count()
    assert I.load_daily_prices(spark, base, table, quarantine).count() == n


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_load_bookings(spark, request, scale):
    base = request.getfixturevalue(scale)
    table = fresh("bk")
    out = I.load_bookings(spark, base, table)
    assert_same(out, duck(base), I.LOAD_BOOKINGS_SQL)
    rows = out.collect()
    assert all(r.person is None or (r.person == r.person.strip() and r.person) for r in rows)
    assert I.load_bookings(spark, base, table).count() == len(rows)


def test_append_new_rows_with_two_partition_columns(spark):
    rows = spark.createDataFrame(
        [(1, "a", 2024), (2, "b", 2024), (3, "a", 2025)], "id long, region string, year int"
    )
    path = fresh("two")
    assert I.read_if_exists(spark, path) is None
    I.append_new_rows(spark, rows, path, ["id"], partition_by=["region", "year"])
    more = spark.createDataFrame([(3, "a", 2025), (4, "b", 2025), (1, "a", 2024)], "id long, region string, year int")
    I.append_new_rows(spark, more, path, ["id"], partition_by=["region", "year"])
    got = sorted((r.id, r.region, r.year) for r in spark.read.parquet(path).collect())
    assert got == [(1, "a", 2024), (2, "b", 2024), (3, "a", 2025), (4, "b", 2025)]


def test_later_batches_leave_nothing_cached(spark, mid_dir):
    raw = I.read_table(spark, mid_dir, "messages", declared=True)
    table, quarantine = fresh("leak"), fresh("leakq")
    cached = len(spark.sparkContext._jsc.getPersistentRDDs())
    for i in range(3):
        I.write_messages(spark, raw.where(f"msg_id % 3 = {i}"), table, quarantine)
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == cached


def test_new_input_under_an_old_path_is_loaded(spark, mid_dir):
    folder = fresh("input")
    for limit in (50, 20):
        bookings = I.read_table(spark, mid_dir, "bookings").where(f"booking_id % 100 < {limit}")
        bookings.write.mode("overwrite").parquet(f"{folder}/bookings.parquet")
        assert I.load_bookings(spark, folder).count() == bookings.select("booking_id").distinct().count()


@pytest.mark.parametrize("name", ["messages", "daily_prices", "bookings"])
def test_empty_tables_load_as_no_rows(spark, mid_dir, name):
    folder = fresh("empty")
    I.read_table(spark, mid_dir, name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert getattr(I, f"load_{name}")(spark, folder).count() == 0


def test_hourly_counts_read_only_the_days_asked_for(spark, tmp_path):
    rows = spark.sql("SELECT id AS msg_id, 'ham' AS label, timestamp_ntz'2024-01-01 10:00:00' + make_dt_interval(id) AS hour FROM range(5)")
    rows.withColumn("received_day", F.to_date("hour")).write.partitionBy("received_day").parquet(f"{tmp_path}/counted")
    found = hourly_class_counts(spark, f"{tmp_path}/counted", date(2024, 1, 2), date(2024, 1, 3))
    assert sorted(r.hour.day for r in found.collect()) == [2, 3]
    assert "PartitionFilters: [isnotnull(received_day" in plan_of(found)
