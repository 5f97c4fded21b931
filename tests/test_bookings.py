"""Booking jobs against expected-result SQL, plus null and ordering cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablelab.plans import bookings as B
from tests.sql_check import assert_same, duck

PARITY = [
    (B.company_monthly_sales, B.COMPANY_MONTHLY_SALES_SQL),
    (B.sales_rollup, B.SALES_ROLLUP_SQL),
    (B.company_sales_summary, B.COMPANY_SALES_SUMMARY_SQL),
    (B.sales_overall, B.SALES_OVERALL_SQL),
    (B.bookings_drop_any, B.BOOKINGS_DROP_ANY_SQL),
    (B.bookings_drop_all, B.BOOKINGS_DROP_ALL_SQL),
    (B.bookings_keep_thresh, B.BOOKINGS_KEEP_THRESH_SQL),
    (B.bookings_drop_missing_sales, B.BOOKINGS_DROP_MISSING_SALES_SQL),
    (B.bookings_fill_constant, B.BOOKINGS_FILL_CONSTANT_SQL),
    (B.bookings_fill_mean, B.BOOKINGS_FILL_MEAN_SQL),
    (B.bookings_sorted, B.BOOKINGS_SORTED_SQL),
    (B.top_bookings, B.TOP_BOOKINGS_SQL),
    (B.company_share, B.COMPANY_SHARE_SQL),
    (B.bookings_sql_query, B.BOOKINGS_SQL_QUERY_SQL),
]


@pytest.mark.parametrize("job,sql", PARITY, ids=[j.__name__ for j, _ in PARITY])
@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, scale, job, sql):
    base = request.getfixturevalue(scale)
    assert_same(job(spark, base), duck(base), sql)


def test_sorted_positions_are_dense_and_ordered(spark, mid_dir):
    rows = B.bookings_sorted(spark, mid_dir).orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.sales is not None, r.sales if r.sales is not None else 0.0, r.booking_id) for r in rows]
    assert keys == sorted(keys)


def test_top_bookings_order(spark, mid_dir):
    rows = B.top_bookings(spark, mid_dir).orderBy("pos").collect()
    assert len(rows) == 10
    sales = [r.sales for r in rows]
    assert sales == sorted(sales, reverse=True)


def test_dropna_counts_nan_as_missing(spark):
    df = spark.createDataFrame(
        [(1, "A", "x", float("nan")), (2, None, None, None), (3, "A", None, 5.0), (4, "B", "y", 1.0)],
        "booking_id long, company string, person string, sales double",
    )
    from tablelab.operators.cleaning import drop_missing, fill_mean

    assert {r.booking_id for r in drop_missing(df, "any").collect()} == {4}
    assert {r.booking_id for r in drop_missing(df, "all", subset=["company", "person", "sales"]).collect()} == {
        1, 3, 4}
    assert {r.booking_id for r in drop_missing(df, thresh=2, subset=["company", "person", "sales"]).collect()} == {
        1, 3, 4}
    filled = {r.booking_id: r.sales for r in fill_mean(df, "sales").collect()}
    assert filled[1] == pytest.approx(3.0) and filled[2] == pytest.approx(3.0) and filled[3] == 5.0


def test_fill_mean_all_missing_stays_null(spark):
    from tablelab.operators.cleaning import fill_mean

    df = spark.createDataFrame([(1, None), (2, None)], "booking_id long, sales double")
    assert [r.sales for r in fill_mean(df, "sales").collect()] == [None, None]


def test_sql_view_equals_expression(spark, mid_dir):
    from tablelab.sources.tables import read_table

    raw = read_table(spark, mid_dir, "bookings")
    direct = raw.where(F.col("sales") > 500)
    assert sorted(map(tuple, direct.collect()), key=repr) == sorted(
        map(tuple, B.bookings_sql_query(spark, mid_dir).collect()), key=repr)
