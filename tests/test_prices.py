"""Price jobs against expected-result SQL, and exact half-up rounding."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablelab.functions.numeric import format_fixed, half_up_sql, round_half_up
from tablelab.plans import prices as P
from tests.sql_check import assert_same, duck

PARITY = [
    (P.daily_price_moves, P.DAILY_PRICE_MOVES_SQL),
    (P.ticker_risk, P.TICKER_RISK_SQL),
    (P.calendar_closes, P.CALENDAR_CLOSES_SQL),
    (P.rounded_prices, P.ROUNDED_PRICES_SQL),
    (P.yearly_average_close, P.YEARLY_AVERAGE_CLOSE_SQL),
    (P.yearly_peak_high, P.YEARLY_PEAK_HIGH_SQL),
    (P.monthly_average_close, P.MONTHLY_AVERAGE_CLOSE_SQL),
    (P.peak_high_day, P.PEAK_HIGH_DAY_SQL),
    (P.second_highest_high, P.SECOND_HIGHEST_HIGH_SQL),
    (P.ticker_summary, P.TICKER_SUMMARY_SQL),
    (P.price_summary, P.PRICE_SUMMARY_SQL),
    (P.hv_ratio, P.HV_RATIO_SQL),
    (P.prices_close_below, P.PRICES_CLOSE_BELOW_SQL),
    (P.prices_open_above_close_below, P.PRICES_OPEN_ABOVE_CLOSE_BELOW_SQL),
    (P.prices_low_equals, P.PRICES_LOW_EQUALS_SQL),
    (P.first_prices, P.FIRST_PRICES_SQL),
]


@pytest.mark.parametrize("job,sql", PARITY, ids=[j.__name__ for j, _ in PARITY])
@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, scale, job, sql):
    base = request.getfixturevalue(scale)
    assert_same(job(spark, base), duck(base), sql)


def test_half_up_on_exact_binary_values(spark):
    # 2.675 is stored just below 2.675; 0.125 and 1234567.125 are exact ties.
    vals = [2.675, 0.125, 0.375, 1234567.125, 1.005, -0.125, 0.0, None, float("nan"), 0.49999999999999994]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(round_half_up("x", 2)).collect()]
    want = [2.67, 0.13, 0.38, 1234567.13, 1.0, -0.13, 0.0, None, "nan", 0.5]
    for g, w in zip(got, want):
        if w == "nan":
            assert g != g
        else:
            assert g == w
    text = [r[0] for r in df.select(format_fixed("x", 2)).collect()]
    assert text[:4] == ["2.67", "0.13", "0.38", "1,234,567.13"]


def test_half_up_sql_agrees(spark):
    import duckdb

    vals = [2.675, 0.125, 0.375, 1234567.125, 1.005, 17.125, 99.995, 1e-7, 123.456789]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "x double").select(round_half_up("x")).collect()]
    con = duckdb.connect()
    want = [con.execute(f"SELECT {half_up_sql(repr(v) + '::DOUBLE')}").fetchone()[0] for v in vals]
    assert got == want


def test_close_below_sql_text_equals_expression(spark, mid_dir):
    a = P.prices_close_below(spark, mid_dir)
    b = P.prices_close_below(spark, mid_dir, as_sql=True)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_quantiles_within_rank_error(spark, mid_dir):
    q = {r.ticker: (r.p50, r.p90) for r in P.approx_close_quantiles(spark, mid_dir).collect()}
    closes = {}
    for r in P.distinct_prices(spark, mid_dir).where(F.col("close").isNotNull()).collect():
        closes.setdefault(r.ticker, []).append(r.close)
    assert set(q) == set(closes)
    for t, xs in closes.items():
        xs.sort()
        n = len(xs)
        for v, p in zip(q[t], (0.5, 0.9)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
        assert q[t][0] <= q[t][1]


def test_second_highest_takes_later_of_a_tie(spark):
    from tablelab.operators.ranking import day_number, first_by_group, top_k_by_group

    df = spark.createDataFrame(
        [("A", "2020-01-01", 5.0), ("A", "2020-01-03", 5.0), ("A", "2020-01-02", 4.0), ("B", "2020-01-01", 1.0)],
        "ticker string, d string, high double",
    ).withColumn("trade_date", F.to_date("d")).repartition(3)
    top = top_k_by_group(df, ["ticker"], [F.col("high").desc(), F.col("trade_date").asc()], 2)
    rows = top.where(F.col("rank") == 2).collect()
    assert [(r.ticker, str(r.trade_date), r.high) for r in rows] == [("A", "2020-01-03", 5.0)]
    first = first_by_group(df, ["ticker"], [F.col("high"), -day_number("trade_date")], ["trade_date", "high"])
    assert sorted((r.ticker, str(r.trade_date)) for r in first.collect()) == [("A", "2020-01-01"), ("B", "2020-01-01")]


def test_top_k_with_one_hot_group(spark):
    # One invented group holds most rows and is spread over many partitions.
    rows = [("hot", i, float(i % 97)) for i in range(5000)] + [("cold", i, float(i)) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, id long, v double").repartition(16)
    from tablelab.operators.ranking import top_k_by_group

    got = top_k_by_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 3).collect()
    want = {"hot": sorted(rows[:5000], key=lambda r: (-r[2], r[1]))[:3], "cold": [rows[5002], rows[5001], rows[5000]]}
    for g in ("hot", "cold"):
        assert [(r.g, r.id, r.v) for r in sorted((r for r in got if r.g == g), key=lambda r: r["rank"])] == want[g]
