"""Daily stock prices: rounding, calendar roll-ups, peaks and filters.

``daily_prices`` has one row per (ticker, trade_date); re-sent rows are
identical copies and count once. Reports that work on rounded prices round
half up from the exact stored double (see ``functions.numeric``).

Plan shape: the de-duplication shuffles on (ticker, trade_date), which
spreads evenly however skewed the tickers are; the per-ticker reports then
aggregate partially before a second, small shuffle, so a ticker holding a
large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.functions.numeric import format_fixed, half_up_sql, pearson, round_half_up
from tablelab.operators.cleaning import dedupe
from tablelab.operators.ranking import day_number, first_by_group, top_k_by_group, top_n
from tablelab.operators.summaries import count_where, describe_numeric, percent_where
from tablelab.sources.tables import read_table

PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]
NUMERIC_COLUMNS = ["open", "high", "low", "close", "volume", "adj_close"]
ALL_COLUMNS = ["ticker", "trade_date", "open", "high", "low", "close", "volume", "adj_close"]


def distinct_prices(
    spark: SparkSession, base_dir: str, columns: list[str] | None = None, where: Column | None = None
) -> DataFrame:
    """One row per (ticker, trade_date), optionally filtered and projected.

    Re-sent rows are identical, so a row filter gives the same result before
    or after de-duplication; applying it first lets it reach the Parquet scan
    and shrinks the shuffle.
    """
    df = read_table(spark, base_dir, "daily_prices")
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return dedupe(df, ["ticker", "trade_date"])


def round_prices(df: DataFrame, digits: int = 2) -> DataFrame:
    """Every price column rounded half up and kept as double."""
    return df.withColumns({c: round_half_up(c, digits) for c in PRICE_COLUMNS if c in df.columns})


def rounded_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price table with prices rounded to two decimals."""
    return round_prices(distinct_prices(spark, base_dir)).select(*ALL_COLUMNS)


def calendar_closes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last known close of every ticker on every calendar day, and the trading day it is from.

    A ticker's days run from its first close to its last trading day. Each close
    is repeated up to the day before the next one, so the days that markets are
    shut need no calendar and no join.
    """
    later = Window.partitionBy("ticker").orderBy(F.col("trade_date").desc())
    priced = F.when(F.col("close").isNotNull(), F.col("trade_date"))
    until = F.coalesce(
        F.date_sub(F.min(priced).over(later.rowsBetween(Window.unboundedPreceding, -1)), 1),
        F.max("trade_date").over(later.rowsBetween(Window.unboundedPreceding, 0)),
    )
    closes = distinct_prices(spark, base_dir, ["ticker", "trade_date", "close"]).withColumn("until", until)
    days = F.explode(F.sequence("trade_date", "until")).alias("day")
    return closes.where("close is not null").select("ticker", days, "close", F.col("trade_date").alias("as_of"))


def yearly_average_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean close per ticker and year, as two-decimal text."""
    df = distinct_prices(spark, base_dir)
    avg = df.groupBy("ticker", F.year("trade_date").alias("year")).agg(F.avg("close").alias("avg_close"))
    return avg.select("ticker", "year", format_fixed("avg_close", 2).alias("avg_close"))


def yearly_peak_high(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest rounded high per ticker and year, in ticker and year order."""
    df = round_prices(distinct_prices(spark, base_dir))
    peak = df.groupBy("ticker", F.year("trade_date").alias("year")).agg(F.max("high").alias("max_high"))
    return peak.orderBy("ticker", "year")


def monthly_average_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rounded close per ticker and calendar month, pooled over years."""
    df = round_prices(distinct_prices(spark, base_dir))
    avg = df.groupBy("ticker", F.month("trade_date").alias("month")).agg(F.avg("close").alias("avg_close"))
    return avg.orderBy("ticker", "month")


def peak_high_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker, the earliest day holding the largest rounded high."""
    df = round_prices(distinct_prices(spark, base_dir, ["ticker", "trade_date", "high"]))
    rank = [F.col("high"), -day_number("trade_date")]
    return first_by_group(df, ["ticker"], rank, ["trade_date", "high"])


def second_highest_high(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker, the second day by position when ordered by rounded high."""
    df = round_prices(distinct_prices(spark, base_dir, ["ticker", "trade_date", "high"]))
    top = top_k_by_group(df, ["ticker"], [F.col("high").desc(), F.col("trade_date").asc()], 2)
    return top.where(F.col("rank") == 2).select("ticker", "trade_date", "high")


def ticker_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker: mean close, volume range, threshold counts, high-volume correlation."""
    df = round_prices(distinct_prices(spark, base_dir))
    return df.groupBy("ticker").agg(
        F.avg("close").alias("avg_close"),
        F.min("volume").alias("min_volume"),
        F.max("volume").alias("max_volume"),
        count_where(F.col("close") < F.lit(60.0)).alias("days_close_below_60"),
        percent_where(F.col("high") > F.lit(80.0)).alias("pct_high_above_80"),
        pearson(F.col("high"), F.col("volume").cast("double")).alias("corr_high_volume"),
    )


def price_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of each numeric column."""
    return describe_numeric(distinct_prices(spark, base_dir), NUMERIC_COLUMNS)


def hv_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume divided by the rounded high of the day."""
    df = distinct_prices(spark, base_dir)
    high = round_half_up("high", 2)
    ratio = F.when(high != F.lit(0.0), F.try_divide(F.col("volume").cast("double"), high))
    return df.select("ticker", "trade_date", ratio.alias("hv_ratio"))


def prices_close_below(
    spark: SparkSession, base_dir: str, bound: float = 500.0, as_sql: bool = False
) -> DataFrame:
    """Days closing strictly below ``bound``; the predicate may be SQL text."""
    predicate = F.expr(f"close < {float(bound)!r}") if as_sql else F.col("close") < F.lit(float(bound))
    return distinct_prices(spark, base_dir, ["ticker", "trade_date", "open", "close"], predicate)


def prices_open_above_close_below(spark: SparkSession, base_dir: str, level: float = 200.0) -> DataFrame:
    """Days that opened above ``level`` and closed below it."""
    cond = (F.col("close") < F.lit(level)) & (F.col("open") > F.lit(level))
    return distinct_prices(spark, base_dir, ["ticker", "trade_date"], cond)


def prices_low_equals(spark: SparkSession, base_dir: str, v: float = 197.16) -> DataFrame:
    """Days whose stored low equals ``v`` exactly."""
    return distinct_prices(spark, base_dir, ALL_COLUMNS, F.col("low") == F.lit(float(v)))


def first_prices(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """First ``n`` rows by trade date, then ticker."""
    df = distinct_prices(spark, base_dir).select(*ALL_COLUMNS)
    return top_n(df, [F.col("trade_date").asc(), F.col("ticker").asc()], n)


def approx_close_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of close per ticker.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so memory does not grow with a ticker's row count; with the
    default accuracy the rank error is at most 1/10,000 of the rows.
    """
    present = F.col("close").isNotNull() & ~F.isnan("close")
    df = distinct_prices(spark, base_dir, ["ticker", "trade_date", "close"], present)
    q = df.groupBy("ticker").agg(F.percentile_approx("close", [0.5, 0.9], accuracy).alias("q"))
    return q.select("ticker", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def daily_price_moves(spark: SparkSession, base_dir: str, move: str = "abs(close - open)") -> DataFrame:
    """Each day's move between open and close, as the SQL expression ``move`` states it."""
    return distinct_prices(spark, base_dir).selectExpr("ticker", "trade_date", "open", "close", f"{move} AS abs_move")


def ticker_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker: total return, volatility of daily returns and deepest fall from an earlier peak.

    Days without a positive adjusted close are left out. A ticker has a few
    hundred days a year, so its days fit into one task's window.
    """
    df = distinct_prices(spark, base_dir, ["ticker", "trade_date", "adj_close"], F.col("adj_close") > 0)
    days = Window.partitionBy("ticker").orderBy("trade_date")
    df = df.select(
        "ticker", "trade_date", F.col("adj_close").alias("price"),
        (F.col("adj_close") / F.lag("adj_close").over(days) - 1).alias("change"),
        (1 - F.col("adj_close") / F.max("adj_close").over(days)).alias("fall"),
    )
    deepest = F.max(F.struct("fall", (-day_number("trade_date")).alias("earlier"), "trade_date"))
    return df.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_days"),
        (F.max_by("price", "trade_date") / F.min_by("price", "trade_date") - 1).alias("total_return"),
        F.when(F.count("change") > 1, F.stddev_samp("change")).alias("volatility"),
        deepest["fall"].alias("max_drawdown"),
        deepest["trade_date"].alias("trough_date"),
    )


# Expected results as DuckDB SQL over the raw tables, registered as views by name.
_DISTINCT = "(SELECT DISTINCT * FROM daily_prices)"
_R = {c: half_up_sql(c) for c in PRICE_COLUMNS}

ROUNDED_PRICES_SQL = f"""
SELECT ticker, trade_date, {_R['open']} AS open, {_R['high']} AS high, {_R['low']} AS low,
       {_R['close']} AS close, volume, {_R['adj_close']} AS adj_close
FROM {_DISTINCT} p
"""
YEARLY_AVERAGE_CLOSE_SQL = f"""
SELECT ticker, year, CASE WHEN a IS NULL THEN NULL ELSE format('{{:,.2f}}', {half_up_sql('a')}) END AS avg_close
FROM (SELECT ticker, CAST(year(trade_date) AS INTEGER) AS year, avg(close) AS a
      FROM {_DISTINCT} p GROUP BY ALL) s
"""
YEARLY_PEAK_HIGH_SQL = f"""
SELECT ticker, CAST(year(trade_date) AS INTEGER) AS year, max({_R['high']}) AS max_high
FROM {_DISTINCT} p GROUP BY ALL ORDER BY ticker, year
"""
MONTHLY_AVERAGE_CLOSE_SQL = f"""
SELECT ticker, CAST(month(trade_date) AS INTEGER) AS month, avg({_R['close']}) AS avg_close
FROM {_DISTINCT} p GROUP BY ALL ORDER BY ticker, month
"""
PEAK_HIGH_DAY_SQL = f"""
SELECT ticker, trade_date, high FROM (
  SELECT ticker, trade_date, {_R['high']} AS high,
         row_number() OVER (PARTITION BY ticker ORDER BY {_R['high']} DESC, trade_date) AS rn
  FROM {_DISTINCT} p) s WHERE rn = 1
"""
SECOND_HIGHEST_HIGH_SQL = f"""
SELECT ticker, trade_date, high FROM (
  SELECT ticker, trade_date, {_R['high']} AS high,
         row_number() OVER (PARTITION BY ticker ORDER BY {_R['high']} DESC, trade_date) AS rn
  FROM {_DISTINCT} p) s WHERE rn = 2
"""
TICKER_SUMMARY_SQL = f"""
WITH r AS (SELECT ticker, {_R['close']} AS close, {_R['high']} AS high, volume FROM {_DISTINCT} p),
b AS (SELECT *, CASE WHEN volume IS NOT NULL THEN high END AS hx,
             CASE WHEN high IS NOT NULL THEN CAST(volume AS DOUBLE) END AS vx FROM r)
SELECT ticker, avg(close) AS avg_close, min(volume) AS min_volume, max(volume) AS max_volume,
       count(*) FILTER (WHERE close < 60) AS days_close_below_60,
       100.0 * count(*) FILTER (WHERE high > 80) / count(*) AS pct_high_above_80,
       covar_samp(hx, vx) / nullif(stddev_samp(hx) * stddev_samp(vx), 0) AS corr_high_volume
FROM b GROUP BY ticker
"""
PRICE_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM {_DISTINCT} p"
    for c in NUMERIC_COLUMNS
)
HV_RATIO_SQL = f"""
SELECT ticker, trade_date,
       CASE WHEN {_R['high']} = 0 THEN NULL ELSE CAST(volume AS DOUBLE) / {_R['high']} END AS hv_ratio
FROM {_DISTINCT} p
"""
PRICES_CLOSE_BELOW_SQL = f"SELECT ticker, trade_date, open, close FROM {_DISTINCT} p WHERE close < 500"
PRICES_OPEN_ABOVE_CLOSE_BELOW_SQL = (
    f"SELECT ticker, trade_date FROM {_DISTINCT} p WHERE close < 200 AND open > 200"
)
PRICES_LOW_EQUALS_SQL = f"SELECT * FROM {_DISTINCT} p WHERE low = 197.16"
FIRST_PRICES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trade_date, ticker) AS INTEGER) AS pos, *
FROM {_DISTINCT} p ORDER BY trade_date, ticker LIMIT 5
"""
DAILY_PRICE_MOVES_SQL = """
SELECT DISTINCT ticker, trade_date, open, close, abs(close - open) AS abs_move FROM daily_prices
"""
TICKER_RISK_SQL = """
WITH d AS (SELECT DISTINCT ticker, trade_date, adj_close AS p FROM daily_prices WHERE adj_close > 0),
w AS (SELECT ticker, trade_date, p, p / lag(p) OVER days - 1 AS change, 1 - p / max(p) OVER days AS fall
      FROM d WINDOW days AS (PARTITION BY ticker ORDER BY trade_date))
SELECT ticker, count(*) AS n_days, arg_max(p, trade_date) / arg_min(p, trade_date) - 1 AS total_return,
       stddev_samp(change) AS volatility, max(fall) AS max_drawdown,
       first(trade_date ORDER BY fall DESC, trade_date) AS trough_date
FROM w GROUP BY ticker
"""
CALENDAR_CLOSES_SQL = """
WITH d AS (SELECT DISTINCT ticker, trade_date, close FROM daily_prices),
s AS (SELECT ticker, min(trade_date) FILTER (close IS NOT NULL) AS first_day, max(trade_date) AS last_day FROM d GROUP BY ticker),
days AS (SELECT ticker, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
         FROM s WHERE first_day IS NOT NULL)
SELECT days.ticker, day, close, trade_date AS as_of
FROM days ASOF JOIN (SELECT * FROM d WHERE close IS NOT NULL) p ON days.ticker = p.ticker AND day >= trade_date
"""
