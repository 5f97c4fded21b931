"""Sales bookings: missing values, summaries, ordering and shares.

``bookings`` holds one row per sale (company, person, sales, date). Re-sent
rows repeat a booking id with identical content, so every job except the
raw SQL view first keeps one row per booking id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.functions.numeric import format_fixed, half_up_sql
from tablelab.functions.numeric import round_half_up
from tablelab.operators.cleaning import dedupe, drop_missing, fill_constant, fill_mean
from tablelab.operators.joins import join_lookup
from tablelab.operators.ranking import top_n, with_position
from tablelab.operators.summaries import group_summary
from tablelab.sources.tables import read_table

BOOKING_COLUMNS = ["booking_id", "company", "person", "sales"]
MISSING_SUBSET = ["company", "person", "sales"]


def distinct_bookings(spark: SparkSession, base_dir: str, where: Column | None = None) -> DataFrame:
    """One row per booking id, optionally filtered first.

    Re-sent rows are identical, so filtering before de-duplication gives the
    same rows while letting the filter reach the scan.
    """
    df = read_table(spark, base_dir, "bookings")
    if where is not None:
        df = df.where(where)
    return dedupe(df, ["booking_id"])


def company_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company as stored (null is a group): bookings and sales statistics."""
    df = distinct_bookings(spark, base_dir)
    return group_summary(df, ["company"], "sales", count_name="n_bookings")


def sales_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-table total, mean and sample deviation of sales; distinct persons."""
    df = distinct_bookings(spark, base_dir)
    stats = df.agg(
        F.sum("sales").alias("total_sales"),
        F.avg("sales").alias("avg_sales"),
        F.stddev_samp("sales").alias("stddev_sales"),
        F.count_distinct("person").alias("distinct_persons"),
    )
    return stats.select(
        "total_sales",
        "avg_sales",
        "stddev_sales",
        format_fixed("stddev_sales", 2).alias("stddev_text"),
        "distinct_persons",
    )


def bookings_drop_any(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings with company, person and sales all present (NaN is missing)."""
    raw = read_table(spark, base_dir, "bookings").select(*BOOKING_COLUMNS)
    return dedupe(drop_missing(raw, how="any", subset=MISSING_SUBSET), ["booking_id"])


def bookings_drop_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings with at least one of company, person and sales present."""
    raw = read_table(spark, base_dir, "bookings").select(*BOOKING_COLUMNS)
    return dedupe(drop_missing(raw, how="all", subset=MISSING_SUBSET), ["booking_id"])


def bookings_keep_thresh(spark: SparkSession, base_dir: str, thresh: int = 2) -> DataFrame:
    """Bookings with at least ``thresh`` present values among the three."""
    raw = read_table(spark, base_dir, "bookings").select(*BOOKING_COLUMNS)
    return dedupe(drop_missing(raw, thresh=thresh, subset=MISSING_SUBSET), ["booking_id"])


def bookings_drop_missing_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings whose sales is present, whatever else is missing."""
    raw = read_table(spark, base_dir, "bookings").select(*BOOKING_COLUMNS)
    return dedupe(drop_missing(raw, how="any", subset=["sales"]), ["booking_id"])


def bookings_fill_constant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing person becomes 'No name', missing sales becomes 0."""
    df = distinct_bookings(spark, base_dir).select(*BOOKING_COLUMNS)
    return fill_constant(df, {"person": "No name", "sales": 0.0})


def bookings_fill_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing sales become the mean of the present sales."""
    df = distinct_bookings(spark, base_dir).select(*BOOKING_COLUMNS)
    return fill_mean(df, "sales")


def bookings_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every booking with its position by sales ascending, missing first."""
    df = distinct_bookings(spark, base_dir).select(*BOOKING_COLUMNS)
    return with_position(df, [F.col("sales").asc_nulls_first(), F.col("booking_id").asc()])


def top_bookings(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` largest sales (missing last), ties by booking id."""
    df = distinct_bookings(spark, base_dir).select(*BOOKING_COLUMNS)
    return top_n(df, [F.col("sales").desc_nulls_last(), F.col("booking_id").asc()], n)


def company_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each booking with its company's total sales and its share of it.

    Totals are aggregated first (one row per company) and joined back; the
    company column is heavily skewed, so each company is joined in
    several parts.
    """
    df = distinct_bookings(spark, base_dir, F.col("company").isNotNull())
    totals = df.groupBy("company").agg(F.sum("sales").alias("company_total"))
    joined = join_lookup(df.select("booking_id", "company", "sales"), totals, ["company"])
    share = F.when(F.col("company_total") != F.lit(0.0), F.try_divide(F.col("sales"), F.col("company_total")))
    return joined.select("booking_id", "company", "sales", "company_total", share.alias("share"))


def bookings_sql_query(spark: SparkSession, base_dir: str, bound: float = 500.0) -> DataFrame:
    """Raw bookings above ``bound`` through a named view and a SQL statement.

    The view is the raw table, so repeated rows and padded names stay as
    they are. Spark names it for this statement alone, so views of the
    session are never replaced.
    """
    return spark.sql(
        "SELECT booking_id, company, person, sales, booked_on FROM {bookings} WHERE sales > :bound",
        args={"bound": float(bound)},
        bookings=read_table(spark, base_dir, "bookings"),
    )


def company_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company and month, from its first to its last: bookings, total, change and total of the year so far.

    Months without bookings are included. Bookings are summed up by month
    first, so the windows see a few rows a company however many it has.
    """
    df = distinct_bookings(spark, base_dir, F.col("company").isNotNull())
    sums = df.groupBy("company", F.trunc("booked_on", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sum")
    )
    spans = sums.groupBy("company").agg(F.expr("sequence(min(month), max(month), interval 1 month)").alias("months"))
    every = spans.select("company", F.explode("months").alias("month")).join(sums, ["company", "month"], "left")
    every = every.fillna({"n": 0, "sum": 0.0})
    months = Window.partitionBy("company").orderBy("month")
    year = Window.partitionBy("company", F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return every.select(
        "company", "month", F.col("n").alias("n_bookings"), round_half_up("sum").alias("total"),
        round_half_up(F.col("sum") - F.lag("sum").over(months)).alias("change"),
        round_half_up(F.sum("sum").over(year)).alias("year_to_date"),
    )


def sales_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales and active sales persons per company and month, with subtotals and a grand total.

    ``level`` names the columns that a row is grouped by; it tells a subtotal from
    bookings without a company. Bookings are summed per person first, so the four
    levels are made from few rows, however many a company has. Someone who sold in
    several groups counts once in their subtotal.
    """
    df = distinct_bookings(spark, base_dir).withColumn("month", F.trunc("booked_on", "month"))
    persons = df.groupBy("company", "month", "person").agg(F.sum("sales").alias("sales"))
    levels = F.element_at(F.array(*map(F.lit, ["company_month", "company", "month", "all"])), F.col("grouping") + 1)
    totals = persons.cube("company", "month").agg(
        F.grouping_id().cast("int").alias("grouping"),
        round_half_up(F.coalesce(F.sum("sales"), F.lit(0.0))).alias("total"),
        F.count_distinct("person").alias("n_persons"),
    )
    return totals.select(levels.alias("level"), "company", "month", "total", "n_persons")


# Expected results as DuckDB SQL over the raw tables, registered as views by name.
_DISTINCT = "(SELECT DISTINCT booking_id, company, person, sales, booked_on FROM bookings)"

COMPANY_SALES_SUMMARY_SQL = f"""
SELECT company, count(*) AS n_bookings, sum(sales) AS sum_sales, avg(sales) AS avg_sales,
       min(sales) AS min_sales, max(sales) AS max_sales
FROM {_DISTINCT} b GROUP BY company
"""

SALES_OVERALL_SQL = f"""
SELECT total_sales, avg_sales, stddev_sales,
       CASE WHEN stddev_sales IS NULL THEN NULL
            ELSE format('{{:,.2f}}', {half_up_sql('stddev_sales')}) END AS stddev_text,
       distinct_persons
FROM (SELECT sum(sales) AS total_sales, avg(sales) AS avg_sales, stddev_samp(sales) AS stddev_sales,
             count(DISTINCT person) AS distinct_persons FROM {_DISTINCT} b) s
"""

_PRESENT_SALES = "(sales IS NOT NULL AND NOT isnan(sales))"
_PRESENT_COUNT = (
    "(CASE WHEN company IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN person IS NOT NULL THEN 1 ELSE 0 END"
    f" + CASE WHEN {_PRESENT_SALES} THEN 1 ELSE 0 END)"
)

BOOKINGS_DROP_ANY_SQL = (
    f"SELECT booking_id, company, person, sales FROM {_DISTINCT} b WHERE {_PRESENT_COUNT} = 3"
)
BOOKINGS_DROP_ALL_SQL = (
    f"SELECT booking_id, company, person, sales FROM {_DISTINCT} b WHERE {_PRESENT_COUNT} >= 1"
)
BOOKINGS_KEEP_THRESH_SQL = (
    f"SELECT booking_id, company, person, sales FROM {_DISTINCT} b WHERE {_PRESENT_COUNT} >= 2"
)
BOOKINGS_DROP_MISSING_SALES_SQL = (
    f"SELECT booking_id, company, person, sales FROM {_DISTINCT} b WHERE {_PRESENT_SALES}"
)
BOOKINGS_FILL_CONSTANT_SQL = f"""
SELECT booking_id, company, coalesce(person, 'No name') AS person,
       CASE WHEN {_PRESENT_SALES} THEN sales ELSE 0.0 END AS sales
FROM {_DISTINCT} b
"""
BOOKINGS_FILL_MEAN_SQL = f"""
SELECT booking_id, company, person,
       CASE WHEN {_PRESENT_SALES} THEN sales ELSE (SELECT avg(sales) FROM {_DISTINCT} m
                                                   WHERE {_PRESENT_SALES}) END AS sales
FROM {_DISTINCT} b
"""
BOOKINGS_SORTED_SQL = f"""
SELECT row_number() OVER (ORDER BY sales ASC NULLS FIRST, booking_id) AS pos,
       booking_id, company, person, sales
FROM {_DISTINCT} b
"""
TOP_BOOKINGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sales DESC NULLS LAST, booking_id) AS INTEGER) AS pos,
       booking_id, company, person, sales
FROM {_DISTINCT} b
ORDER BY sales DESC NULLS LAST, booking_id LIMIT 10
"""
COMPANY_SHARE_SQL = f"""
WITH d AS {_DISTINCT},
t AS (SELECT company, sum(sales) AS company_total FROM d WHERE company IS NOT NULL GROUP BY company)
SELECT d.booking_id, d.company, d.sales, t.company_total,
       CASE WHEN t.company_total = 0 THEN NULL ELSE d.sales / t.company_total END AS share
FROM d JOIN t ON d.company = t.company
"""
BOOKINGS_SQL_QUERY_SQL = """
SELECT booking_id, company, person, sales, booked_on FROM bookings WHERE sales > 500
"""
COMPANY_MONTHLY_SALES_SQL = f"""
WITH s AS (SELECT company, date_trunc('month', booked_on) AS month, count(*) AS n, coalesce(sum(sales), 0) AS total
           FROM {_DISTINCT} d WHERE company IS NOT NULL GROUP BY 1, 2),
m AS (SELECT company, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM s GROUP BY company),
f AS (SELECT company, CAST(m.month AS DATE) AS month, coalesce(n, 0) AS n, coalesce(total, 0) AS total
      FROM m LEFT JOIN s USING (company, month))
SELECT company, month, n AS n_bookings, round(total, 2) AS total,
       round(total - lag(total) OVER (PARTITION BY company ORDER BY month), 2) AS change,
       round(sum(total) OVER (PARTITION BY company, year(month) ORDER BY month), 2) AS year_to_date
FROM f
"""
SALES_ROLLUP_SQL = f"""
SELECT ['company_month', 'company', 'month', 'all'][grouping(company, month) + 1] AS level, company, month,
       round(coalesce(sum(sales), 0), 2) AS total, count(DISTINCT person) AS n_persons
FROM (SELECT *, CAST(date_trunc('month', booked_on) AS DATE) AS month FROM {_DISTINCT} b) m
GROUP BY CUBE (company, month)
"""
