"""Physical-plan checks: the jobs keep to the plans they were designed for."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablelab.operators.joins import join_lookup
from tablelab.plans import accounts, bookings, messages, prices


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    """The executed plan after running ``df`` itself (adaptive stages and reuse resolved)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize(
    "job",
    [prices.ticker_summary, prices.yearly_average_close, prices.second_highest_high, messages.message_tf_idf,
     messages.hashed_term_counts, messages.token_frequencies, bookings.company_share, accounts.split_accounts],
    ids=lambda j: j.__name__,
)
def test_no_python_evaluation(spark, mid_dir, job):
    plan = plan_of(job(spark, mid_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_filters_reach_the_scan(spark, mid_dir):
    plan = plan_of(prices.prices_close_below(spark, mid_dir))
    assert "PushedFilters: [IsNotNull(close), LessThan(close,500.0)]" in plan
    assert "ReadSchema: struct<ticker:string,trade_date:date,open:double,close:double>" in plan
    plan = plan_of(messages.message_token_counts(spark, mid_dir))
    assert "PushedFilters: [IsNotNull(text)]" in plan


def test_first_rows_plan_as_top_k(spark, mid_dir):
    for df in (prices.first_prices(spark, mid_dir), bookings.top_bookings(spark, mid_dir)):
        assert "TakeOrderedAndProject" in plan_of(df)


def test_token_counts_shuffle_only_to_deduplicate(spark, mid_dir):
    plan = plan_of(messages.message_token_counts(spark, mid_dir))
    assert plan.count("Exchange hashpartitioning") == 1


def test_per_message_term_counts_reuse_the_deduplication(spark, mid_dir):
    plan = plan_of(messages.token_frequencies(spark, mid_dir))
    # One shuffle by msg_id to de-duplicate, one by token for the totals.
    assert plan.count("Exchange hashpartitioning(msg_id") == 1
    assert plan.count("Exchange hashpartitioning(token") == 1


def test_tf_idf_keeps_every_term(spark, mid_dir):
    plan = final_plan(messages.message_tf_idf(spark, mid_dir))
    assert "Limit" not in plan and "TakeOrdered" not in plan


def test_second_highest_limits_groups_before_the_shuffle(spark, mid_dir):
    plan = plan_of(prices.second_highest_high(spark, mid_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_lookup_join_spreads_a_dominant_key(spark):
    big = spark.range(1000).select(F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(F.lit(-1)).alias("k"), F.col("id").alias("v"))
    totals = big.groupBy("k").agg(F.sum("v").alias("total"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_lookup(big, totals, ["k"])
        assert "BroadcastHashJoin" not in final_plan(joined)
        assert joined.columns == ["k", "v", "total"] and joined.count() == 1000
        assert joined.where("k = -1").select("total").distinct().count() == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
