"""Customer accounts: stable splits, churn features, churn model and scoring.

Accounts carry a churn label; ``new_accounts`` has the same columns without
it and is scored by the model trained on ``accounts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.dates import calendar_parts
from tablelab.functions.keys import is_train, split_label, split_sql
from tablelab.operators.features import assemble, vector_values
from tablelab.operators.joins import join_lookup
from tablelab.operators.metrics import class_balance, correct_counts
from tablelab.operators.models import coefficient_table, fit_logistic, positive_probability
from tablelab.sources.tables import read_table, run_folder

CHURN_FEATURES = ["age", "total_purchase", "years", "num_sites"]


def split_accounts(spark: SparkSession, base_dir: str, seed: int = 42, train_percent: int = 70) -> DataFrame:
    """Each account's part, 'train' or 'test', from a hash of seed and key."""
    df = read_table(spark, base_dir, "accounts")
    return df.select("account_id", split_label("account_id", seed, train_percent).alias("split"))


def onboard_date_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar parts of each account's onboarding time."""
    parts = calendar_parts("onboard_date", prefix="onboard_")
    parts["onboard_week"] = parts.pop("onboard_week_of_year")
    df = read_table(spark, base_dir, "accounts")
    return df.select("account_id", *[c.alias(n) for n, c in parts.items()])


def returning_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """New accounts whose company has labelled accounts, with its churn history.

    The labelled side is reduced to one row per company before the join.
    """
    history = (
        read_table(spark, base_dir, "accounts")
        .groupBy("company")
        .agg(F.count(F.lit(1)).alias("n_prior"), F.sum(F.when(F.col("churn") == 1, 1).otherwise(0)).alias("n_churned"))
    )
    new = read_table(spark, base_dir, "new_accounts").select("account_id", "company")
    joined = join_lookup(new, history, ["company"])
    return joined.select(
        "account_id",
        "company",
        "n_prior",
        F.col("n_churned").cast("long").alias("n_churned"),
        (F.col("n_churned") / F.col("n_prior")).alias("churn_rate"),
    )


def churn_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled accounts with all four features, as (account_id, company, features, label)."""
    df = read_table(spark, base_dir, "accounts")
    df = assemble(df, CHURN_FEATURES)
    return df.select("account_id", "company", "features", F.col("churn").cast("double").alias("label"))


def churn_model(spark: SparkSession, base_dir: str):
    """Logistic churn model fitted on the training part; with the examples."""
    ex = churn_examples(spark, base_dir)
    train = ex.where(is_train("account_id"))
    return fit_logistic(train), ex


def logistic_regression_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intercept and coefficients of the churn model."""
    model, _ = churn_model(spark, base_dir)
    return coefficient_table(spark, model, CHURN_FEATURES)


def class_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw margin, churn probability and class for every held-out account."""
    model, ex = churn_model(spark, base_dir)
    scored = model.transform(ex.where(~is_train("account_id")))
    return scored.select(
        "account_id",
        "label",
        vector_values("rawPrediction")[1].alias("raw_margin"),
        positive_probability().alias("probability"),
        "prediction",
    )


def churn_train_and_score(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train on labelled accounts, report held-out quality, score new accounts.

    Rows with any missing value are dropped before training. The held-out
    right/wrong counts and class balance are written beside the scores; the
    scored table (account_id, company, probability, prediction) is written
    and returned as read back.
    """
    out = output_dir or run_folder(spark, "churn_scores")
    labelled = read_table(spark, base_dir, "accounts").dropna()
    ex = assemble(labelled, CHURN_FEATURES).select(
        "account_id", "features", F.col("churn").cast("double").alias("label")
    )
    model = fit_logistic(ex.where(is_train("account_id")))
    held_out = model.transform(ex.where(~is_train("account_id")))
    correct_counts(held_out).write.parquet(f"{out}/test_correct_counts")
    class_balance(held_out).write.parquet(f"{out}/test_class_balance")
    new = assemble(read_table(spark, base_dir, "new_accounts"), CHURN_FEATURES)
    scored = model.transform(new).select(
        "account_id", "company", positive_probability().alias("probability"), "prediction"
    )
    scored.write.parquet(f"{out}/scored_new_accounts")
    return spark.read.parquet(f"{out}/scored_new_accounts")


# Expected results as DuckDB SQL over the raw tables, registered as views by name.
SPLIT_ACCOUNTS_SQL = f"""
SELECT account_id, CASE WHEN {split_sql('account_id')} THEN 'train' ELSE 'test' END AS split FROM accounts
"""
ONBOARD_DATE_PARTS_SQL = """
SELECT account_id, CAST(year(onboard_date) AS INTEGER) AS onboard_year,
       CAST(month(onboard_date) AS INTEGER) AS onboard_month, CAST(day(onboard_date) AS INTEGER) AS onboard_day,
       CAST(hour(onboard_date) AS INTEGER) AS onboard_hour,
       CAST(dayofyear(onboard_date) AS INTEGER) AS onboard_day_of_year,
       CAST(weekofyear(onboard_date) AS INTEGER) AS onboard_week
FROM accounts
"""
RETURNING_COMPANIES_SQL = """
WITH h AS (SELECT company, count(*) AS n_prior, count(*) FILTER (WHERE churn = 1) AS n_churned
           FROM accounts GROUP BY company)
SELECT n.account_id, n.company, h.n_prior, h.n_churned, h.n_churned / h.n_prior AS churn_rate
FROM new_accounts n JOIN h ON n.company = h.company
"""
