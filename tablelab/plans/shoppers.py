"""Online shoppers: predicting yearly spend from usage by least squares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.keys import is_train
from tablelab.operators.features import assemble, vector_values
from tablelab.operators.metrics import regression_summary
from tablelab.operators.models import coefficient_table, fit_least_squares
from tablelab.sources.tables import read_table

USAGE_FEATURES = ["avg_session_length", "time_on_app", "time_on_website", "length_of_membership"]


def shopper_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """(email, features, label) for shoppers with all four measures present."""
    df = assemble(read_table(spark, base_dir, "shoppers"), USAGE_FEATURES)
    return df.select("email", "features", F.col("yearly_amount_spent").alias("label"))


def assemble_shopper_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four usage measures as one array beside the spend label."""
    ex = shopper_examples(spark, base_dir)
    return ex.select("email", vector_values("features").alias("features"), "label")


def linear_regression_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares intercept and coefficients over all complete shoppers."""
    model = fit_least_squares(shopper_examples(spark, base_dir))
    return coefficient_table(spark, model, USAGE_FEATURES)


def spend_fit(spark: SparkSession, base_dir: str):
    """Model fitted on the training part, with (train, test) examples."""
    ex = shopper_examples(spark, base_dir)
    train, test = ex.where(is_train("email")), ex.where(~is_train("email"))
    return fit_least_squares(train), train, test


def shopper_spend_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out shoppers with label, prediction and residual."""
    model, _, test = spend_fit(spark, base_dir)
    scored = model.transform(test)
    return scored.select("email", "label", "prediction", (F.col("label") - F.col("prediction")).alias("residual"))


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """n, R², RMSE and MSE on the training and on the test rows."""
    model, train, test = spend_fit(spark, base_dir)
    parts = [
        regression_summary(model.transform(d)).select(F.lit(name).alias("dataset"), "n", "r2", "rmse", "mse")
        for name, d in (("train", train), ("test", test))
    ]
    return parts[0].unionByName(parts[1])


def residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Residual (label minus prediction) of every training row."""
    model, train, _ = spend_fit(spark, base_dir)
    scored = model.transform(train)
    return scored.select("email", (F.col("label") - F.col("prediction")).alias("residual"))


ASSEMBLE_SHOPPER_FEATURES_SQL = """
SELECT email, [avg_session_length, time_on_app, time_on_website, length_of_membership] AS features,
       yearly_amount_spent AS label
FROM shoppers
WHERE avg_session_length IS NOT NULL AND NOT isnan(avg_session_length)
  AND time_on_app IS NOT NULL AND NOT isnan(time_on_app)
  AND time_on_website IS NOT NULL AND NOT isnan(time_on_website)
  AND length_of_membership IS NOT NULL AND NOT isnan(length_of_membership)
"""
