"""Cruise ships: cruise-line counts and indexing, crew regression and trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.keys import is_train
from tablelab.functions.numeric import pearson
from tablelab.operators.features import assemble, fit_with_categories, index_strings
from tablelab.operators.metrics import regression_summary
from tablelab.operators.models import fit_least_squares, least_squares, tree_regressor
from tablelab.sources.tables import read_table

SHIP_FEATURES = ["age", "tonnage", "passengers", "cabins", "passenger_density"]


def cruise_line_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ships per cruise line (a null line would be its own group)."""
    return read_table(spark, base_dir, "ships").groupBy("cruise_line").agg(F.count(F.lit(1)).alias("n_ships"))


def index_cruise_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ship's cruise line and its frequency rank (most common is 0)."""
    df = read_table(spark, base_dir, "ships")
    model = index_strings(df, "cruise_line", "cruise_index")
    return model.transform(df).select("ship_id", "cruise_line", "cruise_index")


def crew_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """(ship_id, features, label=crew) for ships with all five measures."""
    df = assemble(read_table(spark, base_dir, "ships"), SHIP_FEATURES)
    return df.select("ship_id", "features", F.col("crew").alias("label"), "passengers", "cabins")


def crew_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out error and fit of least squares for crew; crew correlations."""
    ex = crew_examples(spark, base_dir)
    model = fit_least_squares(ex.where(is_train("ship_id")))
    test = regression_summary(model.transform(ex.where(~is_train("ship_id")))).first()
    corr = ex.agg(
        pearson("label", "passengers").alias("p"), pearson("label", "cabins").alias("c")
    ).first()
    rows = [
        ("test_rmse", test.rmse),
        ("test_r2", test.r2),
        ("test_mse", test.mse),
        ("corr_crew_passengers", corr.p),
        ("corr_crew_cabins", corr.c),
    ]
    return spark.createDataFrame(rows, "metric string, value double")


def crew_regression_with_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least squares for crew with the cruise line one-hot encoded as well.

    The line index and encoding are fitted on training ships only; a line
    seen only among test ships counts as the rarest one rather than as an error.
    """
    df = read_table(spark, base_dir, "ships").withColumn("label", F.col("crew"))
    model = fit_with_categories(df.where(is_train("ship_id")), SHIP_FEATURES, ["cruise_line"], least_squares())
    test = regression_summary(model.transform(df.where(~is_train("ship_id")))).first()
    rows = [("test_rmse", test.rmse), ("test_r2", test.r2), ("test_mse", test.mse), ("n_test", float(test.n))]
    return spark.createDataFrame(rows, "metric string, value double")


def _tree_predictions(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    ex = crew_examples(spark, base_dir)
    model = tree_regressor(kind).fit(ex.where(is_train("ship_id")))
    scored = model.transform(ex.where(~is_train("ship_id")))
    return scored.select("ship_id", F.col("label").alias("crew"), "prediction")


def decision_tree_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out crew predictions of one variance-split tree."""
    return _tree_predictions(spark, base_dir, "decision_tree")


def random_forest_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out crew predictions of a 20-tree forest."""
    return _tree_predictions(spark, base_dir, "random_forest")


def gbt_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out crew predictions of 20 boosted rounds."""
    return _tree_predictions(spark, base_dir, "gbt")


CRUISE_LINE_COUNTS_SQL = "SELECT cruise_line, count(*) AS n_ships FROM ships GROUP BY cruise_line"
INDEX_CRUISE_LINES_SQL = """
WITH c AS (SELECT cruise_line, count(*) AS n FROM ships GROUP BY cruise_line),
r AS (SELECT cruise_line, CAST(row_number() OVER (ORDER BY n DESC, cruise_line) - 1 AS DOUBLE) AS cruise_index FROM c)
SELECT s.ship_id, s.cruise_line, r.cruise_index FROM ships s JOIN r ON s.cruise_line = r.cruise_line
"""
