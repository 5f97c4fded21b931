"""Colleges: predicting private colleges with trees, forests and boosting."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.keys import is_train
from tablelab.operators.features import assemble
from tablelab.operators.models import importance_table, positive_probability, tree_classifier
from tablelab.sources.tables import read_table

COLLEGE_FEATURES = [
    "apps", "accept", "enroll", "top10perc", "top25perc", "f_undergrad", "p_undergrad", "outstate",
    "room_board", "books", "personal", "phd", "terminal", "s_f_ratio", "perc_alumni", "expend", "grad_rate",
]
TREE_MODELS = ["decision_tree", "random_forest", "gbt"]


def college_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """(school_id, features, label): private Yes is 1, No 0; incomplete rows skipped."""
    df = read_table(spark, base_dir, "colleges")
    label = F.when(F.col("private") == "Yes", F.lit(1.0)).when(F.col("private") == "No", F.lit(0.0))
    df = df.withColumn("label", label).where(F.col("label").isNotNull())
    return assemble(df, COLLEGE_FEATURES).select("school_id", "features", "label")


def _split(spark: SparkSession, base_dir: str):
    ex = college_examples(spark, base_dir)
    return ex.where(is_train("school_id")), ex.where(~is_train("school_id"))


def _held_out(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    train, test = _split(spark, base_dir)
    model = tree_classifier(kind).fit(train)
    return model.transform(test).select(
        "school_id", "label", "prediction", positive_probability().alias("probability")
    )


def decision_tree_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of a depth-5 Gini tree."""
    return _held_out(spark, base_dir, "decision_tree")


def random_forest_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of a 150-tree forest."""
    return _held_out(spark, base_dir, "random_forest")


def gbt_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of 20 boosted rounds."""
    return _held_out(spark, base_dir, "gbt")


def feature_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each feature's share of impurity reduction in the 150-tree forest."""
    train, _ = _split(spark, base_dir)
    model = tree_classifier("random_forest").fit(train)
    return importance_table(spark, model, COLLEGE_FEATURES)


def college_tree_comparison(spark: SparkSession, base_dir: str, parallelism: int = 3) -> DataFrame:
    """Held-out size and accuracy of the three tree models on one shared split.

    The shared training rows are cached for the three fits, which are
    independent and run concurrently (each fit is a series of small
    distributed jobs, so overlapping them keeps the cluster busy); the cache
    is released afterwards.
    """
    train, test = _split(spark, base_dir)
    train = train.cache()

    def evaluate(kind: str):
        model = tree_classifier(kind).fit(train)
        hit = F.when(F.col("label") == F.col("prediction"), F.lit(1.0)).otherwise(F.lit(0.0))
        r = model.transform(test).agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("acc")).first()
        return kind, r.n, r.acc

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            rows = list(pool.map(evaluate, TREE_MODELS))
    finally:
        train.unpersist()
    return spark.createDataFrame(rows, "model string, n_test bigint, accuracy double")
