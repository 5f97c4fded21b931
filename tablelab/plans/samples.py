"""Ready-made sparse feature vectors: least squares and logistic regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.keys import is_train
from tablelab.operators.features import sparse_vector
from tablelab.operators.metrics import correct_counts, regression_summary
from tablelab.operators.models import fit_least_squares, fit_logistic
from tablelab.sources.tables import read_table

N_SLOTS = 692


def sample_vectors(spark: SparkSession, base_dir: str, label: str) -> DataFrame:
    """(sample_id, features, label): 692-slot sparse vectors, built in the JVM."""
    df = read_table(spark, base_dir, "sparse_samples")
    return df.select(
        "sample_id", sparse_vector("indices", "vals", N_SLOTS).alias("features"), F.col(label).alias("label")
    )


def vector_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least squares on the sparse vectors; n, R², RMSE, MSE on train and test."""
    ex = sample_vectors(spark, base_dir, "target")
    train, test = ex.where(is_train("sample_id")), ex.where(~is_train("sample_id"))
    model = fit_least_squares(train)
    parts = [
        regression_summary(model.transform(d)).select(F.lit(name).alias("dataset"), "n", "r2", "rmse", "mse")
        for name, d in (("train", train), ("test", test))
    ]
    return parts[0].unionByName(parts[1])


def vector_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic regression on the sparse vectors; right and wrong held-out counts."""
    ex = sample_vectors(spark, base_dir, "outcome")
    model = fit_logistic(ex.where(is_train("sample_id")), max_iter=100, tol=1e-6)
    return correct_counts(model.transform(ex.where(~is_train("sample_id"))))
