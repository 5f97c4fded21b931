"""Model training and scoring with Spark MLlib.

Training is distributed by MLlib: least squares aggregates the normal
equations in one pass, logistic regression and k-means run one tree
aggregate per iteration, and tree learners aggregate split statistics per
level. Fitted models are small and are applied row by row. Every estimator
that draws random numbers gets an explicit seed, because the default one is
derived from the process and would change between runs.

Model parameters come back as small DataFrames (one row per term, feature
or centre coordinate), built from the model held by the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.operators.features import vector_values

SEED = 42


def least_squares(features: str = "features", label: str = "label") -> LinearRegression:
    """Ordinary least squares with an intercept and no penalty.

    Up to 4,096 features this solves the normal equations, aggregated in one
    pass. Where features are not independent the solver iterates, with a
    tolerance tight enough to reach the minimum.
    """
    return LinearRegression(featuresCol=features, labelCol=label, regParam=0.0, elasticNetParam=0.0, maxIter=5000, tol=1e-12)


def fit_least_squares(train: DataFrame, features: str = "features", label: str = "label"):
    """Fit ``least_squares`` on ``train``."""
    return least_squares(features, label).fit(train)


def logistic(
    features: str = "features", label: str = "label", max_iter: int = 500, tol: float = 1e-10
) -> LogisticRegression:
    """Unpenalised binary logistic regression, threshold 0.5.

    The default tolerance is tight because the unpenalised optimum is the
    maximum-likelihood estimate, which is what the coefficients report; wide
    sparse inputs that only need predictions can pass a looser one.
    """
    return LogisticRegression(
        featuresCol=features, labelCol=label, regParam=0.0, elasticNetParam=0.0, maxIter=max_iter, tol=tol,
        threshold=0.5,
    )


def fit_logistic(
    train: DataFrame, features: str = "features", label: str = "label", max_iter: int = 500, tol: float = 1e-10
):
    """Fit ``logistic`` on ``train``."""
    return logistic(features, label, max_iter, tol).fit(train)


def tree_classifier(kind: str, features: str = "features", label: str = "label", seed: int = SEED):
    """Decision tree (Gini), random forest of 150 trees, or 20 boosted rounds; depth 5, 32 bins."""
    common = dict(featuresCol=features, labelCol=label, maxDepth=5, maxBins=32, seed=seed)
    if kind == "decision_tree":
        return DecisionTreeClassifier(impurity="gini", **common)
    if kind == "random_forest":
        return RandomForestClassifier(numTrees=150, impurity="gini", **common)
    if kind == "gbt":
        return GBTClassifier(maxIter=20, stepSize=0.1, lossType="logistic", **common)
    raise ValueError(f"unknown tree model {kind!r}")


def tree_regressor(kind: str, features: str = "features", label: str = "label", seed: int = SEED):
    """Variance-split tree, forest of 20 trees, or 20 boosted rounds with squared loss; depth 5."""
    common = dict(featuresCol=features, labelCol=label, maxDepth=5, maxBins=32, seed=seed)
    if kind == "decision_tree":
        return DecisionTreeRegressor(impurity="variance", **common)
    if kind == "random_forest":
        return RandomForestRegressor(numTrees=20, impurity="variance", **common)
    if kind == "gbt":
        return GBTRegressor(maxIter=20, stepSize=0.1, lossType="squared", **common)
    raise ValueError(f"unknown tree model {kind!r}")


def fit_kmeans(df: DataFrame, features: str = "features", k: int = 3, seed: int = 1, max_iter: int = 20):
    """Euclidean k-means (k-means|| start)."""
    return KMeans(featuresCol=features, k=k, seed=seed, maxIter=max_iter).fit(df)


def coefficient_table(spark: SparkSession, model, names: Sequence[str]) -> DataFrame:
    """(term, coefficient) rows: the intercept, then one per feature name."""
    coefs = [float(x) for x in model.coefficients.toArray()]
    rows = [("intercept", float(model.intercept))] + list(zip(names, coefs))
    return spark.createDataFrame(rows, "term string, coefficient double")


def importance_table(spark: SparkSession, model, names: Sequence[str]) -> DataFrame:
    """(feature, importance) rows; importances are normalised to sum to 1."""
    imp = [float(x) for x in model.featureImportances.toArray()]
    return spark.createDataFrame(list(zip(names, imp)), "feature string, importance double")


def centre_table(spark: SparkSession, model, names: Sequence[str]) -> DataFrame:
    """(cluster, feature, value) rows of the fitted centres."""
    rows = [(i, n, float(v)) for i, c in enumerate(model.clusterCenters()) for n, v in zip(names, c)]
    return spark.createDataFrame(rows, "cluster int, feature string, value double")


def positive_probability(c: str = "probability") -> Column:
    """Probability of class 1 from a probability vector."""
    return vector_values(c)[1]


def nearest_centre(df: DataFrame, model, features: str, cluster: str = "cluster", distance: str = "distance") -> DataFrame:
    """Assign each row its nearest centre (lowest index on ties) and the distance.

    The centres are k small literals; distances are array expressions
    evaluated in the JVM.
    """
    centres = [[float(v) for v in c] for c in model.clusterCenters()]
    x = vector_values(features)
    dists = [
        F.sqrt(
            F.aggregate(
                F.zip_with(x, F.array(*[F.lit(v) for v in c]), lambda a, b: (a - b) * (a - b)),
                F.lit(0.0),
                lambda acc, v: acc + v,
            )
        )
        for c in centres
    ]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    which = None
    for i, d in reversed(list(enumerate(dists))):
        which = F.when(d == best, F.lit(i)) if which is None else F.when(d == best, F.lit(i)).otherwise(which)
    return df.withColumn(distance, best).withColumn(cluster, which.cast("int"))
