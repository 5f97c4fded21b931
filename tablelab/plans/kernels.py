"""Grain kernels: scaling the measurements and k-means clustering."""

from __future__ import annotations

from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.operators.cleaning import dedupe
from tablelab.operators.features import assemble, standard_scale, vector_values
from tablelab.operators.models import centre_table, fit_kmeans, nearest_centre
from tablelab.sources.tables import read_table, run_folder

KERNEL_FEATURES = [
    "area", "perimeter", "compactness", "length_of_kernel", "width_of_kernel", "asymmetry_coefficient",
    "length_of_groove",
]


def scaled_kernels(spark: SparkSession, base_dir: str) -> DataFrame:
    """(kernel_id, scaled): complete, distinct kernels divided by each column's deviation."""
    df = dedupe(read_table(spark, base_dir, "kernels"), ["kernel_id"])
    df = assemble(df, KERNEL_FEATURES, "features")
    return standard_scale(df, "features", "scaled").transform(df).select("kernel_id", "scaled")


def standard_scale_kernels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each measurement over its sample deviation, not centred, under its own name."""
    arr = vector_values("scaled")
    return scaled_kernels(spark, base_dir).select(
        "kernel_id", *[arr[i].alias(c) for i, c in enumerate(KERNEL_FEATURES)]
    )


def kernel_model(spark: SparkSession, base_dir: str):
    """k-means (k=3, seed 1, 20 iterations) on the scaled kernels; with its input.

    KMeans persists its own training vectors for the iterations, so the
    input is not cached here and nothing stays cached after the fit.
    """
    scaled = scaled_kernels(spark, base_dir)
    return fit_kmeans(scaled, "scaled", k=3, seed=1, max_iter=20), scaled


def kmeans_centers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster centres in scaled units, one row per cluster and feature."""
    model, _ = kernel_model(spark, base_dir)
    return centre_table(spark, model, KERNEL_FEATURES)


def kmeans_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every kernel's nearest centre and its distance in scaled units."""
    model, scaled = kernel_model(spark, base_dir)
    return nearest_centre(scaled, model, "scaled").select("kernel_id", "cluster", "distance")


def kmeans_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows clustered and the sum of squared distances to their centres."""
    assigned = kmeans_assign(spark, base_dir)
    return assigned.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("distance") * F.col("distance")).alias("cost"))


def kernel_cluster_count(spark: SparkSession, base_dir: str, most: int = 4, tries: int = 4) -> DataFrame:
    """Cost of grouping the kernels into 1 to ``most`` clusters, the best of ``tries`` starts each."""
    scaled = scaled_kernels(spark, base_dir).persist()
    try:
        n, spread = scaled.agg(F.count(F.lit(1)), Summarizer.variance(F.col("scaled"))).first()
        # A single cluster's centre is the mean.
        costs = [float(sum(spread)) * (n - 1) if n > 1 else 0.0] + [
            min(fit_kmeans(scaled, "scaled", k=k, seed=seed, max_iter=50).summary.trainingCost for seed in range(tries))
            for k in range(2, most + 1)
        ]
    finally:
        scaled.unpersist()
    rows = [(k, n, cost, 1 - cost / costs[0] if costs[0] else 0.0) for k, cost in enumerate(costs, 1)]
    return spark.createDataFrame(rows, "k int, n_kernels long, cost double, explained double")


def kernel_clustering(spark: SparkSession, base_dir: str, report_dir: str | None = None) -> DataFrame:
    """Cluster and distance per kernel; centres and cost are written as a report."""
    model, scaled = kernel_model(spark, base_dir)
    assigned = nearest_centre(scaled, model, "scaled").select("kernel_id", "cluster", "distance")
    out = report_dir or run_folder(spark, "kernel_clustering")
    centre_table(spark, model, KERNEL_FEATURES).write.parquet(f"{out}/centres")
    assigned.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("distance") * F.col("distance")).alias("cost")
    ).write.parquet(f"{out}/cost")
    return assigned


_COMPLETE = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in KERNEL_FEATURES)
STANDARD_SCALE_KERNELS_SQL = (
    f"WITH k AS (SELECT DISTINCT * FROM kernels WHERE {_COMPLETE}), "
    "s AS (SELECT " + ", ".join(f"stddev_samp({c}) AS s_{c}" for c in KERNEL_FEATURES) + " FROM k) "
    "SELECT kernel_id, "
    + ", ".join(f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE {c} / s_{c} END AS {c}" for c in KERNEL_FEATURES)
    + " FROM k, s"
)
