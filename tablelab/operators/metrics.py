"""Evaluation of predictions: counts, accuracy, F1, ROC AUC and regression error.

Each metric is one aggregation over a table of (label, prediction[, score])
rows, so it scales with the table and needs no driver-side arithmetic
beyond what MLlib's own evaluator does.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def correct_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per value of ``correct`` (label equals prediction)."""
    return df.groupBy((F.col(label) == F.col(prediction)).alias("correct")).agg(F.count(F.lit(1)).alias("n"))


def class_balance(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows per true class."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def per_class_accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per true class, percent of its rows predicted correctly (recall in %)."""
    hit = F.when(F.col(label) == F.col(prediction), F.lit(1.0)).otherwise(F.lit(0.0))
    return df.groupBy(label).agg((F.lit(100.0) * F.avg(hit)).alias("pct_correct"))


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of rows whose prediction equals the label."""
    hit = F.when(F.col(label) == F.col(prediction), F.lit(1.0)).otherwise(F.lit(0.0))
    return df.agg(F.avg(hit).alias("accuracy"))


def weighted_f1(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Support-weighted mean of per-class F1 over the classes present as labels.

    The confusion counts are one grouped aggregate (a row per label and
    prediction pair); the rest works on that table of at most classes² rows.
    """
    conf = df.groupBy(F.col(label).alias("l"), F.col(prediction).alias("p")).agg(F.count(F.lit(1)).alias("n"))
    support = conf.groupBy("l").agg(F.sum("n").alias("support"))
    predicted = conf.groupBy(F.col("p").alias("l")).agg(F.sum("n").alias("predicted"))
    tp = conf.where(F.col("l") == F.col("p")).select("l", F.col("n").alias("tp"))
    per = support.join(tp, "l", "left").join(predicted, "l", "left").fillna(0, ["tp", "predicted"])
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0))
    recall = F.col("tp") / F.col("support")
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(F.lit(0.0))
    per = per.withColumn("f1", f1)
    return per.agg((F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"))


def exact_auc_value(df: DataFrame, score: str, label: str = "label") -> float | None:
    """Exact ROC AUC of a continuous score, tied scores counting one half.

    MLlib's evaluator with ``numBins=0`` sorts the distinct scores across the
    cluster and integrates the full ROC curve (the trapezoids give ties one
    half, the mid-rank form). Returns None when a class is absent.
    """
    present = df.agg(
        F.count(F.when(F.col(label) == 1.0, F.lit(1))).alias("pos"),
        F.count(F.when(F.col(label) == 0.0, F.lit(1))).alias("neg"),
    ).first()
    if not present.pos or not present.neg:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(df.select(F.col(score).cast("double").alias(score), F.col(label).cast("double"))))


def area_under_roc(spark: SparkSession, df: DataFrame, score: str, label: str = "label") -> DataFrame:
    """One-row table holding the exact ROC AUC (null when a class is absent)."""
    return spark.createDataFrame([(exact_auc_value(df, score, label),)], "auc double")


def regression_summary(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n, mean squared error, its root and R² about the rows' own label mean."""
    res = F.col(label) - F.col(prediction)
    agg = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(res * res).alias("mse"),
        F.sum(res * res).alias("_sse"),
        (F.count(F.lit(1)) * F.var_pop(label)).alias("_sst"),
    )
    return agg.select(
        "n",
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2"),
        F.sqrt("mse").alias("rmse"),
        "mse",
    )
