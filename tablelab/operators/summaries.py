"""Grouped and whole-table summaries, several measures per pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def measure_summary(value: str, prefix: str = "") -> list[Column]:
    """Sum, mean, minimum and maximum of ``value``, nulls ignored."""
    v = F.col(value)
    return [
        F.sum(v).alias(f"sum_{prefix}{value}"),
        F.avg(v).alias(f"avg_{prefix}{value}"),
        F.min(v).alias(f"min_{prefix}{value}"),
        F.max(v).alias(f"max_{prefix}{value}"),
    ]


def group_summary(df: DataFrame, keys: Sequence[str], value: str, count_name: str = "n") -> DataFrame:
    """Row count plus sum, mean, minimum and maximum of ``value`` per group.

    A null key forms its own group. One partial plus final hash aggregate,
    so a skewed key is combined before the shuffle.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), *measure_summary(value))


def describe_numeric(df: DataFrame, columns: Sequence[str], name_col: str = "column_name") -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of each column.

    All statistics come from one aggregate over the table; the one-row
    result is then turned into one row per column. Values are doubles
    (``describe()`` would return strings).
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias(name_col),
                F.col(f"{c}__n").alias("n"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__stddev").alias("stddev"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in columns
        ]
    )
    return wide.select(F.inline(rows))


def count_where(predicate: Column, value: Column | None = None) -> Column:
    """Count of rows (or of non-null ``value``) meeting ``predicate``."""
    return F.count(F.when(predicate, value if value is not None else F.lit(1)))


def percent_where(predicate: Column) -> Column:
    """100 times the share of rows meeting ``predicate``, in the same pass."""
    return F.try_divide(F.lit(100.0) * count_where(predicate), F.count(F.lit(1)).cast("double"))


def profile_fields(df: DataFrame) -> DataFrame:
    """Per column: its type, how many rows hold a value, how many do not, and exactly how many values differ."""
    counts = [c for i, f in enumerate(df.columns) for c in (
        F.count(df[f]).alias(f"p{i}"), F.count_distinct(df[f]).alias(f"d{i}")
    )]
    rows = F.array(*[
        F.struct(
            F.lit(f).alias("field"), F.lit(kind).alias("type"), F.col(f"p{i}").alias("n_present"),
            (F.col("n") - F.col(f"p{i}")).alias("n_missing"), F.col(f"d{i}").alias("n_distinct"),
        )
        for i, (f, kind) in enumerate(df.dtypes)
    ])
    return df.agg(F.count(F.lit(1)).alias("n"), *counts).select(F.inline(rows))
