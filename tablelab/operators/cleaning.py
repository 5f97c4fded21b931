"""Missing data, repeated rows and recoding.

All functions take and return DataFrames and compose with ``df.transform``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def dedupe(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Keep one row per key.

    For inputs whose repeated rows are identical copies (re-sent deliveries),
    which row survives does not matter. The shuffle is on the key, so it
    spreads evenly even when some other column is heavily skewed.
    """
    return df.dropDuplicates(list(keys))


def _is_present(df: DataFrame, c: str) -> Column:
    """Present means not null and, for floating columns, not NaN."""
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return F.col(c).isNotNull()


def drop_missing(
    df: DataFrame,
    how: str = "any",
    thresh: int | None = None,
    subset: Iterable[str] | None = None,
) -> DataFrame:
    """Drop rows with missing values, NaN counting as missing.

    ``how='any'`` drops a row with any missing value among ``subset``,
    ``how='all'`` only when all are missing; ``thresh`` keeps rows with at
    least that many present values and overrides ``how``.
    """
    cols = list(subset) if subset is not None else df.columns
    return df.dropna(how=how, thresh=thresh, subset=cols)


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls (and NaN in floating columns) with per-column constants."""
    return df.fillna(dict(values))


def present_mean(df: DataFrame, c: str) -> float | None:
    """Mean of the present values of ``c``: one scalar back to the driver."""
    x = F.when(_is_present(df, c), F.col(c).cast("double"))
    return df.agg(F.avg(x)).first()[0]


def fill_mean(df: DataFrame, c: str) -> DataFrame:
    """Replace missing values of ``c`` by the mean of its present values.

    The mean is one aggregate pass that returns a single number; the fill is
    then a plain projection. With no present value the column stays null.
    """
    m = present_mean(df, c)
    if m is None:
        return df
    filled = F.when(_is_present(df, c), F.col(c).cast("double")).otherwise(F.lit(m))
    return df.withColumn(c, filled)


def recode(df: DataFrame, c: str, mapping: Mapping[str, float], out: str | None = None) -> DataFrame:
    """Map whole-cell values of one column to numbers; others become null.

    Only ``c`` is touched, so text elsewhere that happens to contain a key
    stays as it is.
    """
    expr = None
    for k, v in mapping.items():
        expr = (F.when if expr is None else expr.when)(F.col(c) == F.lit(k), F.lit(float(v)))
    return df.withColumn(out or c, expr)
