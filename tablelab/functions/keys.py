"""Stable train/test assignment by key.

``randomSplit`` draws per partition, so the same seed picks other rows once
the input is repartitioned. Hashing the key instead makes the split a pure
function of (seed, key): the first eight hex digits of MD5 of the text
``"<seed>:<key>"`` read as an unsigned integer, modulo 100, below the train
percent means training. It needs no shuffle and gives the same answer on any
cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_bucket(key: Column | str, seed: int = 42) -> Column:
    """Bucket 0-99 of ``key`` under ``seed``."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(100))


def is_train(key: Column | str, seed: int = 42, train_percent: int = 70) -> Column:
    """True for rows that belong to the training part."""
    return split_bucket(key, seed) < F.lit(train_percent)


def split_label(key: Column | str, seed: int = 42, train_percent: int = 70) -> Column:
    """``'train'`` or ``'test'`` for each key."""
    return F.when(is_train(key, seed, train_percent), F.lit("train")).otherwise(F.lit("test"))


def train_test(df: DataFrame, key: str, seed: int = 42, train_percent: int = 70) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (train, test) by its key column."""
    flag = is_train(key, seed, train_percent)
    return df.where(flag), df.where(~flag)


def split_sql(key_sql: str, seed: int = 42, train_percent: int = 70) -> str:
    """DuckDB text of the train test, for expected-result SQL."""
    return (
        f"(CAST(('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 8)) AS BIGINT) % 100"
        f" < {train_percent})"
    )
