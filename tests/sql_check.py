"""Compare a Spark result with expected results written as DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(base_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(base_dir, f)}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    return v


def normalized(rows, digits: int = 9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same(spark_df, con, sql: str, digits: int = 9, ordered: bool = False):
    got_rows = [tuple(r) for r in spark_df.collect()]
    want_rows = con.execute(sql).fetchall()
    cols = con.execute(sql).description
    assert [c[0] for c in cols] == spark_df.columns, (spark_df.columns, [c[0] for c in cols])
    if ordered:
        g = [tuple(_norm(v, digits) for v in r) for r in got_rows]
        w = [tuple(_norm(v, digits) for v in r) for r in want_rows]
        assert g == w
        return
    g, w = normalized(got_rows, digits), normalized(want_rows, digits)
    assert len(g) == len(w), (len(g), len(w))
    diff = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diff, diff[:5]
