"""Numeric column expressions that stay inside whole-stage code generation.

``round_half_up`` rounds the *exact binary value* of a double, half away
from zero. Spark's ``round`` rounds the shortest decimal text of the double
(2.675 becomes 2.68 although the stored value is 2.67499999...), and
``format_number`` rounds half to even (0.125 becomes 0.12). Neither is what
a price report wants, so the exact rule is built from plain double
arithmetic: the product ``x * 10^d`` is computed together with its exact
rounding error (Dekker's two-product), which decides the only ambiguous
case, a product that lands exactly on ``k + 0.5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^27 + 1, the Veltkamp splitting constant for IEEE doubles.
_SPLITTER = 134217729.0


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals, half away from zero, exactly.

    Null stays null and NaN stays NaN. The result is the double nearest to
    the rounded decimal.
    """
    if not 0 <= digits <= 8:
        raise ValueError("digits must be between 0 and 8")
    x = _as_col(c).cast("double")
    scale = F.lit(float(10**digits))
    a = F.abs(x)
    big = a * F.lit(_SPLITTER)
    hi = big - (big - a)
    lo = a - hi
    p = a * scale
    err = (hi * scale - p) + lo * scale
    frac = p % F.lit(1.0)
    whole = p - frac
    up = (frac > F.lit(0.5)) | ((frac == F.lit(0.5)) & (err >= F.lit(0.0)))
    r = (whole + F.when(up, F.lit(1.0)).otherwise(F.lit(0.0))) / scale
    return F.when(x < F.lit(0.0), -r).otherwise(r)


def format_fixed(c: Column | str, digits: int = 2) -> Column:
    """Text with ``digits`` decimals and comma thousands separators, half up."""
    return F.format_number(round_half_up(c, digits), digits)


def half_up_sql(expr: str, digits: int = 2) -> str:
    """The same rounding as SQL text for DuckDB (used by expected-result SQL)."""
    s = f"{float(10 ** digits)!r}"
    x = f"CAST({expr} AS DOUBLE)"
    a = f"abs({x})"
    big = f"({a} * {_SPLITTER!r})"
    hi = f"({big} - ({big} - {a}))"
    lo = f"({a} - {hi})"
    p = f"({a} * {s})"
    err = f"(({hi} * {s} - {p}) + {lo} * {s})"
    frac = f"({p} % 1.0)"
    up = f"(CASE WHEN {frac} > 0.5 OR ({frac} = 0.5 AND {err} >= 0.0) THEN 1.0 ELSE 0.0 END)"
    r = f"((({p} - {frac}) + {up}) / {s})"
    return f"(CASE WHEN {x} < 0.0 THEN -{r} ELSE {r} END)"


def pearson(a: Column | str, b: Column | str) -> Column:
    """Pearson correlation over rows where both are present.

    Null for fewer than two such rows or a constant column, where Spark's
    ``corr`` under ANSI rules would raise on the zero divisor.
    """
    a, b = _as_col(a), _as_col(b)
    both = a.isNotNull() & b.isNotNull()
    x = F.when(both, a)
    y = F.when(both, b)
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
