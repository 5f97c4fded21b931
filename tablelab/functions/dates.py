"""Calendar and clock parts of dates and local (zone-less) timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_parts(c: str, prefix: str = "", with_text_day: str | None = None) -> dict[str, Column]:
    """Year, month, day, hour, day of year and ISO week of column ``c``.

    ``weekofyear`` is the ISO 8601 week (Monday start, week 1 holds the first
    Thursday). With ``with_text_day`` the date is added as ``yyyy-MM-dd`` text.
    """
    ts = F.col(c)
    parts = {
        f"{prefix}year": F.year(ts),
        f"{prefix}month": F.month(ts),
        f"{prefix}day": F.dayofmonth(ts),
        f"{prefix}hour": F.hour(ts),
        f"{prefix}day_of_year": F.dayofyear(ts),
        f"{prefix}week_of_year": F.weekofyear(ts),
    }
    if with_text_day:
        parts[with_text_day] = F.date_format(ts, "yyyy-MM-dd")
    return parts
