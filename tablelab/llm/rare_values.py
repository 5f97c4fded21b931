"""Finding rows of a large table that may belong together, through the values that fewest of them hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tied_by_rare_values(lists: DataFrame) -> DataFrame:
    """Ties (``a``, ``b``) that connect all nodes which share enough values.

    ``lists`` has a row for each ``node`` and ``value``. Nodes are compared within
    a ``band``, and ``least`` is how many values a node shares there with any that
    belongs to it. Of its values in order of their holders, counted over the whole
    table, a node then shares one among all but the last ``least - 1``, and only
    these are looked up: those of much-copied passages are seldom among them.
    """
    holders = Window.partitionBy("value")
    shared = lists.select(
        "*", F.min("node").over(holders).alias("first"), F.max("node").over(holders).alias("last"), F.count(F.lit(1)).over(holders).alias("holders")
    ).where("first != last")
    held = shared.groupBy("node", "band", "least").agg(F.sort_array(F.collect_set(F.struct("holders", "value", "first"))).alias("held"))
    # Values that no other node holds come first in that order and take up places.
    places = F.greatest(F.lit(0), F.size("held") - F.col("least") + 1).cast("int")
    first = F.explode(F.array_distinct(F.slice("held", F.lit(1), places)["first"]))
    return held.select(F.col("node").alias("a"), first.alias("b")).where("a != b").distinct()
