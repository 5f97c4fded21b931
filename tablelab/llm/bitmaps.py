"""Telling all tasks which rows of a large table are meant, by one bit for each, so that the rows stay where they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.llm.arrow_rows import unused_name

#: Bits of one block, in powers of two.
_BLOCK = 15


def with_places(rows: DataFrame, place: Column, places: DataFrame, kept: bool) -> DataFrame:
    """``rows`` whose ``place`` is in the only column of ``places`` if ``kept``, else all others."""
    block, bits = unused_name(rows, "block"), unused_name(rows, "bits")
    known, within = places[places.columns[0]], F.lit((1 << _BLOCK) - 1)
    maps = places.groupBy(F.shiftright(known, _BLOCK).alias(block)).agg(F.bitmap_construct_agg(known.bitwiseAND(within)).alias(bits))
    at = place.bitwiseAND(within).cast("int")
    byte = F.conv(F.hex(F.substring(bits, F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, at.bitwiseAND(F.lit(7))) == 1, F.lit(False))
    joined = rows.join(F.broadcast(maps), F.shiftright(place, _BLOCK) == maps[block], "left")
    return joined.where(marked if kept else ~marked).select(*[rows[c] for c in rows.columns])


def likely_members(rows: DataFrame, key: str, members: DataFrame, most_blocks: int = 4096) -> DataFrame:
    """``rows`` whose ``key`` is in the only column of ``members``, and a small part of the others.

    A join with ``members`` gives the same as before, but hardly any row is
    shuffled in vain. Keys are hashed to 16 bits each or more, up to 16 MB in all.
    """
    bits = min(most_blocks, 1 + (members.count() >> (_BLOCK - 4))) << _BLOCK
    places = members.select(F.pmod(F.xxhash64(members[members.columns[0]]), F.lit(bits)).alias("place"))
    return with_places(rows, F.pmod(F.xxhash64(rows[key]), F.lit(bits)), places, kept=True)
