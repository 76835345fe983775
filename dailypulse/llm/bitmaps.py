"""Hashed bitmaps, which rule out most rows that a join would not match before they are shuffled.

A bitmap has one bit for each range of hashes.  It never misses a hash that it was made of,
and the more hashes it holds, the more others it lets through, so an exact join has to follow.
Its size is fixed, so it can be broadcast however large the table behind it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2 ** 28 bits take 32 MB.
SIZE = 28
# The built-in bitmaps have 2 ** 15 bits, here read as 512 words of 64.
CELL = 15
WORDS = 512


def place(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - SIZE)


def bit(value: Column) -> Column:
    return place(value).bitwiseAND(F.lit(2**CELL - 1))


def bitmap_of(hashes: DataFrame, name: str) -> DataFrame:
    """The bitmap of the 64-bit hashes in column ``name``, as rows of ``cell`` and ``words``."""
    value = F.col(name)
    word = F.transform(
        F.sequence(F.lit(0), F.lit(WORDS - 1)),
        lambda k: F.conv(F.hex(F.substr("bitmap", k * 8 + 1, F.lit(8))), 16, -10).cast("bigint"),
    )
    cells = hashes.groupBy(F.shiftright(place(value), CELL).alias("cell")).agg(F.bitmap_construct_agg(bit(value)).alias("bitmap"))
    return cells.select("cell", word.alias("words"))


def may_match(rows: DataFrame, bitmap: DataFrame, name: str) -> DataFrame:
    """The ``rows`` whose hash in column ``name`` may be one of those that ``bitmap`` was made of."""
    value = F.col(name)
    # Words are read with their first byte on top, while bits count up from the first byte's lowest.
    here = F.getbit(F.get("words", F.shiftright(bit(value), 6).cast("int")), bit(value).bitwiseAND(F.lit(63)).bitwiseXOR(F.lit(56)).cast("int"))
    return rows.join(F.broadcast(bitmap), (F.shiftright(place(value), CELL) == F.col("cell")) & (here == 1)).select(*(rows[c] for c in rows.columns))
