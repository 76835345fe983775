"""Joins against a small side, broadcast only when its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a side may hold to be broadcast; a few million keys of a few columns.
BROADCAST_ROWS = 2_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows; counts at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``big.join(small)``, with ``small`` broadcast when it passes the size check.

    Beyond the limit it is an ordinary shuffle join, which adaptive execution
    may still turn into a broadcast once it sees the real sizes.
    """
    side = F.broadcast(small) if is_small(small, max_rows) else small
    return big.join(side, on, how)


def join_bounded(big: DataFrame, small: DataFrame, on, rows_at_most: int, how: str = "inner",
                 max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Like ``join_small`` when the caller already knows a bound on ``small``'s rows."""
    side = F.broadcast(small) if rows_at_most <= max_rows else small
    return big.join(side, on, how)
