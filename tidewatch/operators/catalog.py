"""Size checks for the small side of a join or an attached catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest catalog shipped whole to every task (as a broadcast or a scalar
# array).  The monitoring catalog holds 150 sites and the product list 4
# rows; anything beyond this takes the shuffle path instead.
MAX_BROADCAST_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most that many)."""
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven small."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
