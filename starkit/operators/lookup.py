"""Joins against code tables with a proven size bound.

Code tables (channels, statuses, plans, frequencies) are tiny, but nothing stops
a bad extract from making them large.  ``bounded_broadcast`` counts at most
``max_rows + 1`` rows of the lookup; within the bound the lookup is broadcast,
beyond it the join is left to Spark (sort-merge join, adaptive re-planning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_LOOKUP_ROWS = 100_000


def fits(df: DataFrame, max_rows: int = DEFAULT_MAX_LOOKUP_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_LOOKUP_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its row count is within ``max_rows``."""
    return F.broadcast(df) if fits(df, max_rows) else df
