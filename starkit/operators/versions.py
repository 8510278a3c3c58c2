"""Versioned rows: latest version per key, exact copies and differing versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key, order_col: str) -> DataFrame:
    """One row per non-NULL ``key`` (a column or list of columns): the row with the
    greatest ``order_col``.

    Rows equal in ``key`` and ``order_col`` must be copies of each other.  Each
    partition keeps only its own latest row of a key before the shuffle, and columns
    that the caller does not use are never read.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc_nulls_last(order_col)))
    return df.dropna(subset=keys).withColumn("__rank", rank).where("__rank = 1").drop("__rank")


def copy_groups(df: DataFrame) -> DataFrame:
    """Groups of exactly alike rows (all columns equal, NULLs equal) with their size."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def dedupe_by_key(df: DataFrame, keys, order_by) -> DataFrame:
    """Keep the first row per key under ``order_by`` (columns or Column expressions).

    A window ranks the rows of each key; use ``latest_versions`` when the choice is
    "greatest value of one column", which combines map-side instead.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("__rank", rank).where(F.col("__rank") == 1).drop("__rank")
