"""Consecutive rows within a key, without routing a whole key to one task.

A window partitioned by the key sends every row of a key to one task, so one
key holding a third of the table would stall the job.  Here each key is cut into
calendar days of its order column.  Pairs are formed inside each (key, day)
piece, and the last row of a piece is linked to the first row of the key's next
piece through a small table with one row per piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(df: DataFrame, key: str, order_cols: list[str], value: str) -> DataFrame:
    """Rows (key, previous value, value) for each pair of consecutive rows of a key,
    rows ordered by ``order_cols``, which must order the rows of a key strictly and
    begin with a date or timestamp that is never NULL."""
    cut = df.select(key, *order_cols, value) if value not in order_cols else df.select(key, *order_cols)
    cut = cut.withColumn("__day", F.to_date(order_cols[0]))
    in_piece = Window.partitionBy(key, "__day").orderBy(*order_cols)
    inner = cut.select(key, F.lag(value).over(in_piece).alias(f"prev_{value}"), value,
                       F.row_number().over(in_piece).alias("__pos")).where("__pos > 1").drop("__pos")
    order = F.struct(*order_cols)
    pieces = cut.groupBy(key, "__day").agg(F.min_by(value, order).alias("__first"), F.max_by(value, order).alias("__last"))
    # One row per key and day, so a key's window is bounded by the calendar.
    across = Window.partitionBy(key).orderBy("__day")
    linked = pieces.select(key, F.lag("__last").over(across).alias(f"prev_{value}"), F.col("__first").alias(value),
                           F.row_number().over(across).alias("__pos")).where("__pos > 1").drop("__pos")
    return inner.unionByName(linked)
