"""Order-independent fingerprints for comparing tables as multisets.

A table's fingerprint is its row count and two sums of 64-bit row hashes under
different seeds, summed as exact decimals.  It is one aggregate pass with no
shuffle of the rows, where a set difference would shuffle both tables whole.
Equal multisets always give equal fingerprints; different ones collide only
with negligible probability.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEEDS = (17, 4099)
# Marks a NULL field so that (NULL, 'a') and ('a', NULL) hash differently.
NULL_MARK = "\u0000<null>"


def _row_hash(columns: list[str], seed: int) -> Column:
    fields = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(NULL_MARK)) for c in columns]
    return F.xxhash64(F.lit(seed), *fields).cast("decimal(38,0)")


def row_sums(columns: list[str]) -> list[Column]:
    """Aggregates that tell multisets of rows apart: their count and two sums of row hashes."""
    return [F.count(F.lit(1)).alias("n"), *[F.sum(_row_hash(columns, s)).alias(f"h{s}") for s in SEEDS]]


def fingerprint(df: DataFrame) -> tuple:
    return tuple(df.agg(*row_sums(df.columns)).first())


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables with the same columns hold the same rows as multisets."""
    return fingerprint(a) == fingerprint(b.select(*a.columns))
