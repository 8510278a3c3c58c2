"""Keyed tables kept as per-batch deltas and merged on read.

A batch is reduced to its latest row per key and written to its own folder
``<table>/batch_id=<id>``, overwriting, so applying a batch again (a retry, a
replayed stream batch) leaves the table unchanged.  Reading reduces all deltas
to the latest row per key; ``compact`` writes that state as the single base
delta of a new table, which later batches extend and which reads cheaply.
Because "latest by order column" is associative and commutative, the state
after a set of batches does not depend on the order they arrived in, and late
rows with an older order value never overwrite newer ones.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkit.operators.versions import latest_versions
from starkit.sources.files import BATCH_COLUMN


def delta_path(table_path: str, batch_id) -> str:
    return os.path.join(table_path, f"{BATCH_COLUMN}={batch_id}")


def write_delta(df: DataFrame, table_path: str, batch_id, key, order_col: str) -> None:
    """Merge one batch: its latest row per key becomes the batch's delta."""
    latest_versions(df, key, order_col).write.mode("overwrite").parquet(delta_path(table_path, batch_id))


def read_current(spark: SparkSession, table_path: str, key, order_col: str) -> DataFrame:
    """The table's current state: the latest row per key over all deltas."""
    deltas = spark.read.parquet(table_path)
    return latest_versions(deltas.drop(BATCH_COLUMN), key, order_col)


def compact(spark: SparkSession, table_path: str, new_table_path: str, key, order_col: str) -> str:
    """Write the current state of a table as the base delta of ``new_table_path``.

    Later batches go to the new table; the old one is left in place for its
    owner to retire.  Returns the new path.
    """
    read_current(spark, table_path, key, order_col).write.mode("overwrite").parquet(
        delta_path(new_table_path, "base"))
    return new_table_path


# --- Tables in buckets --------------------------------------------------------------
# Every delta is stored in the same buckets of the key, so all versions of a row lie in buckets of one
# number, and reading the current state needs no shuffle.


def declare_bucketed(spark: SparkSession, name: str, path: str, schema: T.StructType, key: str, buckets: int | None = None) -> None:
    """Make the bucketed table at ``path`` known to this session as ``name``; it starts empty if nothing is there.

    schema includes ``batch_id``.  A later session declares the table again with the same number of
    buckets, by default the number of shuffle partitions.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` ({columns}) USING parquet "
              f"OPTIONS ('partitionOverwriteMode' = 'dynamic') PARTITIONED BY ({BATCH_COLUMN}) "
              f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{path}'")
    try:
        spark.read.schema(schema).parquet(path)
    except AnalysisException as error:  # nothing has been stored yet
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        spark.sql(f"ALTER TABLE `{name}` RECOVER PARTITIONS")


def merge_into_bucketed(batch: DataFrame, name: str, batch_id: str, key: str, order_col: str) -> None:
    """Store the latest row per key of a batch as its delta, replacing an earlier one of the same batch.

    Deltas of different batches may be stored at the same time.
    """
    rows = latest_versions(batch.drop(BATCH_COLUMN), key, order_col)
    rows.withColumn(BATCH_COLUMN, F.lit(batch_id)).write.insertInto(f"`{name}`", overwrite=True)


def read_bucketed(spark: SparkSession, name: str, key: str, order_col: str) -> DataFrame:
    """The latest row per key over all deltas, found within each bucket."""
    return latest_versions(spark.table(f"`{name}`").drop(BATCH_COLUMN), key, order_col)
