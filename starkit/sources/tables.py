"""Reading the extracts stored as one Parquet dataset per source."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from starkit.sources.specs import SOURCE_NAMES, SOURCE_SPECS
from starkit.sources.typing import type_source


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def load_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The raw extract ``name`` under ``root``, as stored."""
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt to all cores if its files have too few parts for them; larger inputs stay as they are.

    Worth it before costly row work, such as typing many columns of a table that lies in one small file.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def load_typed(spark: SparkSession, root: str, name: str, fallback: str = "value") -> DataFrame:
    """The extract ``name`` typed by its source spec; columns that a job does not use cost nothing."""
    return type_source(load_raw(spark, root, name), SOURCE_SPECS[name], fallback)


def typed_sources(spark: SparkSession, root: str, names=SOURCE_NAMES) -> dict[str, DataFrame]:
    """All (or the named) extracts, typed.  Nothing is read until an action runs; Spark analyses them side by side."""
    with ThreadPoolExecutor() as pool:
        return dict(zip(names, pool.map(lambda name: load_typed(spark, root, name), names)))
