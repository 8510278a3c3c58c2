"""Reports about the extracts' headers and typed columns.

Header reports read only the Parquet footers (no data scan).  The typed profile
computes every column's NULL count for one source in a single aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.sources.specs import SOURCE_NAMES, SOURCE_SPECS
from starkit.sources.tables import load_raw
from starkit.sources.typing import alias_source, normalized_names, type_source


def normalize_column_names(spark: SparkSession, root: str, names=SOURCE_NAMES) -> DataFrame:
    """table_name, column_ordinal, raw_name, normalized_name for every source column.

    Two columns of one table with the same normalised name fail the job.
    """
    rows = []
    for table in names:
        raw = load_raw(spark, root, table).columns
        for ordinal, (col, name) in enumerate(zip(raw, normalized_names(raw)), start=1):
            rows.append((table, ordinal, col, name))
    return spark.createDataFrame(
        rows, "table_name string, column_ordinal int, raw_name string, normalized_name string")


ALIASED_SOURCES = ("plan_catalog", "plan_payment_frequency", "channel_code", "status_code")


def resolve_column_aliases(spark: SparkSession, root: str, names=ALIASED_SOURCES) -> DataFrame:
    """table_name, canonical_name, source_name, renamed for each table with a code alias list."""
    rows = []
    for table in names:
        spec = SOURCE_SPECS[table]
        columns = normalized_names(load_raw(spark, root, table).columns)
        source = alias_source(columns, spec.canonical, spec.aliases)
        rows.append((table, spec.canonical, source, source is not None and source != spec.canonical))
    return spark.createDataFrame(
        rows, "table_name string, canonical_name string, source_name string, renamed boolean")


def profile(df: DataFrame, source: str) -> DataFrame:
    """source, column_name, data_type, row_count, null_count for every column, in one pass."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n{i}") for i, f in enumerate(fields)])
    stack = ", ".join(f"'{f.name}', '{f.dataType.simpleString()}', n{i}" for i, f in enumerate(fields))
    return wide.selectExpr(
        f"'{source}' as source", "__rows as row_count",
        f"stack({len(fields)}, {stack}) as (column_name, data_type, null_count)",
    ).select("source", "column_name", "data_type", F.col("row_count").cast("bigint"),
             F.col("null_count").cast("bigint"))


def typed_source_profile(spark: SparkSession, root: str, names=SOURCE_NAMES) -> DataFrame:
    """Type the extracts and profile every typed column."""
    parts = [profile(type_source(load_raw(spark, root, n), SOURCE_SPECS[n]), n) for n in names]
    return reduce(DataFrame.unionByName, parts)
