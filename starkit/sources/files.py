"""CSV and Parquet I/O for extracts and published tables.

CSV conventions: one header row, comma separator, double-quote quoting and
escaping, NULL as an empty field, leading and trailing spaces kept, timestamps
with microseconds.  Tables are written as part-file folders, overwriting, so a
rerun replaces the output instead of appending to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_WRITE_OPTIONS = {
    # Session text shrinks to about a fifth; readers know the files by their ending, .csv.gz.
    "compression": "gzip",
    # A file is read by one task (see read_csv), so a large table needs many files.
    "maxRecordsPerFile": "500000",
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def text_schema(columns) -> T.StructType:
    """A schema that reads every column as text."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType, **options) -> DataFrame:
    """Read a folder's CSV files, or the listed ones, with a declared schema (no inference pass).

    Quoted fields may hold line breaks, so a file is read by one task; deliver
    large tables as many files.  A row with too many or too few fields is an error.
    """
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS, **options).csv(path)


def header_names(spark: SparkSession, path: str) -> list[str]:
    """Column names in the header of a CSV folder's first file; reads one line."""
    return [c for c in spark.read.options(**CSV_READ_OPTIONS).csv(path).columns if c != BATCH_COLUMN]


def write_csv(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def write_parquet(df: DataFrame, path: str, partition_by=None) -> str:
    """Write Parquet, overwriting; ``partition_by`` lays out folders per value so
    readers filtering on those columns skip whole folders."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


# A table that grows by batches has one folder for each; the batch is no column of the table.
BATCH_COLUMN = "batch_id"


def write_batches(df: DataFrame, path: str, fmt: str = "parquet", keep_others: bool = True) -> str:
    """Write the batches that ``df`` holds, replacing those folders and, unless told otherwise, leaving others alone."""
    options = CSV_WRITE_OPTIONS if fmt == "csv" else {}
    (df.hint("rebalance", BATCH_COLUMN).write.format(fmt).mode("overwrite").options(**options)
     .option("partitionOverwriteMode", "dynamic" if keep_others else "static").partitionBy(BATCH_COLUMN).save(path))
    return path


def read_batches(spark: SparkSession, path: str, names: list[str], schema: T.StructType) -> DataFrame:
    """The named batches of a Parquet table that grows by batches; other folders are not even listed."""
    folders = [f"{path}/{BATCH_COLUMN}={name}" for name in names]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def table_location(root: str, fmt: str, name: str) -> str:
    """Where a published table lives: ``<root>/<format>/<name>``."""
    return os.path.join(root, fmt, name)


def publish(df: DataFrame, root: str, name: str, formats=("parquet", "csv")) -> dict[str, int]:
    """Write ``df`` under ``root`` in each format; returns the rows written in each, counted as they pass.

    With Parquet among the formats it is written first and the other formats
    are written from it, so the plan behind ``df`` runs once.
    """
    rows = {}
    for fmt in sorted(formats, reverse=True):
        path, seen = table_location(root, fmt, name), Observation()
        (write_parquet if fmt == "parquet" else write_csv)(df.observe(seen, F.count(F.lit(1)).alias("rows")), path)
        rows[fmt] = seen.get["rows"]
        if fmt == "parquet":
            df = df.sparkSession.read.schema(df.schema).parquet(path)
    return rows


def read_published(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
                   schema: T.StructType | None = None) -> DataFrame:
    """Read a published table back by name; CSV needs the table's schema."""
    path = table_location(root, fmt, name)
    if fmt == "parquet":
        return spark.read.parquet(path).drop(BATCH_COLUMN)
    return read_csv(spark, path, schema).drop(BATCH_COLUMN)
