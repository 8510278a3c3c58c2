"""Publishing job results and reading them back.

Jobs write their outputs into a run folder below the shared checkpoint folder
(or a folder the caller names) and return the rows read back from storage, which
also cuts the lineage of the returned DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkit.session import run_folder
from starkit.sources.files import publish, read_published


def output_folder(spark: SparkSession, output_root: str | None, label: str = "warehouse") -> str:
    return output_root or run_folder(spark, label)


def publish_table(spark: SparkSession, df: DataFrame, name: str, output_root: str | None = None,
                  formats=("parquet", "csv")) -> DataFrame:
    """Write ``df`` as table ``name`` in each format and return it read back.

    Parquet is read back when written; a CSV-only table is read back with the
    schema of ``df``.
    """
    root = output_folder(spark, output_root)
    publish(df, root, name, formats)
    fmt = "parquet" if "parquet" in formats else formats[0]
    return read_published(spark, root, name, fmt, schema=df.schema)
