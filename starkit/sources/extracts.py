"""Loading extracts delivered as folders of headed CSV files.

Every field is read as text, put under the name that its own file's header gives
it, and typed by the same source specs as the Parquet extracts.  Empty fields
read as NULL, which types exactly as a NULL in the Parquet extract.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starkit.operators.fingerprint import same_rows
from starkit.plans.model import session_fact_columns
from starkit.sources.files import header_names, read_csv, text_schema
from starkit.sources.specs import SOURCE_NAMES, SOURCE_SPECS
from starkit.sources.tables import load_typed
from starkit.sources.typing import SchemaError, alias_source, normalized_names, type_source


class MissingSource(FileNotFoundError):
    """A source folder is absent or holds no header."""


def csv_headers(spark: SparkSession, folder: str, readers: int = 32) -> dict[tuple[str, ...], list[str]]:
    """The different headers of a folder's CSV files, each with its files.  Reads one record of each file."""
    try:
        files = [unquote(file) for file in spark.read.text(folder).inputFiles()]
    except AnalysisException as error:
        raise MissingSource(f"no CSV files found in {folder}") from error
    found: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(max_workers=readers) as pool:
        for file, names in zip(files, pool.map(lambda file: header_names(spark, file), files)):
            if names:  # an empty file has no header and no rows
                found.setdefault(tuple(names), []).append(file)
    return found


def read_csv_extract(spark: SparkSession, folder: str) -> DataFrame:
    """A CSV extract folder with every column as text, under the names in the headers.

    Files may list their columns in different order: those with the same header are read together.
    A file with other columns, or a row with more or fewer fields than columns, is an error.
    """
    headers = csv_headers(spark, folder)
    if not headers:
        raise MissingSource(f"no CSV files found in {folder}")
    first = next(iter(headers))
    for names, files in headers.items():
        if sorted(names) != sorted(first):
            raise ValueError(f"{files[0]} has the columns {list(names)}, other files have {list(first)}")
    # All fields are parsed whatever is selected, so that rows of another length are always found.
    parts = [read_csv(spark, files, text_schema(names), columnPruning=False).select(*(f"`{name}`" for name in first))
             for names, files in headers.items()]
    return reduce(DataFrame.unionByName, parts)


def typed_csv_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return type_source(read_csv_extract(spark, folder), SOURCE_SPECS[name])


def csv_sources(spark: SparkSession, csv_root: str) -> dict[str, DataFrame]:
    """All nine extracts, typed, from one folder of CSV files each."""
    return {name: typed_csv_extract(spark, os.path.join(csv_root, name), name) for name in SOURCE_NAMES}


def session_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Session exports from CSV files, typed as the session fact plus extracted_at."""
    typed = typed_csv_extract(spark, folder, "user_play_session")
    return typed.select(*session_fact_columns(typed, keep_extracted_at=True))


def load_csv_sources(spark: SparkSession, csv_root: str, parquet_root: str, names=SOURCE_NAMES) -> DataFrame:
    """Load each ``<csv_root>/<source>`` folder, check it against the spec and against
    the same source typed from Parquet: source, rows_read, columns, missing_required,
    matches_table."""
    rows = []
    for name in names:
        spec = SOURCE_SPECS[name]
        folder = os.path.join(csv_root, name)
        raw = read_csv_extract(spark, folder)
        columns = normalized_names(raw.columns)
        source = alias_source(columns, spec.canonical, spec.aliases)
        renamed = [spec.canonical if c == source else c for c in columns]
        missing = [c for c in spec.required if c not in renamed]
        if missing:
            raise SchemaError(f"source {name!r} lacks required columns {missing}")
        typed = type_source(raw, spec)
        reference = load_typed(spark, parquet_root, name).select(*typed.columns)
        rows.append((name, raw.count(), len(renamed), len(missing), same_rows(typed, reference)))
    return spark.createDataFrame(
        rows, "source string, rows_read bigint, columns int, missing_required int, matches_table boolean")

