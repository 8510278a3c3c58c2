"""The full warehouse run and the jobs that check what it published.

``build_warehouse`` reads the nine extracts, types them, publishes the nine
model tables (Parquet and CSV), reads them back from Parquet (so later steps
scan compact columnar files instead of re-typing raw text), runs the 23
quality checks, computes the insights and the year's revenue, and publishes the
rest.  Every write overwrites, so a rerun after a stop replaces each output
whole.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkit.operators.quality import DateOrder, ForeignKey, NotNull, failing, run_checks
from starkit.operators.fingerprint import fingerprint
from starkit.operators.relational import orphan_row_count
from starkit.plans.insights import count_plan_adoption, count_sessions_by_channel
from starkit.plans.lookups import plan_lookup
from starkit.plans.model import MODEL_TABLES, build_dim_user, build_fact_play_session, build_model, model_table
from starkit.plans.publishing import output_folder, publish_table
from starkit.plans.revenue import DEFAULT_YEAR, priced_periods, revenue_sum
from starkit.sources.extracts import csv_sources
from starkit.sources.files import (
    BATCH_COLUMN,
    header_names,
    publish,
    read_csv,
    read_published,
    table_location,
    text_schema,
    write_csv,
    write_parquet,
)
from starkit.sources.reference_sql import with_typed
from starkit.sources.specs import SOURCE_SPECS
from starkit.sources.tables import load_raw, spread, typed_sources
from starkit.sources.typing import type_source

LOG = logging.getLogger(__name__)

# The warehouse's 23 quality checks, in report order.
DQ_CHECKS = [
    NotNull("dim_user", "user_id"),
    NotNull("dim_user_registration", "user_registration_id"),
    NotNull("dim_user_registration", "user_id"),
    NotNull("dim_plan", "plan_id"),
    NotNull("dim_plan", "payment_frequency_code"),
    NotNull("dim_payment_frequency", "payment_frequency_code"),
    NotNull("dim_channel", "channel_code"),
    NotNull("dim_status", "status_code"),
    NotNull("fact_play_session", "play_session_id"),
    NotNull("fact_play_session", "user_id"),
    NotNull("fact_play_session", "channel_code"),
    NotNull("fact_play_session", "status_code"),
    NotNull("fact_user_plan", "user_registration_id"),
    NotNull("fact_user_plan", "plan_id"),
    NotNull("fact_payment_detail", "payment_detail_id"),
    ForeignKey("fact_play_session", "user_id", "dim_user", "user_id"),
    ForeignKey("fact_play_session", "channel_code", "dim_channel", "channel_code"),
    ForeignKey("fact_play_session", "status_code", "dim_status", "status_code"),
    ForeignKey("fact_user_plan", "plan_id", "dim_plan", "plan_id"),
    ForeignKey("fact_user_plan", "user_registration_id", "dim_user_registration", "user_registration_id"),
    ForeignKey("fact_user_plan", "payment_detail_id", "fact_payment_detail", "payment_detail_id"),
    DateOrder("fact_user_plan", "start_date", "end_date"),
    DateOrder("fact_play_session", "start_datetime", "end_datetime"),
]

INSIGHT_TABLES = ("insight_sessions_by_channel", "insight_plan_adoption")
PUBLISHED_TABLES = (*MODEL_TABLES, "dq_results")

# Columns each published output must have.
REQUIRED_COLUMNS = {
    "dim_user": ("user_id", "ip_address", "social_media_handle", "email"),
    "dim_user_registration": ("user_registration_id", "user_id", "username", "email",
                              "first_name", "last_name"),
    "dim_payment_frequency": ("payment_frequency_code", "english_description", "french_description"),
    "dim_plan": ("plan_id", "payment_frequency_code", "cost_amount", "english_description",
                 "french_description"),
    "dim_channel": ("channel_code", "english_description", "french_description"),
    "dim_status": ("status_code", "english_description", "french_description"),
    "fact_play_session": ("play_session_id", "user_id", "start_datetime", "end_datetime",
                          "channel_code", "status_code", "total_score", "duration_seconds"),
    "fact_user_plan": ("user_registration_id", "payment_detail_id", "plan_id", "start_date", "end_date"),
    "fact_payment_detail": ("payment_detail_id", "payment_method_code", "payment_method_value",
                            "payment_method_expiry"),
    "dq_results": ("check", "status", "detail"),
    "insight_sessions_by_channel": ("channel_group", "session_count"),
    "insight_plan_adoption": ("billing_type", "unique_users"),
}

INSIGHT_SCHEMAS = {
    "insight_sessions_by_channel": T.StructType([T.StructField("channel_group", T.StringType()),
                                                 T.StructField("session_count", T.LongType())]),
    "insight_plan_adoption": T.StructType([T.StructField("billing_type", T.StringType()),
                                           T.StructField("unique_users", T.LongType())]),
}


@dataclass
class WarehouseRun:
    output_root: str
    tables: dict[str, DataFrame]
    manifest: DataFrame
    gross_revenue: float
    year: int


def dq_report_of(tables: dict[str, DataFrame]) -> DataFrame:
    """The 23 checks over built (or published) model tables."""
    return run_checks(DQ_CHECKS, tables)


PUBLISH_THREADS = 4


def publish_all(tables: dict[str, DataFrame], output_root: str) -> dict[str, dict[str, int]]:
    """Publish independent tables as concurrent Spark jobs; returns the rows written per table and format.

    Small dimensions need one task each; submitting them side by side keeps the
    cluster's task slots busy instead of running them one after another.  An
    insight is published as CSV only.
    """
    with ThreadPoolExecutor(max_workers=PUBLISH_THREADS) as pool:
        jobs = {name: pool.submit(publish, df, output_root, name, ("csv",) if name in INSIGHT_TABLES else ("parquet", "csv"))
                for name, df in tables.items()}
        return {name: job.result() for name, job in jobs.items()}


def _sorted_for_publishing(name: str, df: DataFrame) -> DataFrame:
    # The user dimension is published in key order (range-partitioned sort).
    return df.orderBy(F.asc_nulls_last("user_id")) if name == "dim_user" else df


def build_warehouse(spark: SparkSession, root: str, output_root: str, year: int = DEFAULT_YEAR) -> WarehouseRun:
    """Type the extracts under ``root`` and publish the whole warehouse under ``output_root``."""
    sources = typed_sources(spark, root)
    sessions = type_source(spread(load_raw(spark, root, "user_play_session")), SOURCE_SPECS["user_play_session"])
    return publish_warehouse(spark, {**sources, "user_play_session": sessions}, output_root, year)


def manifest_of(spark: SparkSession, rows: dict[str, dict[str, int]]) -> DataFrame:
    """One row per output and format, in publishing order."""
    listed = [(name, fmt, rows[name][fmt]) for name in (*PUBLISHED_TABLES, *INSIGHT_TABLES) for fmt in rows[name]]
    return spark.createDataFrame(listed, "table_name string, format string, row_count bigint")


def publish_warehouse(spark: SparkSession, sources: dict[str, DataFrame], output_root: str,
                      year: int = DEFAULT_YEAR) -> WarehouseRun:
    """Publish the warehouse built from typed sources (nine model tables, dq_results,
    two insights) and return the manifest and the year's revenue.

    The session fact is by far the largest table: it is published first, the small
    tables in the slots that it leaves, and all that follows from it reads its Parquet
    copy.  Rows are counted while they are written.
    """
    with ThreadPoolExecutor(max_workers=1) as pool:
        sessions = pool.submit(publish, build_fact_play_session(sources["user_play_session"]), output_root, "fact_play_session")
        model = build_model({name: df for name, df in sources.items() if name != "user_play_session"})
        rows = publish_all(model, output_root)
        plans = plan_lookup(sources["plan_catalog"], sources["plan_payment_frequency"])
        published = {name: read_published(spark, output_root, name) for name in model}
        adoption = count_plan_adoption(published["fact_user_plan"], plans)
        revenue = priced_periods(published["fact_user_plan"], plans).agg(revenue_sum(year).alias("r")).first()["r"]
        rows["fact_play_session"] = sessions.result()
    fact = published["fact_play_session"] = read_published(spark, output_root, "fact_play_session")
    users = build_dim_user(sources["game_user"], sources["user_registration"], fact)
    rows |= publish_all({
        "dim_user": _sorted_for_publishing("dim_user", users),
        "insight_sessions_by_channel": count_sessions_by_channel(fact, published["dim_channel"]),
        "insight_plan_adoption": adoption,
    }, output_root)
    published["dim_user"] = read_published(spark, output_root, "dim_user")
    rows |= publish_all({"dq_results": dq_report_of(published)}, output_root)
    published["dq_results"] = read_published(spark, output_root, "dq_results")
    LOG.info("gross revenue for %s: %.2f", year, float(revenue))
    return WarehouseRun(output_root, published, manifest_of(spark, rows), float(revenue), year)


def warehouse_build(spark: SparkSession, root: str, year: int = DEFAULT_YEAR,
                    output_root: str | None = None) -> DataFrame:
    """Run the whole warehouse; returns the manifest (table_name, format, row_count)."""
    run = build_warehouse(spark, root, output_folder(spark, output_root), year)
    return run.manifest


def warehouse_from_csv(spark: SparkSession, csv_root: str, year: int = DEFAULT_YEAR,
                       output_root: str | None = None) -> DataFrame:
    """Run the whole warehouse from extracts delivered as one folder of CSV files each; returns the manifest."""
    return publish_warehouse(spark, csv_sources(spark, csv_root), output_folder(spark, output_root), year).manifest


def publish_model_table(spark: SparkSession, root: str, name: str, output_root: str | None = None) -> DataFrame:
    """Build one model table, publish it as Parquet and CSV, return it read back."""
    return publish_table(spark, _sorted_for_publishing(name, model_table(spark, root, name)), name, output_root)


def dim_user(spark, root, output_root=None):
    return publish_model_table(spark, root, "dim_user", output_root)


def dim_user_registration(spark, root, output_root=None):
    return publish_model_table(spark, root, "dim_user_registration", output_root)


def dim_payment_frequency(spark, root, output_root=None):
    return publish_model_table(spark, root, "dim_payment_frequency", output_root)


def dim_plan(spark, root, output_root=None):
    return publish_model_table(spark, root, "dim_plan", output_root)


def dim_channel(spark, root, output_root=None):
    return publish_model_table(spark, root, "dim_channel", output_root)


def dim_status(spark, root, output_root=None):
    return publish_model_table(spark, root, "dim_status", output_root)


def fact_play_session(spark, root, output_root=None):
    return publish_model_table(spark, root, "fact_play_session", output_root)


def fact_user_plan(spark, root, output_root=None):
    return publish_model_table(spark, root, "fact_user_plan", output_root)


def fact_payment_detail(spark, root, output_root=None):
    return publish_model_table(spark, root, "fact_payment_detail", output_root)


def dq_report(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """The 23 quality checks over the model built from the extracts, published as dq_results.

    The model stays lazy: each check reads only the columns it tests (only the
    date-order check parses dates), which costs less than materialising the
    session fact for a handful of aggregates.
    """
    report = dq_report_of(build_model(typed_sources(spark, root)))
    return publish_table(spark, report, "dq_results", output_root)


def dq_gate(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """The checks that did not pass; as a command, the job then ends in failure."""
    return failing(dq_report(spark, root, output_root))


def _read_by_name(spark: SparkSession, output_root: str, name: str, fmt: str = "csv") -> DataFrame | None:
    """A published output by name, CSV with the column names in its header and all values
    as text; None if it is absent or has no data files."""
    path = table_location(output_root, fmt, name)
    try:
        if fmt == "parquet":
            return read_published(spark, output_root, name)
        names = header_names(spark, path)
        return read_csv(spark, path, text_schema(names)).drop(BATCH_COLUMN) if names else None
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def verify_published(spark: SparkSession, output_root: str) -> DataFrame:
    """The four acceptance tests over the published CSV outputs: test_name, passed, failing_rows.

    failing_rows is NULL when an output that the test needs is absent.  Nothing is
    written, and nothing but the outputs is read.
    """
    names = ("dq_results", "fact_play_session", "dim_user", "fact_user_plan", "dim_plan", "insight_sessions_by_channel")
    dq, sessions, users, periods, plans, insight = (_read_by_name(spark, output_root, name) for name in names)

    def orphans(child: DataFrame | None, parent: DataFrame | None, key: str) -> int | None:
        return None if child is None or parent is None else orphan_row_count(child, parent, key)

    whole = insight is not None and {"channel_group", "session_count"} <= set(insight.columns) and not insight.isEmpty()
    results = [
        ("dq_all_pass", None if dq is None else failing(dq).count()),
        ("fk_fact_play_session_user", orphans(sessions, users, "user_id")),
        ("fk_fact_user_plan_plan", orphans(periods, plans, "plan_id")),
        ("sessions_by_channel_exists", None if insight is None else 0 if whole else 1),
    ]
    return spark.createDataFrame([(name, rows == 0, rows) for name, rows in results],
                                 "test_name string, passed boolean, failing_rows bigint")


def audit_warehouses(spark: SparkSession, roots: dict[str, str]) -> DataFrame:
    """The acceptance tests of several existing warehouses: warehouse, test_name, passed, failing_rows."""
    reports = [verify_published(spark, root).select(F.lit(name).alias("warehouse"), "*") for name, root in roots.items()]
    return reduce(DataFrame.unionByName, reports)


def compare_releases(spark: SparkSession, before_root: str, after_root: str) -> DataFrame:
    """Rows added to and removed from each output between two published warehouses.

    Repeated rows count as often as they occur, so a changed row is one removed and
    one added.  Columns: table_name, rows_before, rows_after, added_rows, removed_rows.
    """
    def total(column: str | Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")

    reports = []
    for name in (*PUBLISHED_TABLES, *INSIGHT_TABLES):
        fmt = "csv" if name in INSIGHT_SCHEMAS else "parquet"
        before, after = (read_published(spark, root, name, fmt, INSIGHT_SCHEMAS.get(name)) for root in (before_root, after_root))
        both = before.withColumn("__more", F.lit(-1)).unionByName(after.withColumn("__more", F.lit(1)))
        more = F.sum("__more")
        rows = both.groupBy(*before.columns).agg(more.alias("__more"), F.count_if(F.col("__more") < 0).alias("__before"))
        reports.append(rows.agg(
            F.lit(name).alias("table_name"), total("__before").alias("rows_before"),
            total(F.col("__before") + F.col("__more")).alias("rows_after"),
            total(F.greatest("__more", F.lit(0))).alias("added_rows"),
            total(F.greatest(-F.col("__more"), F.lit(0))).alias("removed_rows")))
    return reduce(DataFrame.unionByName, reports)


def warehouse_verification(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Build the warehouse, re-read it by table name and run the acceptance tests."""
    folder = output_folder(spark, output_root)
    build_warehouse(spark, root, folder)
    return verify_published(spark, folder)


def check_table_contracts(spark: SparkSession, output_root: str) -> DataFrame:
    """Per published output: missing required columns, row count, passed."""
    rows = []
    for name, required in REQUIRED_COLUMNS.items():
        df = _read_by_name(spark, output_root, name)
        if df is None:
            rows.append((name, len(required), 0, False))
            continue
        missing = sum(1 for c in required if c not in df.columns)
        count = df.count()
        rows.append((name, missing, count, missing == 0 and count >= 1))
    return spark.createDataFrame(rows, "table_name string, missing_columns bigint, row_count bigint, passed boolean")


def table_contract_check(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Build the warehouse, then check every output's required columns and row count."""
    folder = output_folder(spark, output_root)
    build_warehouse(spark, root, folder)
    return check_table_contracts(spark, folder)


def publish_roundtrip(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Write each warehouse table as CSV and Parquet, read it back with its schema and
    compare the rows as multisets.

    The tables are stored first, so the extracts are typed once.  A fingerprint holds the
    row count too, so every table is read once in each format.
    """
    folder = output_folder(spark, output_root, "roundtrip")

    def stored(name: str, df: DataFrame) -> DataFrame:
        return spark.read.parquet(write_parquet(df, table_location(folder, "staged", name)))

    tables = {name: stored(name, df) for name, df in build_model(typed_sources(spark, root)).items()}
    tables["dq_results"] = stored("dq_results", dq_report_of(tables))
    rows = []
    for name, staged in tables.items():
        written = fingerprint(staged)
        for fmt in ("csv", "parquet"):
            path = table_location(folder, fmt, name)
            (write_csv if fmt == "csv" else write_parquet)(staged, path)
            back = (read_csv(spark, path, staged.schema) if fmt == "csv"
                    else spark.read.schema(staged.schema).parquet(path))
            read = fingerprint(back)
            rows.append((name, fmt, written[0], read[0], read == written))
    return spark.createDataFrame(
        rows, "table_name string, format string, rows_written bigint, rows_read bigint, same_rows boolean")


def _model_sql() -> dict[str, str]:
    return {
        "dim_user": """SELECT i.user_id, g.ip_address, g.social_media_handle, g.email
            FROM (SELECT user_id FROM game_user_t UNION SELECT user_id FROM user_registration_t
                  UNION SELECT user_id FROM user_play_session_t) i
            LEFT JOIN (SELECT * FROM game_user_t WHERE user_id IS NOT NULL) g ON g.user_id = i.user_id
            WHERE i.user_id IS NOT NULL""",
        "dim_user_registration": "SELECT DISTINCT * FROM user_registration_t",
        "dim_payment_frequency": "SELECT DISTINCT * FROM plan_payment_frequency_t",
        "dim_plan": """SELECT plan_id, payment_frequency_code, cost_amount, english_description, french_description
            FROM plan_lookup_t""",
        "dim_channel": "SELECT DISTINCT * FROM channel_code_t",
        "dim_status": "SELECT DISTINCT * FROM status_code_t",
        "fact_play_session": "SELECT * EXCLUDE (extracted_at) FROM fact_play_session_t",
        "fact_user_plan": "SELECT * FROM user_plan_t",
        "fact_payment_detail": "SELECT * FROM user_payment_detail_t",
    }


def _dq_sql() -> str:
    model = _model_sql()
    selects = []
    for i, check in enumerate(DQ_CHECKS):
        if isinstance(check, NotNull):
            n = f"(SELECT count(*) FROM {check.table} WHERE {check.column} IS NULL)"
            label, text = "null_count", f"{check.table}: {check.column} not null"
        elif isinstance(check, ForeignKey):
            n = (f"(SELECT count(DISTINCT {check.child_column}) FROM {check.child} c WHERE {check.child_column} "
                 f"IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {check.parent} p "
                 f"WHERE p.{check.parent_column} = c.{check.child_column}))")
            label = "missing_keys_count"
            text = (f"FK {check.child} -> {check.parent}: {check.child_column} in child exists "
                    f"in parent {check.parent_column}")
        else:
            n = (f"(SELECT count(*) FROM {check.table} WHERE {check.start} IS NOT NULL AND {check.end} "
                 f"IS NOT NULL AND {check.start} > {check.end})")
            label, text = "violations", f"{check.table}: {check.start} <= {check.end}"
        selects.append(f"SELECT {i} AS ordinal, '{text}' AS \"check\", CASE WHEN {n} = 0 THEN 'PASS' "
                       f"ELSE 'FAIL' END AS status, '{label}=' || {n} AS detail")
    ctes = ",\n".join(f"{name} AS ({body})" for name, body in model.items())
    return f"{ctes}, report AS ({' UNION ALL '.join(selects)})"


# Reference SQL (DuckDB over the raw tables) for the model tables and quality jobs.
MODEL_TABLE_SQL = {name: with_typed(body) for name, body in _model_sql().items()}
DQ_REPORT_SQL = with_typed(", " + _dq_sql() + ' SELECT "check", status, detail FROM report ORDER BY ordinal'
                           ).replace("WITH , ", "WITH ", 1)
DQ_GATE_SQL = with_typed(", " + _dq_sql() + ' SELECT "check", status, detail FROM report '
                         "WHERE status IS DISTINCT FROM 'PASS' ORDER BY ordinal").replace("WITH , ", "WITH ", 1)
