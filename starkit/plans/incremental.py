"""Keeping published tables current from session exports that arrive in batches.

A batch is named and never changes.  What each batch adds is stored under its name, so applying it
again replaces it by itself, and a commit log, written last, says which batches are done.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.operators.keyed_table import declare_bucketed, merge_into_bucketed, read_bucketed
from starkit.operators.lookup import bounded_broadcast
from starkit.operators.quality import ForeignKey, NotNull, count_failures, report_checks
from starkit.operators.relational import missing_keys, pad_missing_columns
from starkit.plans.insights import count_plan_adoption, sum_by_channel_group
from starkit.plans.lookups import plan_lookup
from starkit.plans.model import build_dim_user, build_model, session_fact_columns
from starkit.plans.warehouse import DQ_CHECKS, manifest_of, publish_all
from starkit.session import run_folder
from starkit.sources.files import (
    BATCH_COLUMN,
    read_batches,
    read_published,
    table_location,
    write_batches,
    write_parquet,
)
from starkit.sources.specs import SOURCE_SPECS
from starkit.sources.tables import load_raw
from starkit.sources.typing import type_source

SESSION_KEY = "play_session_id"
ORDER_COLUMN = "extracted_at"
# Batch name under which the user dimension keeps what came with the other extracts.
OTHER_EXTRACTS = "other-extracts"


def export_day(column: str = ORDER_COLUMN):
    """The calendar day of an export as the name of its batch."""
    return F.coalesce(F.date_format(F.to_date(column), "yyyy-MM-dd"), F.lit("undated"))


def typed_session_rows(raw: DataFrame) -> DataFrame:
    """Raw session exports typed: the session fact columns, extracted_at and the batch if there is one."""
    typed = type_source(raw, SOURCE_SPECS["user_play_session"])
    return typed.select(*session_fact_columns(typed, keep_extracted_at=True), *(c for c in typed.columns if c == BATCH_COLUMN))


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table, empty if nothing has been written to it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# --- Keyed session table ------------------------------------------------------------


def merge_daily_batches(raw: DataFrame, table: str, path: str, writers: int = 8) -> None:
    """Merge the exports in ``raw`` into the keyed table ``table`` at ``path``, one write for each day.

    Rows are typed once and stored by day.  Reading keeps the latest row of each session over all
    days, so days may be written side by side, and a day written again changes nothing.
    """
    spark = raw.sparkSession
    staged = write_batches(typed_session_rows(raw.withColumn(BATCH_COLUMN, export_day())), run_folder(spark, "session-days"))
    rows = spark.read.parquet(staged).withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("string"))
    declare_bucketed(spark, table, path, rows.schema, SESSION_KEY)
    days = [row[0] for row in rows.select(BATCH_COLUMN).distinct().collect()]
    with ThreadPoolExecutor(max_workers=writers) as pool:
        for day in [pool.submit(merge_into_bucketed, rows.where(F.col(BATCH_COLUMN) == day), table, day, SESSION_KEY, ORDER_COLUMN)
                    for day in sorted(days)]:
            day.result()


def session_upsert_merge(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Merge the session exports day by day into a keyed table and return the table."""
    path = path or run_folder(spark, "sessions-keyed")
    table = path.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
    merge_daily_batches(load_raw(spark, root, "user_play_session"), table, path)
    return read_bucketed(spark, table, SESSION_KEY, ORDER_COLUMN)


# --- Incremental warehouse refresh --------------------------------------------------

SUMMARY_SCHEMA = (f"{BATCH_COLUMN} string, channel_code string, status_code string, row_count bigint, sessions bigint, "
                  "null_users bigint, inverted bigint")


def summarise_batches(fact: DataFrame) -> DataFrame:
    """What session counts and quality checks need of each batch, a row for each pair of codes.

    Summaries of different batches add up, so no old session is read again.
    """
    return fact.groupBy(BATCH_COLUMN, "channel_code", "status_code").agg(
        F.count(F.lit(1)).alias("row_count"), F.count(SESSION_KEY).alias("sessions"),
        F.count_if(F.col("user_id").isNull()).alias("null_users"),
        F.count_if(F.col("start_datetime") > F.col("end_datetime")).alias("inverted"))


def session_failures(summary: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """(ordinal, n) of the quality checks on the session fact, from the summaries of its batches.

    That every session's user is in the user dimension holds by construction and has no row.
    """
    def total(column: Column | str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")

    nulls = {SESSION_KEY: total(F.col("row_count") - F.col("sessions")), "user_id": total("null_users"),
             **{code: total(F.when(F.col(code).isNull(), F.col("row_count"))) for code in ("channel_code", "status_code")}}
    totals, missing = [], []
    for ordinal, check in enumerate(DQ_CHECKS):
        if isinstance(check, ForeignKey):
            if check.child == "fact_play_session" and check.parent in dimensions:
                missing.append(missing_keys(summary, check.child_column, dimensions[check.parent], check.parent_column)
                               .agg(F.lit(ordinal).alias("ordinal"), F.count(F.lit(1)).alias("n")))
        elif check.table == "fact_play_session":
            value = nulls[check.column] if isinstance(check, NotNull) else total("inverted")
            totals.append(F.struct(F.lit(ordinal).alias("ordinal"), value.alias("n")))
    return reduce(DataFrame.unionByName, missing, summary.agg(F.array(*totals).alias("counts")).select(F.inline("counts")))


def _publish_other_extracts(sources: dict[str, DataFrame], output_root: str, state: str) -> None:
    """Publish what comes from the extracts other than sessions, and the user dimension anew."""
    spark = sources["game_user"].sparkSession
    rows = publish_all(build_model(sources), output_root)
    published = {name: read_published(spark, output_root, name) for name in rows}
    plans = plan_lookup(sources["plan_catalog"], sources["plan_payment_frequency"])
    rows |= publish_all({"insight_plan_adoption": count_plan_adoption(published["fact_user_plan"], plans)}, output_root)
    sessions = read_published(spark, output_root, "fact_play_session")
    users = build_dim_user(sources["game_user"], sources["user_registration"], sessions).withColumn(BATCH_COLUMN, F.lit(OTHER_EXTRACTS))
    for fmt in ("parquet", "csv"):
        write_batches(users, table_location(output_root, fmt, "dim_user"), fmt, keep_others=False)
        users = spark.read.parquet(table_location(output_root, "parquet", "dim_user"))
    published["dim_user"] = read_published(spark, output_root, "dim_user")
    write_parquet(count_failures(DQ_CHECKS, published).coalesce(1), f"{state}/checks")
    listed = [(name, fmt, n) for name, by_format in rows.items() for fmt, n in by_format.items()]
    write_parquet(spark.createDataFrame(listed, "name string, format string, n bigint").coalesce(1), f"{state}/rows")


def _add_users(fresh: DataFrame, batches: list[str], output_root: str) -> None:
    """Give each user whom only these batches know a row without a profile; looks up their ids alone."""
    spark, place = fresh.sparkSession, table_location(output_root, "parquet", "dim_user")
    users = spark.read.parquet(place)
    known = users.where(~F.col(BATCH_COLUMN).isin(batches)).select(F.col("user_id").alias("known"))
    seen = fresh.where("user_id IS NOT NULL").groupBy("user_id").agg(F.min(BATCH_COLUMN).alias(BATCH_COLUMN))
    new = seen.join(known, F.col("user_id") == F.col("known"), "left_anti")
    write_batches(pad_missing_columns(new, dict(users.dtypes)).select(users.columns), place)
    write_batches(spark.read.parquet(place).where(F.col(BATCH_COLUMN).isin(batches)), table_location(output_root, "csv", "dim_user"), "csv")


def refresh_warehouse(batches: DataFrame, output_root: str, state: str, others: dict[str, DataFrame] | None = None) -> DataFrame:
    """Apply batches of session exports to the published warehouse; returns the manifest.

    batches holds raw exports and the name of each row's batch in ``batch_id``, made of letters, digits and
    hyphens.  Those in the commit log are skipped.  Of a new one, only its own rows are typed, published, summed
    up and looked up in the user dimension.  The log holds the summaries, from which quality results and session
    counts follow; all new batches enter it at once, in one file, after their rows are published.  What a stopped
    refresh had begun is therefore done again, under the same names, by the next.

    others, the typed extracts without the sessions, are needed at first and whenever they have changed.
    """
    spark, log = batches.sparkSession, f"{state}/log"
    # The log has a few rows for each batch ever applied.
    done = bounded_broadcast(read_if_present(spark, log, SUMMARY_SCHEMA).select(BATCH_COLUMN).distinct())
    pending = batches.join(done, BATCH_COLUMN, "left_anti")
    names = [row[0] for row in pending.select(BATCH_COLUMN).distinct().collect()]
    if names:
        places = {fmt: table_location(output_root, fmt, "fact_play_session") for fmt in ("parquet", "csv")}
        typed = typed_session_rows(pending).drop(ORDER_COLUMN)
        write_batches(typed, places["parquet"])
        fresh = read_batches(spark, places["parquet"], names, typed.schema)
        write_batches(fresh, places["csv"], "csv")
        if others is None:
            _add_users(fresh, names, output_root)
    if others is not None:
        _publish_other_extracts(others, output_root, state)
    if names:
        summarise_batches(fresh).coalesce(1).write.mode("append").parquet(log)

    summary = read_if_present(spark, log, SUMMARY_SCHEMA)
    codes = {name: read_published(spark, output_root, name) for name in ("dim_channel", "dim_status")}
    failures = session_failures(summary, codes).unionByName(spark.read.parquet(f"{state}/checks"))
    per_code = summary.groupBy("channel_code").agg(F.sum("sessions").alias("n"))
    rows = publish_all({"dq_results": report_checks(dict(enumerate(DQ_CHECKS)), failures),
                        "insight_sessions_by_channel": sum_by_channel_group(per_code, codes["dim_channel"])}, output_root)
    for name, fmt, n in spark.read.parquet(f"{state}/rows").collect():  # a row for each output
        rows.setdefault(name, {})[fmt] = n
    sessions = summary.agg(F.coalesce(F.sum("row_count"), F.lit(0))).first()[0]
    users = read_published(spark, output_root, "dim_user").count()  # from the file footers
    return manifest_of(spark, rows | {name: {"parquet": n, "csv": n} for name, n in (("fact_play_session", sessions), ("dim_user", users))})
