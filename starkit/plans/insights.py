"""Headline insights: sessions by channel group, plan adoption, code classifications.

Sessions are counted per raw channel code first (a partial aggregate, so one
row per code leaves each partition), and only that tiny result meets the
classified channel table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.operators.lookup import bounded_broadcast
from starkit.operators.relational import pick_description_column
from starkit.plans.lookups import channel_group_lookup, frequency_lookup, plan_lookup
from starkit.plans.model import build_dim_status
from starkit.plans.publishing import publish_table
from starkit.plans.revenue import DEFAULT_YEAR, priced_periods, revenue_sum
from starkit.sources import reference_sql as sql
from starkit.sources.reference_sql import with_typed
from starkit.sources.tables import load_typed


def with_channel_group(df: DataFrame, channel_code: DataFrame) -> DataFrame:
    """Add channel_group to rows carrying channel_code; unknown or NULL codes are 'Unknown'."""
    groups = bounded_broadcast(channel_group_lookup(channel_code)
                               .select(F.col("channel_code").alias("__code"), "channel_group"))
    joined = df.join(groups, df["channel_code"] == groups["__code"], "left").drop("__code")
    return joined.withColumn("channel_group", F.coalesce(F.col("channel_group"), F.lit("Unknown")))


def count_sessions_by_channel(sessions: DataFrame, channel_code: DataFrame) -> DataFrame:
    """channel_group, session_count (non-NULL session ids), largest first."""
    return sum_by_channel_group(sessions.groupBy("channel_code").agg(F.count("play_session_id").alias("n")), channel_code)


def sum_by_channel_group(per_code: DataFrame, channel_code: DataFrame) -> DataFrame:
    """channel_group, session_count from the count n of each channel code, largest first."""
    grouped = (with_channel_group(per_code, channel_code)
               .groupBy("channel_group").agg(F.sum("n").cast("bigint").alias("session_count")))
    return grouped.orderBy(F.desc("session_count"), F.asc("channel_group"))


def count_plan_adoption(user_plan: DataFrame, plans: DataFrame) -> DataFrame:
    """billing_type, unique_users (distinct registrations), largest first.

    Periods whose plan is NULL or not in the catalogue are dropped.
    """
    types = bounded_broadcast(plans.select(F.col("plan_id").alias("__plan"), "billing_type"))
    joined = user_plan.join(types, user_plan["plan_id"] == types["__plan"], "inner")
    adoption = joined.groupBy("billing_type").agg(
        F.count_distinct("user_registration_id").alias("unique_users"))
    return adoption.orderBy(F.desc("unique_users"), F.asc("billing_type"))


DESCRIPTIONS = ("english_description", "french_description")


def insights_of(sources: dict[str, DataFrame], year: int = DEFAULT_YEAR) -> DataFrame:
    """The three insights of typed sources as rows (insight, group_name, value), whatever descriptions they carry.

    Without English descriptions the French ones are read by the same rules.  Without any, sessions are
    grouped by channel code, and plans are recurring ones of unknown type.
    """
    described = {name: pick_description_column(sources[name], DESCRIPTIONS, DESCRIPTIONS[0])
                 for name in ("channel_code", "plan_payment_frequency")}
    sessions = sources["user_play_session"]
    if set(DESCRIPTIONS) & set(sources["channel_code"].columns):
        by_channel = count_sessions_by_channel(sessions, described["channel_code"])
    else:
        by_channel = sessions.groupBy("channel_code").agg(F.count("play_session_id").alias("session_count"))
    plans = plan_lookup(sources["plan_catalog"], described["plan_payment_frequency"])
    revenue = priced_periods(sources["user_plan"], plans).agg(F.lit(str(year)).alias("year"), revenue_sum(year).alias("revenue"))
    parts = {"sessions_by_channel": by_channel, "plan_adoption": count_plan_adoption(sources["user_plan"], plans), "gross_revenue": revenue}
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("insight"), F.col(df.columns[0]).alias("group_name"), F.col(df.columns[1]).cast("double").alias("value"))
        for name, df in parts.items()])


def sessions_by_channel(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Sessions per channel group, published as the CSV insight."""
    result = count_sessions_by_channel(load_typed(spark, root, "user_play_session"),
                                       load_typed(spark, root, "channel_code"))
    back = publish_table(spark, result, "insight_sessions_by_channel", output_root, formats=("csv",))
    return back.orderBy(F.desc("session_count"), F.asc("channel_group"))


def plan_adoption(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Distinct registrations per billing type, published as the CSV insight."""
    plans = plan_lookup(load_typed(spark, root, "plan_catalog"),
                        load_typed(spark, root, "plan_payment_frequency"))
    result = count_plan_adoption(load_typed(spark, root, "user_plan"), plans)
    back = publish_table(spark, result, "insight_plan_adoption", output_root, formats=("csv",))
    return back.orderBy(F.desc("unique_users"), F.asc("billing_type"))


def channel_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct channel code with its English description and channel group."""
    return channel_group_lookup(load_typed(spark, root, "channel_code"))


def billing_types(spark: SparkSession, root: str) -> DataFrame:
    """Each plan with its frequency's English description and billing type."""
    plans = plan_lookup(load_typed(spark, root, "plan_catalog"),
                        load_typed(spark, root, "plan_payment_frequency"))
    return plans.select("plan_id", "payment_frequency_code", "english_description", "billing_type")


def frequency_periods(spark: SparkSession, root: str) -> DataFrame:
    """Billing periods per year for each distinct frequency row."""
    return frequency_lookup(load_typed(spark, root, "plan_payment_frequency"))


def one_time_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each plan flagged when its billing frequency is a one-time payment."""
    plans = plan_lookup(load_typed(spark, root, "plan_catalog"),
                        load_typed(spark, root, "plan_payment_frequency"))
    return plans.select("plan_id", "is_one_time")


def sessions_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Raw session rows per exact status code, with the status description."""
    sessions = load_typed(spark, root, "user_play_session")
    per_code = sessions.groupBy("status_code").agg(F.count(F.lit(1)).alias("session_count"))
    statuses = bounded_broadcast(build_dim_status(load_typed(spark, root, "status_code"))
                                 .select(F.col("status_code").alias("__code"), "english_description"))
    joined = per_code.join(statuses, per_code["status_code"] == statuses["__code"], "left")
    return joined.select("status_code", "english_description", "session_count")


# Reference SQL (DuckDB over the raw tables) for the jobs above.
SESSIONS_BY_CHANNEL_SQL = with_typed("""
SELECT coalesce(l.channel_group, 'Unknown') AS channel_group, count(s.play_session_id) AS session_count
FROM user_play_session_t s LEFT JOIN channel_lookup_t l ON s.channel_code = l.channel_code
GROUP BY 1 ORDER BY session_count DESC, channel_group""")

PLAN_ADOPTION_SQL = with_typed("""
SELECT p.billing_type, count(DISTINCT u.user_registration_id) AS unique_users
FROM user_plan_t u JOIN plan_lookup_t p ON u.plan_id = p.plan_id
GROUP BY 1 ORDER BY unique_users DESC, billing_type""")

CHANNEL_GROUPS_SQL = with_typed("SELECT * FROM channel_lookup_t")

BILLING_TYPES_SQL = with_typed(
    "SELECT plan_id, payment_frequency_code, english_description, billing_type FROM plan_lookup_t")

FREQUENCY_PERIODS_SQL = with_typed(f"""
SELECT DISTINCT payment_frequency_code, english_description, {sql.periods('english_description')} AS periods_per_year
FROM (SELECT DISTINCT * FROM plan_payment_frequency_t)""")

ONE_TIME_FLAGS_SQL = with_typed("SELECT plan_id, is_one_time FROM plan_lookup_t")

SESSIONS_BY_STATUS_SQL = with_typed("""
SELECT s.status_code, d.english_description, s.session_count
FROM (SELECT status_code, count(*) AS session_count FROM user_play_session_t GROUP BY 1) s
LEFT JOIN (SELECT DISTINCT * FROM status_code_t) d ON s.status_code = d.status_code""")
