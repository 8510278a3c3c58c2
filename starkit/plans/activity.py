"""Player and session activity over the final version of each session.

The latest version of a session is picked on the raw rows and typed afterwards,
so only the winners pay for date and score parsing, and only for columns in use.  Per-player aggregates combine
map-side too, which keeps a load-test account holding a tenth of all rows from
overloading a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkit.operators.sequences import consecutive_pairs
from starkit.operators.versions import latest_versions
from starkit.plans.insights import with_channel_group
from starkit.plans.model import session_fact_columns
from starkit.sources.specs import SOURCE_SPECS
from starkit.sources.reference_sql import na, with_typed
from starkit.sources.tables import load_raw, load_typed
from starkit.sources.typing import type_source

TOP_PLAYERS = 100
CONCENTRATION_TIERS = (1, 10, 100, 1000)


def latest_session_versions(raw_sessions: DataFrame) -> DataFrame:
    """One typed row per play_session_id: its most recently exported version."""
    spec = SOURCE_SPECS["user_play_session"]
    latest = latest_versions(raw_sessions, "play_session_id", "extracted_at")
    typed = type_source(latest, spec)
    return typed.select(*session_fact_columns(typed, keep_extracted_at=True))


def session_latest_versions(spark: SparkSession, root: str) -> DataFrame:
    """The session table with one row per session: its latest export, typed."""
    return latest_session_versions(load_raw(spark, root, "user_play_session"))


def player_session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-player counts, scores, time played, first and last session start."""
    latest = session_latest_versions(spark, root)
    played = F.when(F.col("duration_seconds") >= 0, F.col("duration_seconds"))
    return (latest.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if(F.col("status_code") == "FINISHED").alias("finished_sessions"),
                 F.sum("total_score").alias("total_score"),
                 F.coalesce(F.sum(played), F.lit(0.0)).alias("seconds_played"),
                 F.min("start_datetime").alias("first_start"),
                 F.max("start_datetime").alias("last_start")))


def top_players_by_score(spark: SparkSession, root: str, limit: int = TOP_PLAYERS) -> DataFrame:
    """The players with the highest total score (ties by user id), ranked from 1."""
    latest = session_latest_versions(spark, root)
    totals = (latest.where(F.col("user_id").isNotNull())
              .groupBy("user_id")
              .agg(F.sum("total_score").alias("total_score"), F.count(F.lit(1)).alias("sessions"))
              .where(F.col("total_score").isNotNull()))
    # Top-k: each partition keeps its best rows before the final merge.
    top = totals.orderBy(F.desc("total_score"), F.asc("user_id")).limit(limit)
    rank = F.row_number().over(Window.orderBy(F.desc("total_score"), F.asc("user_id")))
    return top.select(rank.cast("int").alias("rank"), "user_id", "total_score", "sessions")


def player_activity_concentration(spark: SparkSession, root: str,
                                  tiers=CONCENTRATION_TIERS) -> DataFrame:
    """Share of all final sessions held by the top 1, 10, 100 and 1000 players."""
    latest = session_latest_versions(spark, root)
    per_player = (latest.where(F.col("user_id").isNotNull())
                  .groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))
    top = per_player.orderBy(F.desc("n"), F.asc("user_id")).limit(max(tiers))
    position = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("user_id")))
    top_sums = top.select(position.alias("pos"), "n").agg(
        *[F.sum(F.when(F.col("pos") <= t, F.col("n"))).alias(f"top{t}") for t in tiers])
    totals = per_player.agg(F.count(F.lit(1)).alias("players_total"), F.sum("n").alias("sessions_total"))
    # Two one-row aggregates side by side without a join: union, then max per column.
    combined = top_sums.unionByName(totals, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in [*top_sums.columns, *totals.columns]])
    stack = ", ".join(f"{t}, top{t}" for t in tiers)
    long = combined.selectExpr("players_total", "sessions_total",
                               f"stack({len(tiers)}, {stack}) as (tier, sessions)")
    return long.select(
        F.col("tier").cast("int").alias("tier"),
        F.least(F.col("tier").cast("bigint"), F.col("players_total")).alias("players"),
        F.coalesce(F.col("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        (F.coalesce(F.col("sessions"), F.lit(0)) / F.col("sessions_total")).alias("share"))


def session_duration_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Session length statistics per channel group."""
    latest = with_channel_group(session_latest_versions(spark, root),
                                load_typed(spark, root, "channel_code"))
    timed = F.when(F.col("duration_seconds") >= 0, F.col("duration_seconds"))
    return latest.groupBy("channel_group").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(timed).alias("timed_sessions"),
        F.count_if(F.col("duration_seconds") < 0).alias("negative_durations"),
        F.avg(timed).alias("avg_seconds"),
        F.min(timed).alias("min_seconds"),
        F.max(timed).alias("max_seconds"))


def channel_status_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Final sessions per channel group and exact status, with the share of the group."""
    latest = with_channel_group(session_latest_versions(spark, root),
                                load_typed(spark, root, "channel_code"))
    counts = latest.groupBy("channel_group", "status_code").agg(F.count(F.lit(1)).alias("sessions"))
    # The window runs over the aggregated pairs (a handful per group), not over sessions.
    in_group = F.sum("sessions").over(Window.partitionBy("channel_group"))
    return counts.select("channel_group", "status_code", "sessions",
                         (F.col("sessions") / in_group).alias("share_of_channel"))


def daily_sessions_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Per start date and channel group: sessions, distinct players, total score, finished."""
    latest = with_channel_group(session_latest_versions(spark, root),
                                load_typed(spark, root, "channel_code"))
    return (latest.withColumn("session_date", F.to_date("start_datetime"))
            .groupBy("session_date", "channel_group")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_distinct("user_id").alias("players"),
                 F.sum("total_score").alias("total_score"),
                 F.count_if(F.col("status_code") == "FINISHED").alias("finished")))


def monthly_player_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Active players per cohort month (month of first session) and months since."""
    latest = session_latest_versions(spark, root)
    months = (latest.where(F.col("user_id").isNotNull() & F.col("start_datetime").isNotNull())
              .select("user_id", F.trunc(F.to_date("start_datetime"), "month").alias("active_month"))
              .distinct())
    # At most one row per player and calendar month, so the per-player window is small.
    cohort = F.min("active_month").over(Window.partitionBy("user_id"))
    with_cohort = months.select("user_id", "active_month", cohort.alias("cohort_month"))
    since = ((F.year("active_month") - F.year("cohort_month")) * 12
             + F.month("active_month") - F.month("cohort_month"))
    return (with_cohort.groupBy("cohort_month", since.cast("int").alias("months_since"))
            .agg(F.count(F.lit(1)).alias("players")))


def players_without_registration(spark: SparkSession, root: str) -> DataFrame:
    """Session players with no registration row, with their raw session volume."""
    sessions = load_typed(spark, root, "user_play_session")
    per_player = (sessions.where(F.col("user_id").isNotNull())
                  .groupBy("user_id")
                  .agg(F.count(F.lit(1)).alias("session_rows"),
                       F.max("extracted_at").alias("last_extracted_at")))
    registered = (load_typed(spark, root, "user_registration")
                  .select(F.col("user_id").alias("__uid")).where(F.col("__uid").isNotNull()).distinct())
    return per_player.join(registered, per_player["user_id"] == registered["__uid"], "left_anti")


def plan_switches(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive plan periods of a registration on different plans, by plan pair.

    Exact repeats count once, and periods with equal start and plan are one step
    (they cannot form a switch), so each registration is a strict sequence of
    (start_date, plan_id).  Pairs come from ``consecutive_pairs``, which stays
    balanced even when one registration holds a large share of all periods.
    """
    steps = (load_typed(spark, root, "user_plan")
             .where(F.col("user_registration_id").isNotNull() & F.col("start_date").isNotNull()
                    & F.col("plan_id").isNotNull())
             .select("user_registration_id", "start_date", "plan_id").distinct())
    pairs = consecutive_pairs(steps, "user_registration_id", ["start_date", "plan_id"], "plan_id")
    switches = pairs.where(F.col("prev_plan_id") != F.col("plan_id")).select(
        "user_registration_id", F.col("prev_plan_id").alias("from_plan_id"), F.col("plan_id").alias("to_plan_id"))
    return switches.groupBy("from_plan_id", "to_plan_id").agg(
        F.count(F.lit(1)).alias("switches"),
        F.count_distinct("user_registration_id").alias("registrations"))


def registrations_without_plan(spark: SparkSession, root: str) -> DataFrame:
    """Registrations that never had a plan period."""
    registrations = (load_typed(spark, root, "user_registration")
                     .where(F.col("user_registration_id").isNotNull())
                     .groupBy("user_registration_id")
                     .agg(F.max("user_id").alias("user_id"), F.count(F.lit(1)).alias("records")))
    planned = (load_typed(spark, root, "user_plan")
               .select(F.col("user_registration_id").alias("__rid"))
               .where(F.col("__rid").isNotNull()).distinct())
    return registrations.join(planned, registrations["user_registration_id"] == planned["__rid"],
                              "left_anti")


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    """Plan periods and registrations per payment method code.

    A period joins every distinct payment row with its id, so an id carrying two
    differing payment rows counts its periods under both.  Rows are compared as delivered:
    two spellings of one expiry are different rows.
    """
    periods = load_typed(spark, root, "user_plan")
    raw = load_raw(spark, root, "user_payment_detail").distinct()
    methods = (type_source(raw, SOURCE_SPECS["user_payment_detail"])
               .where(F.col("payment_detail_id").isNotNull())
               .select(F.col("payment_detail_id").alias("__pid"), "payment_method_code"))
    # Periods without a payment id match nothing; they stay out of the join, where they would meet in one task.
    paid = periods.where("payment_detail_id IS NOT NULL").join(methods, F.col("payment_detail_id") == F.col("__pid"), "left")
    joined = paid.unionByName(periods.where("payment_detail_id IS NULL"), allowMissingColumns=True)
    return joined.groupBy("payment_method_code").agg(
        F.count(F.lit(1)).alias("period_rows"),
        F.count_distinct("user_registration_id").alias("registrations"))



# Buckets of days between consecutive sessions: (label, lower bound in whole days).
GAP_BUCKETS = (("same day", 0), ("1 day", 1), ("2-6 days", 2), ("7-29 days", 7), ("30+ days", 30))


def session_gaps(spark: SparkSession, root: str) -> DataFrame:
    """How long players wait between sessions: consecutive final sessions of a player
    (ordered by start, then session id), bucketed by whole days between their starts.

    Pairs come from ``consecutive_pairs``, which spreads a player with a huge
    history over many tasks.  Columns: gap_bucket, min_days, pairs, players.
    """
    latest = (session_latest_versions(spark, root)
              .where(F.col("user_id").isNotNull() & F.col("start_datetime").isNotNull())
              .select("user_id", "start_datetime", "play_session_id"))
    pairs = consecutive_pairs(latest, "user_id", ["start_datetime", "play_session_id"], "start_datetime")
    days = F.floor(F.timestamp_diff("MICROSECOND", F.col("prev_start_datetime"), F.col("start_datetime"))
                   / F.lit(86_400_000_000))
    bucket = None
    for label, low in reversed(GAP_BUCKETS):
        bucket = (F.when(days >= low, F.lit(label)) if bucket is None else bucket.when(days >= low, F.lit(label)))
    low_of = F.create_map(*[x for label, low in GAP_BUCKETS for x in (F.lit(label), F.lit(low))])
    return (pairs.select("user_id", bucket.alias("gap_bucket"))
            .groupBy("gap_bucket")
            .agg(F.count(F.lit(1)).alias("pairs"), F.count_distinct("user_id").alias("players"))
            .select("gap_bucket", low_of[F.col("gap_bucket")].cast("int").alias("min_days"), "pairs", "players"))


# Reference SQL (DuckDB over the raw tables) for the jobs above.
SESSION_LATEST_VERSIONS_SQL = with_typed("SELECT * FROM latest_session_t")

PLAYER_SESSION_SUMMARY_SQL = with_typed("""
SELECT user_id, count(*) AS sessions, count(*) FILTER (WHERE status_code = 'FINISHED') AS finished_sessions,
    sum(total_score) AS total_score,
    coalesce(sum(duration_seconds) FILTER (WHERE duration_seconds >= 0), 0.0) AS seconds_played,
    min(start_datetime) AS first_start, max(start_datetime) AS last_start
FROM latest_session_t WHERE user_id IS NOT NULL GROUP BY user_id""")

TOP_PLAYERS_BY_SCORE_SQL = with_typed(f"""
SELECT CAST(row_number() OVER (ORDER BY total_score DESC, user_id) AS INTEGER) AS rank, user_id, total_score, sessions
FROM (SELECT user_id, sum(total_score) AS total_score, count(*) AS sessions FROM latest_session_t
      WHERE user_id IS NOT NULL GROUP BY user_id HAVING sum(total_score) IS NOT NULL)
ORDER BY rank LIMIT {TOP_PLAYERS}""")

PLAYER_ACTIVITY_CONCENTRATION_SQL = with_typed("""
WITH per AS (SELECT user_id, count(*) AS n FROM latest_session_t WHERE user_id IS NOT NULL GROUP BY user_id),
ranked AS (SELECT n, row_number() OVER (ORDER BY n DESC, user_id) AS pos FROM per),
tiers AS (SELECT unnest([1, 10, 100, 1000]) AS tier)
SELECT CAST(tier AS INTEGER) AS tier, least(tier, (SELECT count(*) FROM per)) AS players,
    coalesce((SELECT sum(n) FROM ranked WHERE pos <= tier), 0) AS sessions,
    coalesce((SELECT sum(n) FROM ranked WHERE pos <= tier), 0) / (SELECT sum(n) FROM per) AS share
FROM tiers""")

_LATEST_GROUPED = """(SELECT s.*, coalesce(l.channel_group, 'Unknown') AS channel_group
    FROM latest_session_t s LEFT JOIN channel_lookup_t l ON s.channel_code = l.channel_code)"""

SESSION_DURATION_BY_CHANNEL_SQL = with_typed(f"""
SELECT channel_group, count(*) AS sessions, count(*) FILTER (WHERE duration_seconds >= 0) AS timed_sessions,
    count(*) FILTER (WHERE duration_seconds < 0) AS negative_durations,
    avg(duration_seconds) FILTER (WHERE duration_seconds >= 0) AS avg_seconds,
    min(duration_seconds) FILTER (WHERE duration_seconds >= 0) AS min_seconds,
    max(duration_seconds) FILTER (WHERE duration_seconds >= 0) AS max_seconds
FROM {_LATEST_GROUPED} GROUP BY channel_group""")

CHANNEL_STATUS_MATRIX_SQL = with_typed(f"""
SELECT channel_group, status_code, count(*) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY channel_group) AS share_of_channel
FROM {_LATEST_GROUPED} GROUP BY channel_group, status_code""")

DAILY_SESSIONS_BY_CHANNEL_SQL = with_typed(f"""
SELECT CAST(start_datetime AS DATE) AS session_date, channel_group, count(*) AS sessions,
    count(DISTINCT user_id) AS players, sum(total_score) AS total_score,
    count(*) FILTER (WHERE status_code = 'FINISHED') AS finished
FROM {_LATEST_GROUPED} GROUP BY 1, 2""")

MONTHLY_PLAYER_COHORTS_SQL = with_typed("""
WITH months AS (SELECT DISTINCT user_id, date_trunc('month', start_datetime)::DATE AS m FROM latest_session_t
                WHERE user_id IS NOT NULL AND start_datetime IS NOT NULL),
firsts AS (SELECT user_id, min(m) AS cohort FROM months GROUP BY user_id)
SELECT f.cohort AS cohort_month,
    CAST((year(m.m) - year(f.cohort)) * 12 + month(m.m) - month(f.cohort) AS INTEGER) AS months_since,
    count(*) AS players
FROM months m JOIN firsts f USING (user_id) GROUP BY 1, 2""")

PLAYERS_WITHOUT_REGISTRATION_SQL = with_typed("""
SELECT user_id, count(*) AS session_rows, max(extracted_at) AS last_extracted_at FROM user_play_session_t
WHERE user_id IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM user_registration_t WHERE user_id IS NOT NULL)
GROUP BY user_id""")

PLAN_SWITCHES_SQL = with_typed("""
WITH p AS (SELECT DISTINCT * FROM user_plan_t
           WHERE user_registration_id IS NOT NULL AND start_date IS NOT NULL AND plan_id IS NOT NULL),
s AS (SELECT user_registration_id,
             lag(plan_id) OVER (PARTITION BY user_registration_id ORDER BY start_date, plan_id) AS from_plan_id,
             plan_id AS to_plan_id FROM p)
SELECT from_plan_id, to_plan_id, count(*) AS switches, count(DISTINCT user_registration_id) AS registrations
FROM s WHERE from_plan_id IS NOT NULL AND from_plan_id <> to_plan_id GROUP BY 1, 2""")

REGISTRATIONS_WITHOUT_PLAN_SQL = with_typed("""
SELECT user_registration_id, max(user_id) AS user_id, count(*) AS records FROM user_registration_t
WHERE user_registration_id IS NOT NULL AND user_registration_id NOT IN
      (SELECT user_registration_id FROM user_plan_t WHERE user_registration_id IS NOT NULL)
GROUP BY user_registration_id""")

PAYMENT_METHOD_MIX_SQL = with_typed(f"""
SELECT m.payment_method_code, count(*) AS period_rows, count(DISTINCT u.user_registration_id) AS registrations
FROM user_plan_t u LEFT JOIN (SELECT payment_detail_id, {na('payment_method_code')} AS payment_method_code
    FROM (SELECT DISTINCT * FROM user_payment_detail) WHERE payment_detail_id IS NOT NULL) m
  ON u.payment_detail_id = m.payment_detail_id
GROUP BY 1""")

SESSION_GAPS_SQL = with_typed("""
WITH s AS (SELECT user_id, start_datetime, play_session_id FROM latest_session_t
           WHERE user_id IS NOT NULL AND start_datetime IS NOT NULL),
p AS (SELECT user_id, lag(start_datetime) OVER (PARTITION BY user_id ORDER BY start_datetime, play_session_id) AS prev,
             start_datetime FROM s),
d AS (SELECT user_id, CAST(floor((epoch_us(start_datetime) - epoch_us(prev)) / 86400000000.0) AS BIGINT) AS days
      FROM p WHERE prev IS NOT NULL)
SELECT CASE WHEN days >= 30 THEN '30+ days' WHEN days >= 7 THEN '7-29 days' WHEN days >= 2 THEN '2-6 days'
            WHEN days >= 1 THEN '1 day' ELSE 'same day' END AS gap_bucket,
       CAST(CASE WHEN days >= 30 THEN 30 WHEN days >= 7 THEN 7 WHEN days >= 2 THEN 2 WHEN days >= 1 THEN 1
                 ELSE 0 END AS INTEGER) AS min_days,
       count(*) AS pairs, count(DISTINCT user_id) AS players
FROM d GROUP BY 1, 2""")
