"""Approximate distinct counts, quantiles and heavy hitters for very large histories.

Distinct players per channel group are counted with mergeable HLL sketches:
one sketch per raw channel code (built map-side), then the few per-code sketches
are joined to the channel groups and unioned.  No per-row data meets the join,
and the sketches are a few kilobytes each whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.plans.activity import session_latest_versions
from starkit.plans.insights import with_channel_group
from starkit.plans.lookups import plan_lookup
from starkit.operators.lookup import bounded_broadcast
from starkit.sources.tables import load_typed

# log2 of the HLL sketch size: 2^14 buckets, about 0.8% relative standard error.
# Small cardinalities are held as an exact list of hashed coupons, so a day with
# a handful of players is not off by one register collision.
HLL_LG_K = 14
# Adoption counts must stay within 2%: 2^16 buckets, about 0.4% standard error.
ADOPTION_LG_K = 16
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01


def approx_players_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct players and exact session rows per channel group."""
    sessions = load_typed(spark, root, "user_play_session")
    per_code = sessions.groupBy("channel_code").agg(
        F.hll_sketch_agg("user_id", HLL_LG_K).alias("sketch"),
        F.count(F.lit(1)).alias("rows"))
    grouped = with_channel_group(per_code, load_typed(spark, root, "channel_code"))
    return grouped.groupBy("channel_group").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players_estimate"),
        F.sum("rows").cast("bigint").alias("session_count"))


def approx_daily_active_players(spark: SparkSession, root: str) -> DataFrame:
    """Per start date: exact raw session rows and estimated distinct players."""
    sessions = load_typed(spark, root, "user_play_session")
    active = sessions.where(F.col("start_datetime").isNotNull() & F.col("user_id").isNotNull())
    return (active.groupBy(F.to_date("start_datetime").alias("session_date"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).alias("players_estimate")))


def approx_plan_adoption(spark: SparkSession, root: str) -> DataFrame:
    """Plan adoption by billing type with estimated distinct registrations."""
    plans = plan_lookup(load_typed(spark, root, "plan_catalog"),
                        load_typed(spark, root, "plan_payment_frequency"))
    types = bounded_broadcast(plans.select(F.col("plan_id").alias("__plan"), "billing_type"))
    periods = load_typed(spark, root, "user_plan")
    joined = periods.join(types, periods["plan_id"] == types["__plan"], "inner")
    return joined.groupBy("billing_type").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_registration_id", ADOPTION_LG_K))
        .alias("unique_users_estimate"))


def session_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of timed session length per group."""
    latest = with_channel_group(session_latest_versions(spark, root),
                                load_typed(spark, root, "channel_code"))
    timed = latest.where(F.col("duration_seconds") >= 0)
    q = F.percentile_approx("duration_seconds", list(QUANTILES), QUANTILE_ACCURACY)
    agg = timed.groupBy("channel_group").agg(F.count(F.lit(1)).alias("timed_sessions"), q.alias("q"))
    return agg.select("channel_group", "timed_sessions",
                      *[F.get("q", i).alias(f"p{int(p * 100)}_seconds") for i, p in enumerate(QUANTILES)])


def heavy_hitter_players(spark: SparkSession, root: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Players producing at least ``share`` of all session rows.

    Counts are exact: per-player counting combines map-side, so even a player
    with a third of all rows costs one row per partition in the shuffle.  The
    total is one scalar from a column-pruned count.
    """
    sessions = load_typed(spark, root, "user_play_session").select("user_id")
    with_user = sessions.where(F.col("user_id").isNotNull())
    total = with_user.count()
    per_player = with_user.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions_estimate"))
    return per_player.where(F.col("sessions_estimate") >= F.lit(share * total))
