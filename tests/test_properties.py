"""Properties that hold on the real tables, whatever the data."""

import os

from pyspark.sql import functions as F

from starkit.plans import activity, approximate, insights, warehouse
from starkit.sources.tables import load_raw


def test_session_counts_sum_to_rows(spark, small_root):
    total = load_raw(spark, small_root, "user_play_session").count()
    got = insights.sessions_by_channel(spark, small_root).agg(F.sum("session_count")).first()[0]
    assert got == total


def test_latest_versions_are_unique(spark, small_root):
    latest = activity.session_latest_versions(spark, small_root)
    assert latest.count() == latest.select("play_session_id").distinct().count()


def test_approximate_counts_within_bounds(spark, small_root):
    sessions = load_raw(spark, small_root, "user_play_session")
    exact = {r["channel_group"]: r["players"] for r in insights.with_channel_group(
        sessions.select("user_id", "channel_code"), load_raw(spark, small_root, "channel_code")
        .withColumnRenamed("play_session_channel_code", "channel_code"))
        .groupBy("channel_group").agg(F.count_distinct("user_id").alias("players")).collect()}
    for row in approximate.approx_players_by_channel(spark, small_root).collect():
        assert abs(row["players_estimate"] - exact[row["channel_group"]]) <= 0.05 * exact[row["channel_group"]]


def test_heavy_hitters_include_the_load_test_account(spark, small_root):
    ids = {r["user_id"] for r in approximate.heavy_hitter_players(spark, small_root).collect()}
    assert 1 in ids


def test_quantiles_are_observed_durations(spark, small_root):
    q = approximate.session_duration_quantiles(spark, small_root).collect()
    assert q and all(r["p50_seconds"] <= r["p90_seconds"] <= r["p99_seconds"] for r in q)


def test_warehouse_manifest_and_verification(spark, small_root):
    folder = os.path.join(spark.sparkContext.getCheckpointDir(), "wh-test")
    run = warehouse.build_warehouse(spark, small_root, folder)
    manifest = {(r["table_name"], r["format"]): r["row_count"] for r in run.manifest.collect()}
    assert len(manifest) == 22
    assert manifest[("fact_play_session", "parquet")] == load_raw(spark, small_root, "user_play_session").count()
    assert manifest[("dq_results", "csv")] == 23
    tests = {r["test_name"]: r for r in warehouse.verify_published(spark, folder).collect()}
    assert tests["sessions_by_channel_exists"]["passed"]
    contracts = warehouse.check_table_contracts(spark, folder).collect()
    assert all(r["passed"] for r in contracts)


def test_publish_roundtrip(spark, small_root):
    rows = warehouse.publish_roundtrip(spark, small_root).collect()
    assert len(rows) == 20 and all(r["same_rows"] for r in rows)


def test_results_do_not_depend_on_partition_count(spark, small_root):
    from starkit.plans import revenue
    from tests.oracle import compare_rows

    jobs = (revenue.gross_revenue, revenue.revenue_by_year, activity.plan_switches, activity.session_gaps,
            activity.player_activity_concentration, approximate.approx_players_by_channel)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append([job(spark, small_root).collect() for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for a, b in zip(*results):
        assert compare_rows(a, b) == []
