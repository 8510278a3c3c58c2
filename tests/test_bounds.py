"""Jobs without reference SQL, checked against brute-force answers over the same tables."""

from pyspark.sql import functions as F

from starkit.functions.text import snake_case
from starkit.plans import activity, approximate, insights, schema_report
from starkit.sources.specs import SOURCE_NAMES
from starkit.sources.tables import load_raw, load_typed


def test_daily_active_players_within_five_percent(spark, small_root):
    typed = load_typed(spark, small_root, "user_play_session").where(
        F.col("start_datetime").isNotNull() & F.col("user_id").isNotNull())
    exact = {r[0]: (r[1], r[2]) for r in typed.groupBy(F.to_date("start_datetime")).agg(
        F.count(F.lit(1)), F.count_distinct("user_id")).collect()}
    got = approximate.approx_daily_active_players(spark, small_root).collect()
    assert {r["session_date"] for r in got} == set(exact)
    for r in got:
        rows, players = exact[r["session_date"]]
        assert r["sessions"] == rows
        assert abs(r["players_estimate"] - players) <= 0.05 * players


def test_plan_adoption_estimates_within_two_percent(spark, small_root):
    exact = {r["billing_type"]: r["unique_users"] for r in insights.plan_adoption(spark, small_root).collect()}
    got = {r["billing_type"]: r["unique_users_estimate"]
           for r in approximate.approx_plan_adoption(spark, small_root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.02 * exact[k] for k in exact)


def test_quantiles_have_one_percent_rank_error(spark, small_root):
    latest = insights.with_channel_group(activity.session_latest_versions(spark, small_root),
                                         load_typed(spark, small_root, "channel_code"))
    durations = {}
    for r in latest.where(F.col("duration_seconds") >= 0).select("channel_group", "duration_seconds").collect():
        durations.setdefault(r[0], []).append(r[1])
    for r in approximate.session_duration_quantiles(spark, small_root).collect():
        values = sorted(durations[r["channel_group"]])
        n = len(values)
        assert r["timed_sessions"] == n
        for q, col in ((0.5, "p50_seconds"), (0.9, "p90_seconds"), (0.99, "p99_seconds")):
            assert r[col] in values
            # With ties the value covers a range of ranks; one of them must be within 1% of q*n.
            below = sum(1 for v in values if v < r[col])
            not_above = sum(1 for v in values if v <= r[col])
            assert below - 0.01 * n - 1 <= q * n <= not_above + 0.01 * n + 1


def test_heavy_hitters_match_exact_counts(spark, small_root):
    sessions = load_raw(spark, small_root, "user_play_session").where(F.col("user_id").isNotNull())
    total = sessions.count()
    counts = {r[0]: r[1] for r in sessions.groupBy("user_id").count().collect()}
    got = {r["user_id"]: r["sessions_estimate"] for r in approximate.heavy_hitter_players(spark, small_root).collect()}
    assert {u for u, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[u] >= 0.005 * total and abs(c - counts[u]) <= 0.001 * total for u, c in got.items())


def test_typed_profile_counts_rows_and_nulls(spark, small_root):
    got = {(r["source"], r["column_name"]): r for r in schema_report.typed_source_profile(spark, small_root).collect()}
    for name in SOURCE_NAMES:
        typed = load_typed(spark, small_root, name)
        rows = typed.count()
        for field in typed.schema.fields:
            r = got[(name, field.name)]
            assert r["row_count"] == rows
            assert r["null_count"] == typed.where(F.col(f"`{field.name}`").isNull()).count()
            assert r["data_type"] == field.dataType.simpleString()


def test_header_reports(spark, small_root):
    rows = schema_report.normalize_column_names(spark, small_root).collect()
    for name in SOURCE_NAMES:
        raw = load_raw(spark, small_root, name).columns
        mine = sorted((r["column_ordinal"], r["raw_name"], r["normalized_name"]) for r in rows if r["table_name"] == name)
        assert mine == [(i, c, snake_case(c)) for i, c in enumerate(raw, start=1)]
    aliases = {r["table_name"]: r for r in schema_report.resolve_column_aliases(spark, small_root).collect()}
    assert aliases["channel_code"]["source_name"] == "play_session_channel_code" and aliases["channel_code"]["renamed"]
    assert aliases["plan_catalog"]["source_name"] == "payment_frequency_code" and not aliases["plan_catalog"]["renamed"]
