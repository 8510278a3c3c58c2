"""Physical plans: no Python evaluation, lookups broadcast, filters reach the scan."""

from starkit.plans import activity, insights, revenue


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_hot_paths(spark, small_root):
    for df in (insights.sessions_by_status(spark, small_root), revenue.gross_revenue(spark, small_root),
               activity.player_session_summary(spark, small_root)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_code_tables_are_broadcast(spark, small_root):
    assert "BroadcastHashJoin" in plan_text(revenue.gross_revenue(spark, small_root))
    assert "BroadcastHashJoin" in plan_text(insights.sessions_by_status(spark, small_root))


def test_old_versions_are_dropped_before_the_shuffle(spark, small_root):
    text = plan_text(activity.session_latest_versions(spark, small_root))
    assert "WindowGroupLimit" in text[text.index("Exchange"):]


def test_only_needed_columns_are_read(spark, small_root):
    text = plan_text(insights.sessions_by_status(spark, small_root))
    assert "ReadSchema: struct<status_code:string>" in text


def test_sessions_are_counted_before_meeting_the_channel_table(spark, small_root):
    from starkit.plans.insights import count_sessions_by_channel
    from starkit.sources.tables import load_typed

    df = count_sessions_by_channel(load_typed(spark, small_root, "user_play_session"),
                                   load_typed(spark, small_root, "channel_code"))
    text = plan_text(df)
    join_at = text.index("BroadcastHashJoin")
    # The per-code partial aggregate sits below the join, so only one row per code is joined.
    assert "partial_count(play_session_id" in text[join_at:]
