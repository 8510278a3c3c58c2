"""Named jobs: every job takes (spark, source_root) and returns a DataFrame."""

from __future__ import annotations

from starkit.plans import (
    activity,
    approximate,
    incremental,
    insights,
    integrity,
    parsing,
    players,
    revenue,
    schema_report,
    warehouse,
)

JOBS = {
    # Warehouse model, quality and publishing
    "warehouse_build": warehouse.warehouse_build,
    "dim_user": warehouse.dim_user,
    "dim_user_registration": warehouse.dim_user_registration,
    "dim_payment_frequency": warehouse.dim_payment_frequency,
    "dim_plan": warehouse.dim_plan,
    "dim_channel": warehouse.dim_channel,
    "dim_status": warehouse.dim_status,
    "fact_play_session": warehouse.fact_play_session,
    "fact_user_plan": warehouse.fact_user_plan,
    "fact_payment_detail": warehouse.fact_payment_detail,
    "dq_report": warehouse.dq_report,
    "dq_gate": warehouse.dq_gate,
    "warehouse_verification": warehouse.warehouse_verification,
    "table_contract_check": warehouse.table_contract_check,
    "publish_roundtrip": warehouse.publish_roundtrip,
    # Insights and revenue
    "sessions_by_channel": insights.sessions_by_channel,
    "sessions_by_status": insights.sessions_by_status,
    "plan_adoption": insights.plan_adoption,
    "channel_groups": insights.channel_groups,
    "billing_types": insights.billing_types,
    "frequency_periods": insights.frequency_periods,
    "one_time_flags": insights.one_time_flags,
    "gross_revenue": revenue.gross_revenue,
    "plan_year_overlap": revenue.plan_year_overlap,
    "plan_row_revenue": revenue.plan_row_revenue,
    "revenue_by_plan": revenue.revenue_by_plan,
    "revenue_by_billing_type": revenue.revenue_by_billing_type,
    "revenue_by_year": revenue.revenue_by_year,
    "active_plans_by_month": revenue.active_plans_by_month,
    "plan_churn_by_month": revenue.plan_churn_by_month,
    "revenue_by_cohort": revenue.revenue_by_cohort,
    # Player and session activity
    "session_latest_versions": activity.session_latest_versions,
    "player_session_summary": activity.player_session_summary,
    "top_players_by_score": activity.top_players_by_score,
    "player_activity_concentration": activity.player_activity_concentration,
    "session_duration_by_channel": activity.session_duration_by_channel,
    "channel_status_matrix": activity.channel_status_matrix,
    "daily_sessions_by_channel": activity.daily_sessions_by_channel,
    "monthly_player_cohorts": activity.monthly_player_cohorts,
    "players_without_registration": activity.players_without_registration,
    "plan_switches": activity.plan_switches,
    "registrations_without_plan": activity.registrations_without_plan,
    "payment_method_mix": activity.payment_method_mix,
    "session_gaps": activity.session_gaps,
    "session_active_plan": players.session_active_plan,
    "linked_accounts": players.linked_accounts,
    "peak_concurrent_sessions": players.peak_concurrent_sessions,
    "player_return_forecast": players.player_return_forecast,
    "session_upsert_merge": incremental.session_upsert_merge,
    # Approximate answers for very large histories
    "approx_players_by_channel": approximate.approx_players_by_channel,
    "approx_daily_active_players": approximate.approx_daily_active_players,
    "approx_plan_adoption": approximate.approx_plan_adoption,
    "session_duration_quantiles": approximate.session_duration_quantiles,
    "heavy_hitter_players": approximate.heavy_hitter_players,
    # Integrity reports
    "inferred_users": integrity.inferred_users,
    "all_user_ids": integrity.all_user_ids,
    "orphan_sessions": integrity.orphan_sessions,
    "orphan_plan_periods": integrity.orphan_plan_periods,
    "orphan_plan_payments": integrity.orphan_plan_payments,
    "unknown_channel_codes": integrity.unknown_channel_codes,
    "unknown_status_codes": integrity.unknown_status_codes,
    "duplicate_session_rows": integrity.duplicate_session_rows,
    "session_version_conflicts": integrity.session_version_conflicts,
    "conflicting_profiles": integrity.conflicting_profiles,
    "inverted_periods": integrity.inverted_periods,
    "session_quarantine": integrity.session_quarantine,
    "late_session_report": integrity.late_session_report,
    # Typing rules and schema reports
    "null_token_cleanup": parsing.null_token_cleanup,
    "session_times_parsed": parsing.session_times_parsed,
    "plan_dates_parsed": parsing.plan_dates_parsed,
    "payment_expiry_parsed": parsing.payment_expiry_parsed,
    "session_scores_typed": parsing.session_scores_typed,
    "plan_costs_cleaned": parsing.plan_costs_cleaned,
    "session_durations": parsing.session_durations,
    "normalize_column_names": schema_report.normalize_column_names,
    "resolve_column_aliases": schema_report.resolve_column_aliases,
    "typed_source_profile": schema_report.typed_source_profile,
}
