"""Every query with reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import os

import pytest

from deskpulse.plans import catalog
from deskpulse.sql import reference_sql
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark

RUNS = {
    "team_daily_rollup": catalog.team_daily_rollup_query,
    "team_kpis_long": catalog.team_kpis_long,
    "build_date_dimension": catalog.build_date_dimension,
    "extend_date_dimension": catalog.extend_date_dimension,
    "build_team_dimension": catalog.build_team_dimension,
    "agent_roster": catalog.agent_roster,
    "resolve_target_channels": catalog.resolve_target_channels,
    "validate_landing": catalog.validate_landing,
    "conform_landing_rows": catalog.conform_landing_rows,
    "landing_file_inventory": catalog.landing_file_inventory,
    "day_load_status": catalog.day_load_status,
    "check_channel_kpis": catalog.check_channel_kpis,
    "check_references": catalog.check_references,
    "roster_mismatch_facts": catalog.roster_mismatch_facts,
    "available_team_kpis": catalog.available_team_kpis,
    "impute_team_medians": catalog.impute_team_medians,
    "standardize_team_kpis": catalog.standardize_team_kpis,
    "channel_risk_thresholds": catalog.channel_risk_thresholds,
    "agent_day_risk_labels": catalog.agent_day_risk_labels,
    "impute_global_medians": catalog.impute_global_medians,
    "standardize_risk_features": catalog.standardize_risk_features,
    "team_kpi_history": catalog.team_kpi_history,
    "forecast_eligible_series": catalog.forecast_eligible_series,
    "team_trend_fits": catalog.team_trend_fits,
    "team_forecast": catalog.team_forecast,
    "forecast_from_facts": catalog.forecast_from_facts,
    "forecast_report": catalog.forecast_report,
    "forecast_backtest": catalog.forecast_backtest,
    "executive_overview": catalog.executive_overview,
    "channel_vs_target": catalog.channel_vs_target,
    "team_scorecard": catalog.team_scorecard,
    "service_line_comparison": catalog.service_line_comparison,
    "agent_drilldown": catalog.agent_drilldown,
    "kpi_trends": catalog.kpi_trends,
    "run_status_summary": catalog.run_status_summary,
    "recent_runs": catalog.recent_runs,
    "run_health": catalog.run_health,
    "daily_load": catalog.daily_load,
    "replay_daily_loads": catalog.replay_daily_loads,
    "backfill_range": catalog.backfill_range,
    "append_facts_strict": catalog.append_facts_strict,
    "write_landing_files": catalog.write_landing_files,
    "merge_team_daily": catalog.merge_team_daily,
    "upsert_landing_into_facts": catalog.upsert_landing_into_facts,
    "stream_quarantine_events": catalog.stream_quarantine_events,
    "latest_event_snapshots": catalog.latest_event_snapshots,
    "late_event_report": catalog.late_event_report,
    "facts_before_hire": catalog.facts_before_hire,
    "agent_team_spans": catalog.agent_team_spans,
    "landing_reason_counts": catalog.landing_reason_counts,
    "restated_team_kpis": catalog.restated_team_kpis,
    "monthly_review": catalog.monthly_review,
}
ORDERED = {"agent_drilldown", "forecast_report", "recent_runs"}


def test_every_reference_has_a_run():
    assert set(reference_sql()) == set(RUNS)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(RUNS))
def test_matches_reference(spark, data_dir, name, scale):
    tables = f"{data_dir}/{scale}"
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables in the test data")
    actual = rows_of_spark(RUNS[name](spark, tables))
    expected = rows_of_duck(duck(tables), reference_sql()[name])
    assert_same(actual, expected, ordered=name in ORDERED)
