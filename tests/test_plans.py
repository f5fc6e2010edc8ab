"""Plan shape: filters reach the scan, aggregates combine map-side, Python
runs only in the isolation forest, and no window spans a whole fact table."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from deskpulse.operators.rollups import team_daily_rollup
from deskpulse.plans import catalog
from deskpulse.sources.warehouse import Warehouse


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas")
FOREST_QUERIES = {"team_isolation_scores"}
READ_ONLY = ["team_daily_rollup_query", "team_kpis_long", "build_date_dimension", "build_team_dimension",
             "agent_roster", "resolve_target_channels", "validate_landing", "conform_landing_rows",
             "landing_file_inventory", "day_load_status", "check_channel_kpis", "check_references",
             "roster_mismatch_facts", "available_team_kpis", "impute_team_medians", "standardize_team_kpis",
             "team_isolation_scores", "channel_risk_thresholds", "approx_channel_risk_thresholds",
             "agent_day_risk_labels", "impute_global_medians", "approx_global_kpi_medians",
             "standardize_risk_features", "team_kpi_history", "forecast_eligible_series", "team_trend_fits",
             "forecast_from_facts", "executive_overview", "channel_vs_target", "team_scorecard",
             "service_line_comparison", "agent_drilldown", "kpi_trends", "run_status_summary", "recent_runs",
             "run_health", "stream_quarantine_events", "latest_event_snapshots", "late_event_report",
             "approx_active_agents_daily", "facts_before_hire", "agent_team_spans", "landing_reason_counts"]


@pytest.mark.parametrize("name", READ_ONLY)
def test_python_only_in_the_forest(spark, sf0001, name):
    plan = plan_of(getattr(catalog, name)(spark, sf0001))
    has_python = any(node in plan for node in PYTHON_NODES)
    assert has_python == (name in FOREST_QUERIES), plan


# Ordinals over the fixed service-line (2 rows) and channel (8 rows) tables.
FIXED_DIMENSION_ORDINALS = {"build_team_dimension"}


@pytest.mark.parametrize("name", [n for n in READ_ONLY if n not in FIXED_DIMENSION_ORDINALS])
def test_no_window_without_partitioning(spark, sf0001, name):
    plan = plan_of(getattr(catalog, name)(spark, sf0001))
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            spec = re.findall(r"windowspecdefinition\(([^,)]*)", line)
            assert all(s and not s.startswith("specifiedwindowframe") and not s.strip().startswith("ROWS")
                       for s in spec), line


def test_day_filter_prunes_partitions(spark, sf0001, tmp_path):
    wh = Warehouse(spark, str(tmp_path), base=sf0001)
    wh.replace_partitions("daily_facts", wh.read("daily_facts"), reads_target=False)
    df = team_daily_rollup(wh.read("daily_facts").where(F.col("date_id").isin([20250101, 20250102])))
    plan = plan_of(df)
    assert re.search(r"PartitionFilters: \[.*date_id", plan), plan
    assert "HashAggregate" in plan and "partial_sum" in plan
    assert os.path.isdir(os.path.join(str(tmp_path), "daily_facts", "date_id=20250101"))


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_of(catalog.roster_mismatch_facts(spark, sf0001))
    schema = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    facts_scan = [s for s in schema if "metric_id" in s]
    assert facts_scan and all("csat_score" not in s for s in facts_scan), plan
