"""Builds and chains of several jobs, and models measured on days they have not seen."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deskpulse.operators.forecast import backtest
from deskpulse.operators.risk import model_quality
from deskpulse.plans import models
from deskpulse.sources.tables import Tables
from deskpulse.sources.warehouse import Warehouse

START = dt.date(2025, 3, 18)


@pytest.fixture()
def wh(spark, sf0001, scratch):
    return Warehouse(spark, f"{scratch}/wh", base=sf0001)


def counts(frame):
    return {row["table_name"]: row["row_count"] for row in frame.collect()}


def test_building_twice_adds_to_the_run_log_only(spark, sf0001, scratch):
    tables, wh = Tables(spark, sf0001), Warehouse(spark, f"{scratch}/new")
    first = counts(models.build_warehouse(wh, tables, tables["landing_rows"], START, 21))
    assert len(first) == 11 and first["dim_date"] == first["run_log"] == 21
    assert first["dim_agents"] == tables["dim_agents"].count() and first["daily_facts"] > 0
    assert first["fact_agent_risk"] == wh.read("daily_facts").select("agent_id").distinct().count()
    assert counts(models.build_warehouse(wh, tables, tables["landing_rows"], START, 21)) == first | {"run_log": 42}


def test_nightly_refresh_reports_each_step(spark, wh, sf0001):
    lines = Tables(spark, sf0001)["landing_rows"]
    steps = models.nightly_refresh(wh, lines, "2025-04-01").collect()
    assert [(s.step, s.job, s.status) for s in steps] == [(1, "daily_load", "Success"), (2, "kpi_anomalies", "Success"),
                                                          (3, "agent_risk", "Success"), (4, "team_forecast", "Success")]
    day = wh.read("daily_facts").where("date_id = 20250401")
    assert steps[0].rows == day.select("team_id").distinct().count()
    assert [s.rows for s in steps[1:]] == [wh.read(t).count() for t in ("fact_kpi_anomalies", "fact_agent_risk", "agg_team_predictions")]


@pytest.mark.parametrize("change, status", [("missing", "Failed"), ("invalid", "Skipped")])
def test_nightly_refresh_stops_after_a_load_without_rows(spark, wh, sf0001, change, status):
    lines = Tables(spark, sf0001)["landing_rows"]
    lines = (lines.where("file_path != 'chat/2025-04-01.csv'") if change == "missing"
             else lines.withColumn("items_handled", F.lit("many")))  # made up for the test
    assert [tuple(s) for s in models.nightly_refresh(wh, lines, "2025-04-01").collect()] == [(1, "daily_load", status, 0)]
    assert not wh.exists("fact_kpi_anomalies")
    assert wh.read("run_log").where(F.col("run_date") == "2025-04-01").orderBy(F.desc("log_id")).first().status == status


def history(spark, last_value=None):
    rows = [(1, "a", START + dt.timedelta(days=i), 100 + 10 * i, 4.0, 0.5 + i / 100, None, 0.9) for i in range(21)]
    if last_value is not None:
        rows[-1] = (*rows[-1][:3], last_value, *rows[-1][4:])
    return spark.createDataFrame(rows, "team_id bigint, team_name string, full_date date, total_items_handled bigint, avg_csat double,"
                                       " avg_resolution_rate double, avg_aht double, avg_sla_compliance double")


def test_backtest_of_straight_lines_is_exact(spark):
    found = {r.predicted_kpi: tuple(r)[1:] for r in backtest(history(spark)).collect()}
    assert set(found) == {"total_items_handled", "avg_csat", "avg_resolution_rate", "avg_sla_compliance"}
    for teams, points, error, coverage in found.values():
        assert (teams, points, coverage) == (1, 7, 1.0) and error == pytest.approx(0, abs=1e-12)


def test_backtest_does_not_see_the_last_week(spark):
    found = {r.predicted_kpi: r for r in backtest(history(spark, last_value=370)).collect()}["total_items_handled"]
    assert found.mean_abs_error == pytest.approx(10) and found.coverage == pytest.approx(6 / 7)  # 300 expected, 370 seen
    assert backtest(history(spark).limit(0)).count() == 0


def test_model_quality_counts_agree(spark, sf001):
    facts = Tables(spark, sf001)["daily_facts"]
    rows = model_quality(facts, trees=20, max_depth=12).collect()
    assert rows
    for r in rows:
        assert r.agreement == pytest.approx((r.facts - r.labelled - r.flagged + 2 * r.hits) / r.facts)
    assert sum(r.agreement * r.facts for r in rows) > sum(r.facts - r.labelled for r in rows)
    last = facts.agg(F.max("date_id")).first()[0]
    assert model_quality(facts.where(F.col("date_id") == last)).count() == 0
