"""The three scoring jobs, table creation and the nightly chain.

Each scoring job computes its result, replaces its result table (an empty
typed table when nothing qualifies) and returns the written rows together
with a one-row summary.  Reading the rows back from the written table means
callers never recompute the model.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from deskpulse.functions.dates import day_range, to_date_value
from deskpulse.operators.anomalies import kpi_anomalies
from deskpulse.operators.dimensions import base_team_dimension
from deskpulse.operators.forecast import team_forecast
from deskpulse.operators.risk import agent_risk
from deskpulse.operators.runlog import now_ntz
from deskpulse.plans.loads import MissingFileError, run_backfill, run_daily_load
from deskpulse.sources.warehouse import Warehouse

log = logging.getLogger("deskpulse.jobs")

WAREHOUSE_TABLES = ["dim_service_lines", "dim_channels", "dim_teams", "dim_agents", "dim_date",
                    "daily_facts", "team_daily", "fact_kpi_anomalies", "fact_agent_risk",
                    "agg_team_predictions", "run_log", "landing_quarantine", "event_quarantine"]


@dataclass
class JobResult:
    rows: DataFrame
    summary: DataFrame

    def report(self, job: str) -> dict:
        """Collect the one-row summary and log it."""
        values = self.summary.first().asDict()
        log.info("%s: %s", job, ", ".join(f"{k}={v}" for k, v in values.items()))
        return values


def create_tables(wh: Warehouse) -> DataFrame:
    """Create every warehouse table that does not exist; existing tables (and
    the dimensions seeded in them) are left untouched.  Any error other than
    "already exists" propagates.  Lists each table with its rows and whether
    its stored columns are the declared ones."""
    created = [(name, wh.create(name)) for name in WAREHOUSE_TABLES]
    listed = wh.spark.createDataFrame(created, "table_name string, created boolean")
    stored = [wh.read(name).agg(F.count("*").alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count", F.lit(wh.matches_schema(name)).alias("columns_match")) for name in WAREHOUSE_TABLES]
    return listed.join(reduce(DataFrame.unionByName, stored), "table_name")


def seed_dimensions(wh: Warehouse, service_lines: DataFrame, channels: DataFrame, teams: DataFrame | None = None,
                    agents: DataFrame | None = None) -> bool:
    """Seed service lines, channels, teams (the base teams if none are given)
    and agents, only into an empty warehouse; once service lines exist their
    ids are kept.  Returns whether it seeded."""
    wh.create("dim_service_lines")
    if not wh.read("dim_service_lines").isEmpty():
        return False
    wh.overwrite("dim_channels", channels)
    wh.overwrite("dim_teams", base_team_dimension(service_lines, channels) if teams is None else teams)
    if agents is not None:
        wh.overwrite("dim_agents", agents)
    wh.overwrite("dim_service_lines", service_lines)  # last, so that a seeding that broke off is done again
    return True


def build_warehouse(wh: Warehouse, dimensions: Mapping[str, DataFrame], landing: DataFrame, start, days: int,
                    as_of: dt.datetime | None = None) -> DataFrame:
    """Creates and seeds all tables, loads a range of landing days and scores the result.

    Returns each table's number of rows, quarantines left out.  Running it
    again adds rows to the run log only.
    """
    for name in WAREHOUSE_TABLES:
        wh.create(name)
    seed_dimensions(wh, *[dimensions[name] for name in ("dim_service_lines", "dim_channels", "dim_teams", "dim_agents")])
    run_backfill(wh, landing, start, days, as_of=as_of)
    run_anomaly_job(wh, as_of)
    run_risk_job(wh, day_range(start, days)[-1], as_of)
    run_forecast_job(wh, as_of)
    return reduce(DataFrame.unionByName, [wh.read(name).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
                                          for name in WAREHOUSE_TABLES if not name.endswith("_quarantine")])


def run_logged(wh: Warehouse, pipeline_name: str, run_date: dt.date, job, as_of=None):
    """Run ``job()`` and append its run-log row: Success with the rows it
    reports (``job`` returns an int or a JobResult), or Failed with the error
    message, which is then re-raised."""
    import time
    from deskpulse.operators.runlog import log_rows, run_start
    started, run = time.time(), run_start()
    try:
        result = job()
        rows = result if isinstance(result, int) else result.rows.count()
        entry = {"status": "Success", "rows_loaded": rows, "error_message": None}
    except Exception as exc:
        entry = {"status": "Failed", "rows_loaded": 0, "error_message": str(exc)}
        result = exc
    entry.update(run_date=run_date, pipeline_name=pipeline_name, duration_secs=int(time.time() - started),
                 logged_at=as_of or now_ntz())
    wh.append("run_log", log_rows(wh.spark, [entry], run))
    if isinstance(result, Exception):
        raise result
    return result


def run_anomaly_job(wh: Warehouse, as_of: dt.datetime | None = None, trees: int = 100,
                    seed: int = 42) -> JobResult:
    rows = kpi_anomalies(wh.read("team_daily"), trees=trees, seed=seed)
    stamped = rows.select(
        F.xxhash64("team_id", "date_id", "kpi_name").alias("anomaly_id"), "*",
        F.lit(as_of or now_ntz()).cast("timestamp_ntz").alias("detected_at"))
    wh.overwrite("fact_kpi_anomalies", stamped)
    written = wh.read("fact_kpi_anomalies").select("team_id", "date_id", "kpi_name",
                                                   "anomaly_score", "is_anomaly")
    summary = written.agg(F.count("*").alias("row_count"),
                          F.count_distinct("team_id").alias("team_count"),
                          F.count_if("is_anomaly").alias("flagged_count"))
    result = JobResult(written, summary)
    result.report("kpi_anomalies")
    return result


def run_risk_job(wh: Warehouse, scored_date: dt.date, as_of: dt.datetime | None = None,
                 trees: int = 100, seed: int = 42) -> JobResult:
    rows, _model = agent_risk(wh.read("daily_facts"), scored_date, trees=trees, seed=seed)
    stamped = rows.select(
        F.xxhash64("agent_id", "scored_date").alias("risk_id"), "*",
        F.lit(as_of or now_ntz()).cast("timestamp_ntz").alias("scored_at"))
    wh.overwrite("fact_agent_risk", stamped)
    written = wh.read("fact_agent_risk").select("agent_id", "scored_date", "risk_score",
                                                "risk_flag", "top_risk_factor")
    summary = written.agg(F.count("*").alias("row_count"),
                          F.count_distinct("agent_id").alias("agent_count"),
                          F.count_if("risk_flag").alias("flagged_count"))
    result = JobResult(written, summary)
    result.report("agent_risk")
    return result


def run_forecast_job(wh: Warehouse, as_of: dt.datetime | None = None, days: int = 7) -> JobResult:
    rows = team_forecast(wh.read("team_daily"), wh.read("dim_date"), wh.read("dim_teams"), days)
    stamped = rows.select(
        F.xxhash64("team_id", "prediction_date", "predicted_kpi").alias("pred_id"), "*",
        F.lit(as_of or now_ntz()).cast("timestamp_ntz").alias("generated_at"))
    wh.overwrite("agg_team_predictions", stamped)
    written = wh.read("agg_team_predictions").select(
        "team_id", "prediction_date", "predicted_kpi", "predicted_value", "lower_bound", "upper_bound")
    summary = written.agg(F.count("*").alias("row_count"),
                          F.count_distinct("team_id").alias("team_count"))
    result = JobResult(written, summary)
    result.report("team_forecast")
    return result


def run_merge_team_daily(wh: Warehouse, facts: DataFrame, as_of: dt.datetime | None = None) -> int:
    """Merge the rollup of ``facts`` into ``team_daily`` over the days it
    covers and log the run; returns the affected-row count (the number of
    rollup rows, each of which updated or inserted one team-day)."""
    from deskpulse.operators.merge import merge_rollup
    from deskpulse.operators.rollups import team_daily_rollup

    def merge() -> int:
        source = team_daily_rollup(facts)
        staged, staging = wh._stage("team_daily", source.select(
            F.lit(None).cast("bigint").alias("agg_id"), *source.columns))
        keys = sorted(r[0] for r in staged.select("date_id").distinct().collect())
        target = wh.read("team_daily").where(F.col("date_id").isin(keys))
        wh.replace_partitions("team_daily", merge_rollup(target, staged.drop("agg_id")))
        affected = staged.count()
        wh._drop_staging(staging)
        log.info("team_daily merge: affected_rows=%d", affected)
        return affected

    run_day = (as_of or now_ntz()).date()
    return run_logged(wh, "team_daily_merge", run_day, merge, as_of)


def nightly_refresh(wh: Warehouse, landing: DataFrame, day, scored_date: dt.date | None = None,
                    as_of: dt.datetime | None = None) -> DataFrame:
    """Daily load, then anomalies, risk and forecast on the refreshed tables.

    Returns one row per step that ran: its status and the team-days it merged
    or the rows it produced.  After a load that lacks a file or has no valid
    line, the chain stops and the model tables stay as they are.
    """
    run_day = to_date_value(day)
    try:
        load = run_daily_load(wh, landing, run_day, as_of=as_of)
        steps = [("daily_load", load.statuses[run_day], load.team_rows[run_day])]
    except MissingFileError as missing:
        log.error("nightly refresh stopped: %s", missing)
        steps = [("daily_load", "Failed", 0)]
    if steps[0][1] == "Success":
        for name, job in (("kpi_anomalies", lambda: run_anomaly_job(wh, as_of=as_of)),
                          ("agent_risk", lambda: run_risk_job(wh, scored_date or run_day, as_of=as_of)),
                          ("team_forecast", lambda: run_forecast_job(wh, as_of=as_of))):
            steps.append((name, "Success", run_logged(wh, name, run_day, job, as_of).rows.count()))
    return wh.spark.createDataFrame([(i + 1, n, s, r) for i, (n, s, r) in enumerate(steps)],
                                    "step int, job string, status string, rows bigint")
