"""Ready-made runs over a folder of tables, one per named query.

Every function takes ``(spark, tables_dir)``: ``tables_dir`` holds the
warehouse tables (``daily_facts``, ``team_daily``, dimensions, ``landing_rows``,
``metric_events``, ``run_log``, ``kpi_targets``, ``kpi_bands``) as Parquet.
Read-only analyses read it directly.  Jobs that write (loads, merges, model
tables, streams) first copy the tables they change into a fresh warehouse
under the session's shared folder, run there and return the rows they wrote,
so the source folder is never modified.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from deskpulse.functions.dates import date_key, day_range, key_of
from deskpulse.operators import anomalies as an
from deskpulse.operators import dimensions as dims
from deskpulse.operators import forecast as fc
from deskpulse.operators import landing as ld
from deskpulse.operators import quality as q
from deskpulse.operators import reports as rp
from deskpulse.operators import reviews as rv
from deskpulse.operators import risk as rk
from deskpulse.operators import runlog as rl
from deskpulse.operators.constraints import check_constraints
from deskpulse.operators.merge import merge_rollup
from deskpulse.operators.reconcile import reconcile_facts
from deskpulse.operators.rollups import ROLLUP_COLUMNS, kpis_long, rollup_from_parts, team_daily_rollup
from deskpulse.operators.value_counts import thresholds_from_counts
from deskpulse.plans import loads, models
from deskpulse.schemas import FACT_COLUMNS, FACT_KPIS, TABLE_SCHEMAS
from deskpulse.session import new_work_dir, shared_dir
from deskpulse.sources.landing import write_landing_files as _write_landing
from deskpulse.sources.tables import Tables
from deskpulse.sources.warehouse import Warehouse
from deskpulse.streaming import events as ev
from deskpulse.streaming.alerts import read_alerts, start_alert_stream
from deskpulse.streaming.ingest import read_event_table, start_fact_stream

# Parameters of the standard runs.
LANDING_START = dt.date(2025, 3, 18)
LANDING_DAYS = 21
DAILY_LOAD_DAY = dt.date(2025, 4, 1)
APPEND_DAY = dt.date(2025, 4, 2)
SCORED_DATE = dt.date(2025, 3, 25)
DRILLDOWN_AGENT = 42
REPORT_DAYS = 90


def _t(spark, tables_dir) -> Tables:
    return Tables(spark, tables_dir)


def scratch_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """A new warehouse under the shared folder layered over ``tables_dir``.

    Jobs write to the new folder only, so the source folder is never changed.
    """
    return Warehouse(spark, new_work_dir(spark, "warehouse"), base=tables_dir)


# ---------------------------------------------------------------- rollups
def team_daily_rollup_query(spark, tables_dir) -> DataFrame:
    """One row per team and day of the fact table: total items and exact half-up means of nine KPIs."""
    return team_daily_rollup(_t(spark, tables_dir)["daily_facts"])


def merge_team_daily(spark, tables_dir) -> DataFrame:
    """Merge the rollup of all facts into ``team_daily`` over the touched days."""
    wh = scratch_warehouse(spark, tables_dir)
    models.run_merge_team_daily(wh, _t(spark, tables_dir)["daily_facts"])
    return wh.read("team_daily")


def team_kpis_long(spark, tables_dir) -> DataFrame:
    """The stored rollup reshaped to one row per team, day and measure."""
    return kpis_long(_t(spark, tables_dir)["team_daily"])


# ---------------------------------------------------------------- dimensions
def build_date_dimension(spark, tables_dir) -> DataFrame:
    """Calendar rows for every day between the first and last day used by facts and rollups."""
    t = _t(spark, tables_dir)
    return dims.covering_date_dimension(t["daily_facts"], t["team_daily"])


def extend_date_dimension(spark, tables_dir) -> DataFrame:
    """The date dimension plus the landing days it lacks, written back."""
    wh = scratch_warehouse(spark, tables_dir)
    needed = dims.landing_dates(_t(spark, tables_dir)["landing_rows"])
    wh.overwrite("dim_date", dims.extend_date_dimension(wh.read("dim_date"), needed))
    return wh.read("dim_date")


def build_team_dimension(spark, tables_dir) -> DataFrame:
    """The base teams: every service line crossed with every channel and direction."""
    t = _t(spark, tables_dir)
    return dims.base_team_dimension(t["dim_service_lines"], t["dim_channels"])


def agent_roster(spark, tables_dir) -> DataFrame:
    """Each agent with current team and channel names."""
    t = _t(spark, tables_dir)
    return dims.agent_roster(t["dim_agents"], t["dim_teams"], t["dim_channels"])


def resolve_target_channels(spark, tables_dir) -> DataFrame:
    """Channel ids for the caller's KPI targets; unmatched names reported."""
    t = _t(spark, tables_dir)
    return dims.resolve_target_channels(t["kpi_targets"], t["dim_channels"])


# ---------------------------------------------------------------- landing and quality
def _assessed(spark, tables_dir, lines=None) -> DataFrame:
    t = _t(spark, tables_dir)
    lines = t["landing_rows"] if lines is None else lines
    return q.assess_landing(lines, t["dim_agents"], t["dim_teams"], t["dim_channels"])


def validate_landing(spark, tables_dir) -> DataFrame:
    """Landing lines that break the fact schema, keys or file date, with their reasons."""
    wh = scratch_warehouse(spark, tables_dir)
    with loads.assessed_once(wh, _t(spark, tables_dir)["landing_rows"]) as assessed:
        loads.quarantine_lines(wh, assessed, [])
    return wh.read("landing_quarantine").select("file_path", "line_no", "reasons")


def conform_landing_rows(spark, tables_dir) -> DataFrame:
    """Landing lines whose values parse and fit, typed as fact columns."""
    return q.conformed_lines(_t(spark, tables_dir)["landing_rows"])


def landing_file_inventory(spark, tables_dir) -> DataFrame:
    """Per channel folder and day of the landing range: file present and line count."""
    return ld.landing_file_inventory(spark, _t(spark, tables_dir)["landing_rows"],
                                     LANDING_START, LANDING_DAYS)


def day_load_status(spark, tables_dir) -> DataFrame:
    """Per landing day: files present, valid rows and the status a daily load would log."""
    lines = ld.lines_for_days(_t(spark, tables_dir)["landing_rows"],
                              day_range(LANDING_START, LANDING_DAYS))
    return ld.day_load_status(spark, _assessed(spark, tables_dir, lines), LANDING_START, LANDING_DAYS)


def check_channel_kpis(spark, tables_dir) -> DataFrame:
    """Facts whose optional KPIs do not match their channel (stray or missing)."""
    t = _t(spark, tables_dir)
    return q.check_channel_kpis(t["daily_facts"], t["dim_channels"])


def check_references(spark, tables_dir) -> DataFrame:
    """Foreign-key values with no dimension row, with the number of rows holding each."""
    t = _t(spark, tables_dir)
    names = ["dim_service_lines", "dim_channels", "dim_teams", "dim_agents", "dim_date",
             "daily_facts", "team_daily"]
    return q.check_references({n: t[n] for n in names})


def roster_mismatch_facts(spark, tables_dir) -> DataFrame:
    """Facts whose team differs from the agent's current roster team."""
    t = _t(spark, tables_dir)
    return q.roster_mismatch_facts(t["daily_facts"], t["dim_agents"])


def facts_before_hire(spark, tables_dir) -> DataFrame:
    """Facts dated before the agent's hire date."""
    t = _t(spark, tables_dir)
    return q.facts_before_hire(t["daily_facts"], t["dim_agents"])


def agent_team_spans(spark, tables_dir) -> DataFrame:
    """Agents with facts under several teams: the span of each team."""
    return q.agent_team_spans(_t(spark, tables_dir)["daily_facts"])


def landing_reason_counts(spark, tables_dir) -> DataFrame:
    """Quarantined landing lines per day and reason."""
    return ld.landing_reason_counts(_assessed(spark, tables_dir))


def upsert_landing_into_facts(spark, tables_dir) -> DataFrame:
    """All valid landing lines upserted into the facts; only touched days rewritten."""
    wh = scratch_warehouse(spark, tables_dir)
    return loads.run_upsert(wh, _t(spark, tables_dir)["landing_rows"])


def restated_team_kpis(spark, tables_dir) -> DataFrame:
    """Reported team figures that change when re-sent landing files are loaded, with old and new values."""
    wh, t = scratch_warehouse(spark, tables_dir), _t(spark, tables_dir)
    loads.run_upsert(wh, t["landing_rows"])
    days = F.broadcast(dims.landing_dates(t["landing_rows"]).select(date_key(F.col("d")).alias("date_id")))  # no other day can change
    return rv.restated_kpis(*(facts.join(days, "date_id", "left_semi") for facts in (t["daily_facts"], wh.read("daily_facts"))))


def append_facts_strict(spark, tables_dir) -> DataFrame:
    """Append one day's valid lines as new facts; fail, writing nothing, on an existing key."""
    wh = scratch_warehouse(spark, tables_dir)
    return loads.run_append_facts(wh, _t(spark, tables_dir)["landing_rows"], APPEND_DAY)


def write_landing_files(spark, tables_dir) -> DataFrame:
    """Export the facts as one headered CSV per channel and day; lists the files."""
    t = _t(spark, tables_dir)
    root = new_work_dir(spark, "landing")
    return _write_landing(t["daily_facts"], t["dim_channels"], root)


# ---------------------------------------------------------------- load jobs
def daily_load(spark, tables_dir) -> DataFrame:
    """Load 2025-04-01's four channel files and return that day's team rollups."""
    wh = scratch_warehouse(spark, tables_dir)
    return loads.run_daily_load(wh, _t(spark, tables_dir)["landing_rows"], DAILY_LOAD_DAY).rollup


def replay_daily_loads(spark, tables_dir) -> DataFrame:
    """Daily loads of 2025-03-18..2025-04-07; rollups of the days that loaded."""
    wh = scratch_warehouse(spark, tables_dir)
    return loads.run_replay(wh, _t(spark, tables_dir)["landing_rows"], LANDING_START,
                            LANDING_DAYS).rollup


def backfill_range(spark, tables_dir) -> DataFrame:
    """Reload 2025-03-18..2025-04-07 from the landing lines; rollups of the range."""
    wh = scratch_warehouse(spark, tables_dir)
    return loads.run_backfill(wh, _t(spark, tables_dir)["landing_rows"], LANDING_START,
                              LANDING_DAYS).rollup


def parallel_day_loads(spark, tables_dir) -> DataFrame:
    """Seven landing days loaded at the same time; per day its log row and what the tables hold of it."""
    wh = scratch_warehouse(spark, tables_dir)
    run = loads.run_days_side_by_side(wh, _t(spark, tables_dir)["landing_rows"], DAILY_LOAD_DAY, 7)
    return loads.loaded_days(wh, DAILY_LOAD_DAY, 7, run).select("run_date", "log_id", "status", "rows_loaded", "facts", "team_days")


def check_table_constraints(spark, tables_dir) -> DataFrame:
    """Violations of each key, required column and text length in the stored tables."""
    return check_constraints(_t(spark, tables_dir))


def reconcile_stream_with_landing(spark, tables_dir) -> DataFrame:
    """Per day, how far the facts of the stream and of the landing files agree."""
    landed = q.valid_landing_facts(_assessed(spark, tables_dir))
    return reconcile_facts(landed, latest_event_snapshots(spark, tables_dir))


def create_tables(spark, tables_dir) -> DataFrame:
    """Create the warehouse over a copy of the seeded dimensions; lists each table."""
    wh = scratch_warehouse(spark, tables_dir)
    return models.create_tables(wh)


def nightly_refresh(spark, tables_dir) -> DataFrame:
    """Daily load, then anomalies, risk and forecast; one row per step."""
    wh = scratch_warehouse(spark, tables_dir)
    return models.nightly_refresh(wh, _t(spark, tables_dir)["landing_rows"], DAILY_LOAD_DAY,
                                  scored_date=SCORED_DATE)


def build_warehouse(spark, tables_dir) -> DataFrame:
    """A new warehouse from seeds and landing lines alone: loads, rollups and model results; rows per table."""
    t = _t(spark, tables_dir)
    return models.build_warehouse(Warehouse(spark, new_work_dir(spark, "warehouse")), t, t["landing_rows"], LANDING_START, LANDING_DAYS)


# ---------------------------------------------------------------- anomalies
def available_team_kpis(spark, tables_dir) -> DataFrame:
    """Per team, the rollup measures with at least ten non-NULL days."""
    return an.available_kpis(_t(spark, tables_dir)["team_daily"])


def impute_team_medians(spark, tables_dir) -> DataFrame:
    """Available team KPIs in long form with gaps filled by the team median."""
    return an.impute_team_medians(_t(spark, tables_dir)["team_daily"])


def standardize_team_kpis(spark, tables_dir) -> DataFrame:
    """Gap-filled team KPIs z-scored within each team."""
    return an.standardize_team_kpis(_t(spark, tables_dir)["team_daily"])


def team_isolation_scores(spark, tables_dir) -> DataFrame:
    """Isolation-forest score of every team-day of the stored rollup."""
    return an.isolation_scores(an.standardize_team_kpis(_t(spark, tables_dir)["team_daily"]))


def kpi_anomalies(spark, tables_dir) -> DataFrame:
    """Anomaly scores and flags per team, day and KPI; replaces the anomaly table."""
    wh = scratch_warehouse(spark, tables_dir)
    return models.run_anomaly_job(wh).rows


def anomaly_causes(spark, tables_dir) -> DataFrame:
    """The KPI behind each scored team-day, since a flag alone does not tell the cause."""
    return rv.anomaly_causes(_t(spark, tables_dir)["team_daily"])


def anomalies_from_facts(spark, tables_dir) -> DataFrame:
    """Score a fresh rollup of the facts instead of the stored one."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    wh.overwrite("team_daily", team_daily_rollup(_t(spark, tables_dir)["daily_facts"])
                 .select(F.lit(None).cast("bigint").alias("agg_id"), *ROLLUP_COLUMNS))
    return models.run_anomaly_job(wh).rows


# ---------------------------------------------------------------- risk
def channel_risk_thresholds(spark, tables_dir) -> DataFrame:
    """Per channel: exact 20th percentiles of resolution rate and CSAT."""
    return rk.channel_thresholds(_t(spark, tables_dir)["daily_facts"])


def approx_channel_risk_thresholds(spark, tables_dir) -> DataFrame:
    """The same percentiles from a quantile sketch with a rank guarantee."""
    return rk.approx_channel_thresholds(_t(spark, tables_dir)["daily_facts"])


def agent_day_risk_labels(spark, tables_dir) -> DataFrame:
    """Per fact: at risk when both KPIs are at or below the channel thresholds."""
    return rk.risk_labels(_t(spark, tables_dir)["daily_facts"]).select(
        "agent_id", "date_id", "channel_id", "risk_label")


def impute_global_medians(spark, tables_dir) -> DataFrame:
    """Fact KPIs as doubles with gaps filled by the table-wide median."""
    facts = _t(spark, tables_dir)["daily_facts"].select("agent_id", "date_id", *FACT_KPIS)
    return rk.impute_global_medians(facts)


def approx_global_kpi_medians(spark, tables_dir) -> DataFrame:
    """Table-wide medians from a quantile sketch (rank error 1e-4 of the count)."""
    facts = _t(spark, tables_dir)["daily_facts"]
    aggs = []
    for k in FACT_KPIS:
        aggs += [F.count(k).alias(f"n__{k}"),
                 F.percentile_approx(F.col(k).cast("double"), 0.5, 10000).alias(f"m__{k}")]
    wide = facts.agg(*aggs)
    pairs = [F.struct(F.lit(k).alias("kpi_name"), F.col(f"n__{k}").cast("bigint").alias("non_null"),
                      F.col(f"m__{k}").alias("median")) for k in FACT_KPIS]
    return wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def standardize_risk_features(spark, tables_dir) -> DataFrame:
    """Median-filled fact KPIs z-scored over the whole table (model input)."""
    facts = _t(spark, tables_dir)["daily_facts"].select("agent_id", "date_id", *FACT_KPIS)
    return rk.standardize_global(rk.impute_global_medians(facts))


def agent_risk(spark, tables_dir) -> DataFrame:
    """Per agent: mean risk probability, vote flag and top factor; replaces the risk table."""
    wh = scratch_warehouse(spark, tables_dir)
    return models.run_risk_job(wh, SCORED_DATE).rows


def risk_feature_importance(spark, tables_dir) -> DataFrame:
    """The risk forest's importance per feature and the top factor."""
    features = rk.risk_features(_t(spark, tables_dir)["daily_facts"])
    return rk.feature_importance_table(spark, rk.fit_risk_forest(features))


def agent_risk_model_quality(spark, tables_dir) -> DataFrame:
    """How well the risk forest recognises at-risk days of a week that it was not trained on."""
    return rk.model_quality(_t(spark, tables_dir)["daily_facts"])


def score_new_days_risk(spark, tables_dir) -> DataFrame:
    """Risk of the newly landed facts, from a model that was trained on the stored ones and saved."""
    facts = _t(spark, tables_dir)["daily_facts"]
    path = new_work_dir(spark, "risk-model")
    rk.store_risk_model(facts, path)
    last = F.broadcast(facts.agg(F.max("date_id").alias("last")))  # one row
    landed = q.valid_landing_facts(_assessed(spark, tables_dir))
    return rk.score_with_stored_model(landed.join(last, F.col("date_id") > F.col("last")), path)


def at_risk_agents_report(spark, tables_dir) -> DataFrame:
    """Flagged agents with name, roster team and channel."""
    t = _t(spark, tables_dir)
    risk = agent_risk(spark, tables_dir)
    return rp.at_risk_agents_report(risk, t["dim_agents"], t["dim_teams"], t["dim_channels"])


# ---------------------------------------------------------------- forecast
def team_kpi_history(spark, tables_dir) -> DataFrame:
    """Forecastable KPI history per team and calendar date, in order."""
    t = _t(spark, tables_dir)
    return fc.team_history(t["team_daily"], t["dim_date"], t["dim_teams"]).orderBy("team_id", "full_date")


def forecast_eligible_series(spark, tables_dir) -> DataFrame:
    """Non-NULL points of series with at least 14 days, with their day index."""
    t = _t(spark, tables_dir)
    return fc.eligible_series(fc.team_history(t["team_daily"], t["dim_date"], t["dim_teams"])) \
        .drop("y100")


def team_trend_fits(spark, tables_dir) -> DataFrame:
    """Least-squares line and residual spread per team and forecast KPI."""
    t = _t(spark, tables_dir)
    return fc.team_trend_fits(fc.eligible_series(
        fc.team_history(t["team_daily"], t["dim_date"], t["dim_teams"])))


def team_forecast(spark, tables_dir) -> DataFrame:
    """Seven-day forecasts with bands; replaces the prediction table."""
    wh = scratch_warehouse(spark, tables_dir)
    return models.run_forecast_job(wh).rows


def forecast_backtest(spark, tables_dir) -> DataFrame:
    """Forecasts of the last week, made from the days before, against what happened."""
    t = _t(spark, tables_dir)
    return fc.backtest(fc.team_history(t["team_daily"], t["dim_date"], t["dim_teams"]))


def forecast_from_facts(spark, tables_dir) -> DataFrame:
    """Seven-day forecasts from a fresh rollup of the facts."""
    t = _t(spark, tables_dir)
    shared_dir(spark)
    rollup = team_daily_rollup(t["daily_facts"]).checkpoint()  # read for the latest date, then for the fits
    return fc.team_forecast(rollup, t["dim_date"], t["dim_teams"])


def forecast_report(spark, tables_dir) -> DataFrame:
    """Forecast rows with team names, ordered for the forecast page."""
    t = _t(spark, tables_dir)
    return rp.forecast_report(team_forecast(spark, tables_dir), t["dim_teams"])


# ---------------------------------------------------------------- reports
def executive_overview(spark, tables_dir) -> DataFrame:
    """Headline KPIs per day plus an all-days total row."""
    return rp.executive_overview(_t(spark, tables_dir)["daily_facts"])


def channel_vs_target(spark, tables_dir) -> DataFrame:
    """Channel KPI means against the caller's targets, with the gap."""
    t = _t(spark, tables_dir)
    return rp.channel_vs_target(t["daily_facts"], t["dim_channels"], t["kpi_targets"])


def team_scorecard(spark, tables_dir) -> DataFrame:
    """Team KPI means with a Green/Amber/Red status from the caller's bands."""
    t = _t(spark, tables_dir)
    return rp.team_scorecard(t["team_daily"], t["dim_teams"], t["kpi_bands"])


def service_line_comparison(spark, tables_dir) -> DataFrame:
    """The two service lines side by side on volume and quality KPIs."""
    t = _t(spark, tables_dir)
    return rp.service_line_comparison(t["daily_facts"], t["dim_teams"], t["dim_service_lines"])


def monthly_review(spark, tables_dir) -> DataFrame:
    """Service lines and channels month by month, from current facts and, where those are gone, stored rollups."""
    t = _t(spark, tables_dir)
    team_days = merge_rollup(t["team_daily"], team_daily_rollup(t["daily_facts"]))
    return rv.monthly_review(team_days, t["dim_teams"], t["dim_service_lines"], t["dim_channels"])


def agent_drilldown(spark, tables_dir) -> DataFrame:
    """Agent 42's daily history over the last 90 days."""
    t = _t(spark, tables_dir)
    return rp.agent_drilldown(t["daily_facts"], t["dim_teams"], t["dim_channels"], t["dim_date"],
                              DRILLDOWN_AGENT, REPORT_DAYS)


def kpi_trends(spark, tables_dir) -> DataFrame:
    """Volume and quality per day and channel over the last 90 days."""
    t = _t(spark, tables_dir)
    return rp.kpi_trends(t["daily_facts"], t["dim_channels"], REPORT_DAYS)


# ---------------------------------------------------------------- run log
def run_status_summary(spark, tables_dir) -> DataFrame:
    """Runs per status with mean duration in whole seconds."""
    return rl.run_status_summary(_t(spark, tables_dir)["run_log"])


def recent_runs(spark, tables_dir) -> DataFrame:
    """The twenty newest run-log entries."""
    return rl.recent_runs(_t(spark, tables_dir)["run_log"])


def run_health(spark, tables_dir) -> DataFrame:
    """Runs per day by status, with the day's latest status."""
    return rl.run_health(_t(spark, tables_dir)["run_log"])


# ---------------------------------------------------------------- stream
def _decoded(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return ev.decode_events(t["metric_events"], t["dim_agents"], t["dim_teams"], t["dim_channels"])


def stream_quarantine_events(spark, tables_dir) -> DataFrame:
    """Metric messages that cannot become fact rows, with reasons."""
    wh = scratch_warehouse(spark, tables_dir)
    rejected = ev.quarantined(_decoded(spark, tables_dir)).withColumn("batch_id", F.lit(0).cast("bigint"))
    wh.replace_partitions("event_quarantine", rejected, reads_target=False)
    return wh.read("event_quarantine").select("topic_partition", "event_offset", "reasons")


def latest_event_snapshots(spark, tables_dir) -> DataFrame:
    """The newest valid snapshot per agent and day from the stream."""
    t = _t(spark, tables_dir)
    decoded = ev.decode_events(t["metric_events"], None, t["dim_teams"], t["dim_channels"])
    # Agents are looked up last: by then an agent with very many messages has one row a day.
    return ev.latest_snapshots(ev.valid_events(decoded)).join(t["dim_agents"].select("agent_id"), "agent_id", "left_semi")


def late_event_report(spark, tables_dir) -> DataFrame:
    """Per metric day: late corrections received, agents and maximum lateness."""
    return ev.late_event_report(ev.valid_events(_decoded(spark, tables_dir)))


def approx_active_agents_daily(spark, tables_dir) -> DataFrame:
    """Sketch estimate of distinct agents per day and channel on the stream."""
    return ev.approx_active_agents(ev.valid_events(_decoded(spark, tables_dir)))


def _run_stream(spark, tables_dir, rollups: bool) -> Warehouse:
    wh = scratch_warehouse(spark, tables_dir)
    stream = read_event_table(spark, f"{tables_dir}/metric_events.parquet")
    query = start_fact_stream(wh, stream, f"{wh.root}/_checkpoints/metric_events", rollups=rollups)
    query.awaitTermination()
    return wh


def stream_facts(spark, tables_dir) -> DataFrame:
    """The fact table after reading the metric stream to its end."""
    return _run_stream(spark, tables_dir, rollups=False).read("daily_facts")


def stream_team_daily(spark, tables_dir) -> DataFrame:
    """Team rollups of the days the stream touched, after the stream."""
    return rollup_from_parts(_run_stream(spark, tables_dir, rollups=True).read("team_day_parts"))


def stream_risk_alerts(spark, tables_dir) -> DataFrame:
    """Agent-days whose streamed figures fell into their channel's at-risk range, for supervisors while the day runs."""
    wh = scratch_warehouse(spark, tables_dir)
    thresholds = thresholds_from_counts(loads.value_counts(wh))
    events = read_event_table(spark, f"{tables_dir}/metric_events.parquet")
    start_alert_stream(wh, events, thresholds, f"{wh.root}/_checkpoints/alerts", f"{wh.root}/risk_alerts").awaitTermination()
    return read_alerts(spark, f"{wh.root}/risk_alerts")
