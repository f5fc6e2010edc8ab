"""Storage layouts, limits and odd values that once gave wrong results."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from deskpulse.operators import reports
from deskpulse.operators.reports import agent_drilldown, team_scorecard
from deskpulse.operators.rollups import team_daily_rollup
from deskpulse.plans import catalog, loads, models
from deskpulse.schemas import TABLE_SCHEMAS
from deskpulse.sources.warehouse import Warehouse
from tests.test_jobs import AS_OF, filler, landing, line


@pytest.fixture()
def wh(spark, sf0001, scratch):
    return Warehouse(spark, os.path.join(scratch, "wh"), base=sf0001)


def test_stream_reads_an_event_table_of_many_files(spark, sf0001, scratch):
    for name in os.listdir(sf0001):
        if name != "metric_events.parquet":
            os.symlink(f"{sf0001}/{name}", f"{scratch}/{name}")
    spark.read.parquet(f"{sf0001}/metric_events.parquet").repartition(3).write.parquet(f"{scratch}/metric_events.parquet")
    one, many = (catalog.stream_facts(spark, folder) for folder in (sf0001, scratch))
    columns = [c for c in one.columns if c != "metric_id"]
    assert one.select(columns).exceptAll(many.select(columns)).isEmpty()
    assert one.where("seq IS NOT NULL").count() == many.where("seq IS NOT NULL").count()


def test_one_day_load_writes_one_day(spark, wh):
    day = dt.date(2025, 4, 1)
    before = wh.read("daily_facts").count()
    loads.run_daily_load(wh, landing(spark, filler(day)), day, as_of=AS_OF)
    for table in ("daily_facts", "team_daily"):
        assert [n for n in os.listdir(f"{wh.root}/{table}") if "=" in n] == ["date_id=20250401"]
    assert wh.read("daily_facts").where("date_id != 20250401").count() == before
    assert not os.path.isdir(f"{wh.root}/_staging") or not os.listdir(f"{wh.root}/_staging")


def test_append_keeps_the_rows_of_its_day(spark, wh):
    facts = wh.read("daily_facts")
    some = facts.where("date_id = 20250103").limit(2)
    before = facts.count()
    wh.append("daily_facts", some)
    assert wh.read("daily_facts").count() == before + 2


def test_clean_resend_clears_old_rejects(spark, wh):
    day = dt.date(2025, 4, 1)
    loads.run_daily_load(wh, landing(spark, [*filler(day), line(day, 100001, items="n/a", line_no=9)]), day, as_of=AS_OF)
    bad = wh.read("landing_quarantine").where(F.col("run_date") == day)
    assert bad.where("line_no = 9").count() == 1
    clean = [row for row in landing(spark, filler(day)).collect()]
    agents = spark.createDataFrame([(100000 + c, 1, "a", day) for c in (1, 3, 5, 7)], TABLE_SCHEMAS["dim_agents"])
    wh.overwrite("dim_agents", agents)
    loads.run_daily_load(wh, landing(spark, clean), day, as_of=AS_OF)
    assert wh.read("landing_quarantine").where(F.col("run_date") == day).count() == 0


def test_upsert_sets_undated_files_aside(spark, wh):
    row = ("call/latest.csv", *line(dt.date(2025, 4, 1), 100001)[1:])
    loads.run_upsert(wh, landing(spark, [row]))
    assert wh.read("landing_quarantine").where("file_path = 'call/latest.csv'").count() == 1


def test_single_file_tables_refuse_writes(spark, sf0001, scratch):
    path = f"{scratch}/run_log.parquet"
    with open(f"{sf0001}/run_log.parquet", "rb") as source, open(path, "wb") as copy:
        copy.write(source.read())
    wh = Warehouse(spark, scratch)
    with pytest.raises(ValueError):
        wh.append("run_log", wh.read("run_log").limit(1))


def test_scorecard_limits_are_inclusive(spark):
    rows = [(i, 1, 20240701 + i, 1, Decimal("2.97")) for i in range(5)]
    daily = spark.createDataFrame(rows, "agg_id bigint, team_id bigint, date_id bigint, total_items_handled bigint, avg_csat decimal(3,2)")
    missing = {f.name: F.lit(None).cast(f.dataType) for f in TABLE_SCHEMAS["team_daily"] if f.name not in daily.columns}
    teams = spark.createDataFrame([(1, "a")], "team_id bigint, team_name string")
    bands = spark.createDataFrame([("avg_csat", Decimal("4"), Decimal("2.97"), True)],
                                  "kpi_name string, green decimal(10,4), amber decimal(10,4), higher_is_better boolean")
    assert [r.status for r in team_scorecard(daily.withColumns(missing), teams, bands).collect()] == ["Amber"]


def test_large_handle_times_do_not_overflow(spark, sf0001):
    facts = spark.read.parquet(f"{sf0001}/daily_facts.parquet").where("aht_seconds IS NOT NULL").limit(1)
    assert team_daily_rollup(facts.withColumn("aht_seconds", F.lit(900_000))).first().avg_aht == Decimal("900000.00")
    assert team_daily_rollup(facts.withColumn("aht_seconds", F.lit(30_000_000))).count() == 1


def test_drilldown_of_no_facts_keeps_its_columns(spark, sf0001):
    facts, teams, channels, dates = (spark.read.parquet(f"{sf0001}/{n}.parquet") for n in ("daily_facts", "dim_teams", "dim_channels", "dim_date"))
    empty = agent_drilldown(facts.where("false"), teams, channels, dates)
    assert empty.count() == 0 and len(empty.columns) == 8


def test_strict_append_refuses_loaded_agent_days(spark, wh, sf0001):
    landing = spark.read.parquet(f"{sf0001}/landing_rows.parquet")
    added = loads.run_append_facts(wh, landing, "2025-04-02").count()
    stored = wh.read("daily_facts").count()
    assert added > 0
    with pytest.raises(loads.ExistingKeyError):
        loads.run_append_facts(wh, landing, "2025-04-02")
    assert wh.read("daily_facts").count() == stored


def test_scoring_jobs_without_an_eligible_team_write_empty_tables(spark, wh):
    wh.overwrite("team_daily", spark.createDataFrame([], TABLE_SCHEMAS["team_daily"]))
    assert models.run_anomaly_job(wh).rows.count() == 0
    assert models.run_forecast_job(wh).rows.count() == 0


def test_at_risk_report_names_flagged_agents_on_the_roster(spark):
    risk = spark.createDataFrame([(1, 0.9, True, "csat_score"), (2, 0.1, False, "csat_score"), (3, 0.8, True, "csat_score")],
                                 "agent_id bigint, risk_score double, risk_flag boolean, top_risk_factor string")
    agents = spark.createDataFrame([(1, 7, "Ana"), (2, 7, "Ben")], "agent_id bigint, team_id bigint, agent_name string")
    teams = spark.createDataFrame([(7, 3, "Chat")], "team_id bigint, channel_id bigint, team_name string")
    channels = spark.createDataFrame([(3, "Chat")], "channel_id bigint, channel_name string")
    got = reports.at_risk_agents_report(risk, agents, teams, channels).collect()
    assert [tuple(r) for r in got] == [(1, "Ana", "Chat", "Chat", 0.9, "csat_score")]


def test_approximate_thresholds_keep_their_rank(spark, sf001):
    facts = spark.read.parquet(f"{sf001}/daily_facts.parquet")
    estimates = catalog.approx_channel_risk_thresholds(spark, sf001)
    ranks = facts.join(estimates, "channel_id").groupBy("channel_id").agg(
        F.avg((F.col("csat_score").cast("double") < F.col("csat_p20")).cast("int")).alias("below"),
        F.avg((F.col("csat_score").cast("double") <= F.col("csat_p20")).cast("int")).alias("up_to")).collect()
    assert ranks and all(r.below <= 0.202 and r.up_to >= 0.198 for r in ranks)


def test_agents_are_counted_once_across_days_and_id_ranges(spark):
    facts = spark.createDataFrame([(agent, day) for agent in (1, 40_000, 3_000_000_000) for day in (20250101, 20250102)] + [(5, 20250102)],
                                  "agent_id bigint, date_id bigint").selectExpr(
        "*", "1 AS items_handled", "CAST(4 AS decimal(3,2)) AS csat_score", "CAST(1 AS decimal(5,2)) AS resolution_rate", "60 AS aht_seconds")
    assert {r.date_id: r.agents for r in reports.executive_overview(facts).collect()} == {20250101: 3, 20250102: 4, None: 4}
    assert "distinct" not in reports.executive_overview(facts)._jdf.queryExecution().optimizedPlan().toString()
