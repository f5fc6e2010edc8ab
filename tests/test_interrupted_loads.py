"""Loads that stop, overlap or read split files, and risk scores from a stored model, on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from deskpulse.operators import risk
from deskpulse.operators.runlog import log_id, run_health
from deskpulse.plans import loads
from deskpulse.schemas import FACT_COLUMNS, TABLE_SCHEMAS
from deskpulse.sources.warehouse import Warehouse
from tests.test_jobs import filler, landing, line

START = dt.date(2025, 4, 1)


def rows(wh: Warehouse) -> list[list[tuple]]:
    log = wh.read("run_log").select("run_date", "status", "rows_loaded")
    return [sorted(map(tuple, df.where("date_id >= 20250401").collect()), key=str) for df in (wh.read("daily_facts"), wh.read("team_daily"), wh.read("dim_date"))] \
        + [sorted(map(tuple, log.where("run_date >= '2025-04-01'").collect()), key=str), [wh.read("landing_quarantine").count()]]


@pytest.fixture(scope="module")
def lines(spark):
    days = [START + dt.timedelta(days=i) for i in range(3)]
    made = [r for day in (days[0], days[2]) for r in filler(day)] + filler(days[1])[:2] + [line(days[2], 5, items="n/a", line_no=99)]
    return landing(spark, made).cache()


@pytest.fixture(scope="module")
def one_by_one(spark, sf0001, lines, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("plain")), base=sf0001)
    loads.run_days_in_order(wh, lines, START, 3, "week")
    return rows(wh)


def test_a_stopped_load_is_finished_by_the_next_start(spark, sf0001, scratch, lines, one_by_one):
    wh = Warehouse(spark, scratch, base=sf0001)

    def stop(day: dt.date) -> None:
        if day.day == 3:
            raise loads.StoppedError

    with pytest.raises(loads.StoppedError):
        loads.run_days_in_order(wh, lines, START, 3, "week", on_facts_stored=stop)
    assert wh.read("daily_facts").where("date_id = 20250403").count() == 4 and wh.read("team_daily").where("date_id = 20250403").isEmpty()
    loads.run_days_in_order(wh, lines, START, 3, "week")
    assert rows(wh) == one_by_one


def test_days_loaded_at_the_same_time_equal_days_in_order(spark, sf0001, scratch, lines, one_by_one):
    wh = Warehouse(spark, scratch, base=sf0001)
    earlier = wh.read("run_log").count()
    loads.run_days_side_by_side(wh, lines, START, 3)
    assert rows(wh) == one_by_one
    log = wh.read("run_log")
    assert log.count() == log.select("log_id").distinct().count() == earlier + 3


def test_later_runs_have_higher_log_ids():
    first = dt.datetime(2025, 6, 1, 2)
    assert 10 ** 12 < log_id(first, START) < log_id(first, START + dt.timedelta(days=1)) < log_id(first + dt.timedelta(seconds=1), START) < 2 ** 63


def test_a_status_with_a_leading_space_is_its_own(spark):
    log = spark.createDataFrame([(1, START, "p", "success ", 1, None, 1, dt.datetime(2025, 4, 1)), (2, START, "p", " Success ", 1, None, 1, dt.datetime(2025, 4, 1))],
                                TABLE_SCHEMAS["run_log"])
    assert tuple(run_health(log).first())[1:6] == (2, 1, 0, 0, " Success")


def test_rejected_lines_and_reload_from_files(spark, sf0001, scratch):
    good = {c: "" for c in FACT_COLUMNS} | {"agent_id": "100001", "team_id": "1", "channel_id": "1", "date_id": "20250401", "items_handled": "7", "resolution_rate": "0.5", "csat_score": "4"}
    names = ["note", *reversed(FACT_COLUMNS)]
    files = {"call/2025-04-01.csv": [",".join(names), '"a, ""b""",' + ",".join(good[c] for c in names[1:]), "", 'x,,,,,,,,,0.5,"4,5",7,20250401,1,1,100002'],
             "chat/2025-04-01.csv": ["agent,team_id"], "call/2025-04-02.csv": [",".join(FACT_COLUMNS)]}
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/in/{name}"), exist_ok=True)
        with open(f"{scratch}/in/{name}", "w") as file:
            file.write("\n".join(text) + "\n")
    dims = [spark.read.parquet(f"{sf0001}/{n}.parquet") for n in ("dim_agents", "dim_teams", "dim_channels")]
    agents = dims[0].limit(1).withColumn("agent_id", F.lit(100001).cast("bigint")).union(dims[0].limit(1).withColumn("agent_id", F.lit(100002).cast("bigint")))
    found = {(r.file_path, r.line_number): r.line for r in loads.rejected_file_lines(spark, f"{scratch}/in", START, 2, agents, *dims[1:]).collect()}
    assert found == {("call/2025-04-01.csv", 4): files["call/2025-04-01.csv"][3], ("chat/2025-04-01.csv", 1): "agent,team_id"}
    wh = Warehouse(spark, f"{scratch}/wh", base=sf0001)
    result = loads.run_file_backfill(wh, f"{scratch}/in", START, 2)
    assert list(result.statuses.values()) == ["Failed", "Skipped"]


def test_a_stored_risk_model_scores_like_the_fitted_one(spark, sf0001, scratch):
    facts = spark.read.parquet(f"{sf0001}/daily_facts.parquet")
    risk.store_risk_model(facts, scratch + "/model", trees=5, max_depth=4)
    features = risk.risk_features(facts)
    fitted = risk.fit_risk_forest(features, trees=5, max_depth=4).score(features).select("agent_id", "date_id", F.round("probability", 9), "flag")
    stored = risk.score_with_stored_model(facts, scratch + "/model").withColumn("probability", F.round("probability", 9)).cache()
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, fitted.collect()))
    day = facts.where("date_id = 20250106")
    assert sorted(map(tuple, risk.score_with_stored_model(day, scratch + "/model").withColumn("probability", F.round("probability", 9)).collect())) \
        == sorted(map(tuple, stored.where("date_id = 20250106").collect()))
    risk.store_risk_model(facts.limit(0), scratch + "/none")
    assert risk.score_with_stored_model(facts, scratch + "/none").isEmpty()
