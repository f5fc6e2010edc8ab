"""Load, backfill, stream and file round-trip behaviour on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from deskpulse.operators import quality as q
from deskpulse.operators.risk import channel_thresholds, global_medians
from deskpulse.plans import loads
from deskpulse.schemas import FACT_COLUMNS, TABLE_SCHEMAS
from deskpulse.sources.warehouse import Warehouse

FOLDERS = {1: "call", 3: "chat", 5: "email", 7: "issue_resolution"}
AS_OF = dt.datetime(2025, 6, 1, 2, 0)


def line(day: dt.date, agent: int, channel: int = 1, team: int = 1, items="10", csat="4.00",
         date_id=None, line_no=2, folder=None, **extra):
    fields = {c: "" for c in FACT_COLUMNS}
    fields.update(agent_id=str(agent), team_id=str(team), channel_id=str(channel),
                  date_id=str(date_id if date_id is not None else day.strftime("%Y%m%d")),
                  items_handled=items, resolution_rate="0.80", csat_score=csat)
    fields.update({k: str(v) for k, v in extra.items()})
    path = f"{folder or FOLDERS.get(channel, 'call')}/{day.isoformat()}.csv"
    return (path, line_no) + tuple(fields[c] for c in FACT_COLUMNS)


def filler(day: dt.date):
    """One valid line in each of the four channel files of a day."""
    return [line(day, 100000 + ch, channel=ch, team=ch, line_no=2 + ch) for ch in (1, 3, 5, 7)]


@pytest.fixture()
def wh(spark, sf0001, scratch):
    return Warehouse(spark, os.path.join(scratch, "wh"), base=sf0001)


def landing(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["landing_rows"])


def agents_of(spark, sf0001):
    return [r.agent_id for r in spark.read.parquet(f"{sf0001}/dim_agents.parquet")
            .orderBy("agent_id").limit(3).collect()]


def test_validation_reasons(spark, sf0001):
    day = dt.date(2025, 4, 1)
    a1, a2, a3 = agents_of(spark, sf0001)
    rows = [
        line(day, a1, aht_seconds="300.0", line_no=2),          # loads as 300
        line(day, a2, csat="10.00", line_no=3),                  # too large for decimal(3,2)
        line(day, a3, items="", line_no=4),                      # required value missing
        line(day, a1, channel=3, team=3, items="n/a", line_no=5, folder="chat"),
        line(day, a2, team=99999, line_no=6),                    # unknown team
        line(day, a3, date_id="20250402", line_no=7),            # other day than its file
        line(day, a2, channel=3, team=3, items="11", line_no=8, folder="chat"),
        line(day, a2, channel=3, team=3, items="12", line_no=9, folder="chat"),
        line(day, a3, channel=5, team=5, items=" 5 ", line_no=10, folder="email"),
        line(day, a3, channel=5, team=5, items="5", line_no=11, folder="email"),
    ]
    t = {n: spark.read.parquet(f"{sf0001}/{n}.parquet") for n in ("dim_agents", "dim_teams", "dim_channels")}
    assessed = q.assess_landing(landing(spark, rows), t["dim_agents"], t["dim_teams"], t["dim_channels"])
    got = {r.line_no: r.reasons for r in q.landing_violations(assessed).collect()}
    assert got == {3: ["out_of_range"], 4: ["missing_required"], 5: ["bad_number"], 6: ["unknown_team"],
                   7: ["date_mismatch"], 8: ["duplicate_key"], 9: ["duplicate_key"]}
    valid = {r.agent_id: r for r in q.valid_landing_facts(assessed).collect()}
    assert valid[a1].aht_seconds == 300
    assert q.valid_landing_facts(assessed).where(F.col("agent_id") == a3).count() == 1


def test_a_load_parses_each_line_once(spark, wh):
    day, parsed = dt.date(2025, 4, 1), spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        parsed.add(1)
        return text

    rows = [*filler(day), line(day, 100001, items="11", line_no=9)]  # the last contradicts the first
    lines = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), TABLE_SCHEMAS["landing_rows"])
    with loads.assessed_once(wh, lines.withColumn("agent_id", counted("agent_id"))) as assessed:
        assert {r.line_no for r in q.landing_violations(assessed).collect() if "duplicate_key" in r.reasons} == {3, 9}
        assert q.valid_landing_facts(assessed).count() == 3
    assert parsed.value == len(rows)


def test_daily_load_fails_on_missing_file_and_reruns_cleanly(spark, wh):
    day = dt.date(2025, 4, 1)
    rows = filler(day)[:3]                                       # no issue_resolution file
    before = wh.read("daily_facts").count()
    with pytest.raises(loads.MissingFileError):
        loads.run_daily_load(wh, landing(spark, rows), day, as_of=AS_OF)
    assert wh.read("daily_facts").count() == before
    log = wh.read("run_log").where(F.col("run_date") == day).collect()
    assert [r.status for r in log] == ["Failed"] and "issue_resolution" in log[0].error_message

    rows = filler(day)
    first = loads.run_daily_load(wh, landing(spark, rows), day, as_of=AS_OF)
    assert first.statuses[day] == "Success"
    facts1 = sorted(map(tuple, wh.read("daily_facts").collect()))
    td1 = sorted(map(tuple, wh.read("team_daily").collect()))
    loads.run_daily_load(wh, landing(spark, rows), day, as_of=AS_OF)
    assert sorted(map(tuple, wh.read("daily_facts").collect())) == facts1
    assert sorted(map(tuple, wh.read("team_daily").collect())) == td1
    assert wh.read("dim_date").where(F.col("date_id") == 20250401).count() == 1


def test_backfill_replaces_only_its_range(spark, wh, sf0001):
    days = [dt.date(2025, 4, 1) + dt.timedelta(days=i) for i in range(5)]
    base = [r for d in days for r in filler(d)]
    loads.run_backfill(wh, landing(spark, base), days[0], 5, as_of=AS_OF)
    a1 = agents_of(spark, sf0001)[0]
    changed = [r for r in filler(days[1])] + [line(days[1], a1, channel=1, team=1, line_no=50)]
    loads.run_backfill(wh, landing(spark, changed), days[1], 2, as_of=AS_OF)
    per_day = {r.date_id: r["count"] for r in wh.read("daily_facts")
               .where(F.col("date_id") >= 20250401).groupBy("date_id").count().collect()}
    assert per_day == {20250401: 4, 20250402: 5, 20250404: 4, 20250405: 4}
    td_days = {r.date_id for r in wh.read("team_daily").where(F.col("date_id") >= 20250401)
               .select("date_id").distinct().collect()}
    assert td_days == {20250401, 20250402, 20250404, 20250405}
    log = wh.read("run_log").where(F.col("run_date") == days[2]).orderBy("log_id").collect()
    assert log[-1].status == "Skipped"


def _event(tp, off, payload, received):
    return (tp, off, received, None, payload if isinstance(payload, str) else json.dumps(payload))


def test_layered_warehouse_leaves_its_base_untouched(spark, sf0001, scratch):
    def listing(folder):
        return sorted((n, os.path.getsize(os.path.join(folder, n)), os.path.getmtime(os.path.join(folder, n)))
                      for n in os.listdir(folder))
    before = listing(sf0001)
    wh = Warehouse(spark, os.path.join(scratch, "wh"), base=sf0001)
    lines = spark.read.parquet(f"{sf0001}/landing_rows.parquet")
    loads.run_daily_load(wh, lines, dt.date(2025, 4, 1), as_of=AS_OF)
    assert listing(sf0001) == before
    assert os.path.isdir(os.path.join(scratch, "wh", "daily_facts"))
    assert wh.read("daily_facts").count() >= spark.read.parquet(f"{sf0001}/daily_facts.parquet").count()
