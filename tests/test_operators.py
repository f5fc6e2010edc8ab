"""Hand-computed cases for the building blocks, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from deskpulse.functions.dates import calendar_columns
from deskpulse.operators import anomalies as an
from deskpulse.operators import forecast as fc
from deskpulse.operators import risk as rk
from deskpulse.operators import runlog as rl
from deskpulse.operators.merge import merge_rollup
from deskpulse.operators.rollups import team_daily_rollup
from deskpulse.schemas import FACT_COLUMNS, ROLLUP_MEASURES, TABLE_SCHEMAS

FACT_SCHEMA = TABLE_SCHEMAS["daily_facts"]


def fact(agent, team=1, channel=1, date=20250101, items=10, res="0.80", csat="4.00", aht=None,
         fcr=None, chats=None, resp=None, sla=None, close=None, reopen=None, seq=None, metric=None):
    def d(v):
        return None if v is None else D(v)
    return (metric if metric is not None else agent * 1000 + date % 1000, agent, team, channel, date,
            items, d(res), d(csat), aht, d(fcr), d(chats), d(resp), d(sla), d(close), d(reopen), seq)


def test_rollup_two_call_agents(spark):
    facts = spark.createDataFrame([
        fact(1, items=40, res="0.80", csat="4.00", aht=300, fcr="0.70"),
        fact(2, items=60, res="0.85", csat="4.01", aht=301, fcr=None)], FACT_SCHEMA)
    r = team_daily_rollup(facts).first()
    assert r["total_items_handled"] == 100
    assert r["avg_resolution_rate"] == D("0.83")  # 0.825 rounds half up
    assert r["avg_csat"] == D("4.01")             # 4.005 rounds half up
    assert r["avg_aht"] == D("300.50")
    assert r["avg_fcr"] == D("0.70")
    assert r["avg_concurrent_chats"] is None and r["avg_reopen_rate"] is None


def test_rollup_mean_is_exact_before_rounding(spark):
    rows = [fact(i, csat="1.01") for i in range(10000)] + [fact(20000 + i, csat="1.00") for i in range(10001)]
    r = team_daily_rollup(spark.createDataFrame(rows, FACT_SCHEMA)).first()
    assert r["avg_csat"] == D("1.00")


def test_run_status_summary_truncates_mean(spark):
    log = spark.createDataFrame([
        (1, dt.date(2025, 1, 1), "p", "Success", 1, None, 1, dt.datetime(2025, 1, 1, 2)),
        (2, dt.date(2025, 1, 1), "p", "success ", 1, None, 2, dt.datetime(2025, 1, 1, 3)),
        (3, dt.date(2025, 1, 2), "p", "SUCCESS", 1, None, None, dt.datetime(2025, 1, 2, 2))],
        TABLE_SCHEMAS["run_log"])
    rows = rl.run_status_summary(log).collect()
    assert [(r.status, r.runs, r.avg_duration_secs) for r in rows] == [("Success", 3, 1)]


def test_percentile_and_median_interpolate(spark):
    facts = spark.createDataFrame([fact(i, res=v, csat=v) for i, v in enumerate(["1.01", "1.02", "1.09", "1.10"])],
                                  FACT_SCHEMA)
    t = rk.channel_thresholds(facts).first()
    assert t["resolution_p20"] == pytest.approx(1.016)
    med = rk.global_medians(facts, ["csat_score"])
    assert med["csat_score"] == pytest.approx(1.055)


def test_agent_vote_half_counts(spark):
    daily = rk.flag_daily(spark.createDataFrame([(1, 20250101, 0.5), (1, 20250102, 0.1)],
                                                "agent_id long, date_id long, probability double"))
    r = rk.agent_risk_rollup(daily).first()
    assert r["risk_score"] == D("0.3000") and r["risk_flag"] is True and r["days"] == 2


def test_standardize_population_and_constant(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 3.0), (2, 5.0), (2, 5.0)], "g long, v double")
    out = sorted((r.g, r.z) for r in an.standardize(df, "v", ["g"]).collect())
    assert out == [(1, -1.0), (1, 1.0), (2, 0.0), (2, 0.0)]


def test_identical_channel_rows_are_all_at_risk(spark):
    facts = spark.createDataFrame([fact(i, res="0.90", csat="4.50") for i in range(5)], FACT_SCHEMA)
    assert {r.risk_label for r in rk.risk_labels(facts).collect()} == {1}


@pytest.mark.parametrize("distinct,flagged", [(90, 5), (30, 2), (1, 0)])
def test_flag_strictly_above_p95(spark, distinct, flagged):
    rows = [(1, 20250101 + i, float(i % distinct)) for i in range(max(distinct, 30))]
    df = spark.createDataFrame(rows, "team_id long, date_id long, score double")
    assert an.flag_anomalies(df).where("is_anomaly").count() == flagged


def test_trend_fit_and_projection(spark):
    start = dt.date(2024, 1, 1)
    ys = [10 + 2 * x + (1 if x % 2 == 0 else -1) for x in range(14)]
    hist = spark.createDataFrame(
        [(1, "t", start + dt.timedelta(days=x), int(y), None, None, None, None) for x, y in enumerate(ys)],
        "team_id long, team_name string, full_date date, total_items_handled long, avg_csat decimal(3,2), "
        "avg_resolution_rate decimal(5,2), avg_aht decimal(8,2), avg_sla_compliance decimal(5,2)")
    fit = fc.team_trend_fits(fc.eligible_series(hist)).first()
    assert fit["slope"] == pytest.approx(1.969231, abs=1e-6)
    assert fit["intercept"] == pytest.approx(10.2, abs=1e-9)
    assert fit["resid_sd"] == pytest.approx(0.992278, abs=1e-6)
    step1 = fc.forecast_from_history(hist).orderBy("prediction_date").first()
    assert (step1["predicted_value"], step1["lower_bound"], step1["upper_bound"]) == (37.7692, 35.8244, 39.7141)
    assert step1["prediction_date"] == dt.date(2024, 1, 15)


def test_series_ending_early_is_dated_from_the_global_end(spark):
    day0 = dt.date(2024, 1, 1)
    rows = [(1, "a", day0 + dt.timedelta(days=x), x, None, None, None, None) for x in range(14)]
    rows += [(2, "b", day0 + dt.timedelta(days=x + 6), 5, None, None, None, None) for x in range(14)]
    hist = spark.createDataFrame(rows, "team_id long, team_name string, full_date date, total_items_handled long, "
                                       "avg_csat decimal(3,2), avg_resolution_rate decimal(5,2), "
                                       "avg_aht decimal(8,2), avg_sla_compliance decimal(5,2)")
    r = fc.forecast_from_history(hist).where("team_id = 1").orderBy("prediction_date").first()
    assert r["predicted_value"] == 14.0 and r["prediction_date"] == dt.date(2024, 1, 21)


def test_fourteen_points_needed(spark):
    day0 = dt.date(2024, 1, 1)
    rows = [(n, "t", day0 + dt.timedelta(days=x), x, None, None, None, None)
            for n in (9, 10, 13, 14) for x in range(n)]
    hist = spark.createDataFrame(rows, "team_id long, team_name string, full_date date, total_items_handled long, "
                                       "avg_csat decimal(3,2), avg_resolution_rate decimal(5,2), "
                                       "avg_aht decimal(8,2), avg_sla_compliance decimal(5,2)")
    assert {r.team_id for r in fc.eligible_series(hist).select("team_id").distinct().collect()} == {14}


def test_available_kpis_need_ten_days(spark):
    schema = TABLE_SCHEMAS["team_daily"]
    rows = []
    for team, n in [(9, 9), (10, 10), (13, 13)]:
        for i in range(n):
            rows.append((None, team, 20250101 + i, 5) + (None,) * 9)
    kept = an.available_kpis(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.team_id, r.kpi_name) for r in kept) == [(10, "total_items_handled"), (13, "total_items_handled")]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 12, 30),)], "d date")
    rows = df.select(*calendar_columns(F.col("d"))).orderBy("date_id").collect()
    assert [(r.date_id, r.day_of_week, r.week_num, r.quarter) for r in rows] == [
        (20240101, 1, 1, 1), (20241230, 1, 1, 4)]


def test_merge_rollup_keeps_replaces_adds_and_is_idempotent(spark):
    schema = TABLE_SCHEMAS["team_daily"]
    target = spark.createDataFrame([(11, 1, 20250101, 5) + (None,) * 9, (12, 2, 20250101, 6) + (None,) * 9], schema)
    source = spark.createDataFrame([(2, 20250101, 60) + (None,) * 9, (3, 20250101, 70) + (None,) * 9],
                                   "team_id long, date_id long, " + ", ".join(
                                       f"{m} {'bigint' if m == 'total_items_handled' else TABLE_SCHEMAS['team_daily'][m].dataType.simpleString()}"
                                       for m in ROLLUP_MEASURES))
    once = merge_rollup(target, source)
    got = {(r.team_id, r.agg_id is not None, r.total_items_handled) for r in once.collect()}
    assert got == {(1, True, 5), (2, True, 60), (3, True, 70)}
    assert {r.agg_id for r in once.where("team_id = 2").collect()} == {12}
    twice = merge_rollup(once, source)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_isolation_forest_finds_the_shifted_day(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    rows = []
    for day in range(90):
        for k in range(4):
            z = float(rng.normal())
            if day == 45:
                z = 10.0
            rows.append((1, 20250101 + day, f"k{k}", z))
    feats = spark.createDataFrame(rows, "team_id long, date_id long, kpi_name string, z double")
    scores = an.isolation_scores(feats)
    top = scores.orderBy(F.desc("score")).first()
    assert top["date_id"] == 20250146
    flagged = an.flag_anomalies(scores).where("is_anomaly").select("date_id").collect()
    assert 20250146 in {r.date_id for r in flagged}
    assert all(0 < r.score <= 1 for r in scores.collect())


def test_isolation_scores_do_not_depend_on_partitioning(spark):
    rows = [(t, 20250101 + d, f"k{k}", float((t * 31 + d * 7 + k * 3) % 11)) for t in (1, 2, 3)
            for d in range(40) for k in range(3)]
    feats = spark.createDataFrame(rows, "team_id long, date_id long, kpi_name string, z double")
    a = sorted(map(tuple, an.isolation_scores(feats.repartition(1)).collect()))
    b = sorted(map(tuple, an.isolation_scores(feats.repartition(7, "date_id")).collect()))
    assert a == b


def test_weak_agent_is_flagged(spark):
    rows = []
    for day in range(30):
        date = 20250101 + day
        for agent in range(1, 21):
            if agent == 7:
                rows.append(fact(agent, date=date, res="0.60", csat="1.50", aht=200, fcr="0.50"))
            else:
                res = f"0.{70 + (agent * 7 + day * 3) % 29}"
                csat = f"{2 + (agent * 13 + day * 5) % 30 / 10:.2f}"
                rows.append(fact(agent, date=date, res=res, csat=csat, aht=300 + agent, fcr="0.70"))
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    out, model = rk.agent_risk(facts, dt.date(2025, 3, 25), trees=20, max_depth=6)
    flagged = {r.agent_id for r in out.where("risk_flag").collect()}
    assert 7 in flagged
    assert model.top_factor() in ("resolution_rate", "csat_score")
    assert all(0 <= float(r.risk_score) <= 1 for r in out.collect())


def test_single_class_labels_give_constant_scores(spark):
    facts = spark.createDataFrame([fact(i, res="0.90", csat="4.50") for i in range(6)], FACT_SCHEMA)
    out, model = rk.agent_risk(facts, dt.date(2025, 3, 25), trees=5)
    assert {float(r.risk_score) for r in out.collect()} == {1.0}
    assert model.importances() == [0.0] * 10 and model.top_factor() == "items_handled"


def test_fact_columns_are_in_file_order():
    assert FACT_COLUMNS[0] == "agent_id" and FACT_COLUMNS[-1] == "reopen_rate" and len(FACT_COLUMNS) == 14
