"""Reviews of reported figures: causes of anomalies and the laws of restated values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from deskpulse.operators.reviews import restated_kpis
from deskpulse.plans import catalog
from deskpulse.sql.fragments import ANOMALY_CAUSES_WITHOUT_FLAG
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_causes_of_anomalies(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    causes = catalog.anomaly_causes(spark, tables).cache()
    assert_same(rows_of_spark(causes.drop("is_anomaly")), rows_of_duck(duck(tables), ANOMALY_CAUSES_WITHOUT_FLAG), ordered=False)
    flagged = {(r.team_id, r.date_id) for r in catalog.kpi_anomalies(spark, tables).where("is_anomaly").collect()}
    assert {(r.team_id, r.date_id) for r in causes.where("is_anomaly").collect()} == flagged


def test_restated_values(spark, sf0001):
    facts = spark.read.parquet(f"{sf0001}/daily_facts.parquet")
    assert restated_kpis(facts, facts).count() == 0
    agent, day, team = facts.where("items_handled > 0").select("agent_id", "date_id", "team_id").first()
    moved = facts.withColumn("team_id", F.when(F.expr(f"agent_id = {agent} AND date_id = {day}"), -1).otherwise(F.col("team_id")))
    changed = restated_kpis(facts, moved).collect()
    assert {(r.team_id, r.date_id) for r in changed} == {(team, day)}  # the new team had no figures before
    assert "total_items_handled" in {r.kpi_name for r in changed}
