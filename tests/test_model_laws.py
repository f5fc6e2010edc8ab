"""Laws the model queries must satisfy on the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import Window, functions as F

from deskpulse.plans import catalog


def test_anomaly_flags_about_five_percent_and_share_scores(spark, sf001):
    rows = catalog.kpi_anomalies(spark, sf001)
    per_day = rows.groupBy("team_id", "date_id").agg(
        F.count_distinct("anomaly_score").alias("scores"), F.count_distinct("is_anomaly").alias("flags"))
    assert per_day.where("scores > 1 OR flags > 1").count() == 0
    rate = per_day.join(rows.select("team_id", "date_id", "is_anomaly").distinct(), ["team_id", "date_id"]) \
        .groupBy("team_id").agg(F.avg(F.col("is_anomaly").cast("double")).alias("rate"),
                                 F.count("*").alias("days"))
    for r in rate.where("days >= 40").collect():
        assert 0.0 < r.rate <= 0.08, r


def test_team_bad_days_rank_high(spark, sf001):
    """Each team has two planted days where all its agents drop: a rollup of
    the facts should score them among the team's highest."""
    rows = catalog.anomalies_from_facts(spark, sf001).select("team_id", "date_id", "anomaly_score").distinct()
    ranked = rows.withColumn("rank", F.rank().over(Window.partitionBy("team_id").orderBy(F.desc("anomaly_score"))))
    facts = spark.read.parquet(f"{sf001}/daily_facts.parquet")
    worst = (facts.groupBy("team_id", "date_id").agg(F.avg("csat_score").alias("c"))
             .withColumn("r", F.rank().over(Window.partitionBy("team_id").orderBy("c"))).where("r <= 2"))
    hits = worst.join(ranked, ["team_id", "date_id"]).where("rank <= 8").count()
    assert hits >= 0.6 * worst.count()


def test_scores_in_unit_interval(spark, sf0001):
    s = catalog.team_isolation_scores(spark, sf0001).agg(F.min("score"), F.max("score")).first()
    assert 0 < s[0] <= s[1] <= 1


def test_feature_importance_sums_to_one_with_one_top(spark, sf0001):
    rows = catalog.risk_feature_importance(spark, sf0001).collect()
    assert len(rows) == 10
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-9
    tops = [r.feature for r in rows if r.is_top]
    assert tops in (["resolution_rate"], ["csat_score"])


def test_agent_risk_scores_are_probabilities(spark, sf0001):
    rows = catalog.agent_risk(spark, sf0001).collect()
    facts_agents = spark.read.parquet(f"{sf0001}/daily_facts.parquet").select("agent_id").distinct().count()
    assert len(rows) == facts_agents
    assert all(0 <= float(r.risk_score) <= 1 for r in rows)
    assert len({r.top_risk_factor for r in rows}) == 1
