"""Datasets behind the dashboard pages.

Each is an aggregate over the fact or rollup table joined to dimensions.
Fixed dimensions (channels, service lines, calendar) are broadcast; the
growing ones (teams, agents) are left to the planner, which broadcasts them
at run time only when their measured size allows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from deskpulse.functions.dates import key_to_date, date_key
from deskpulse.functions.numbers import exact_mean
from deskpulse.schemas import FACT_KPIS, ROLLUP_MEASURES, ROLLUP_TYPES, FACT_TYPES


def _latest_window_keys(facts: DataFrame, days: int) -> tuple[int, int] | None:
    """``date_id`` bounds of the ``days`` calendar days ending on the latest fact day."""
    latest = facts.agg(F.max("date_id")).first()[0]
    if latest is None:
        return None
    last = dt.date(latest // 10000, latest // 100 % 100, latest % 100)
    first = last - dt.timedelta(days=days - 1)
    return first.year * 10000 + first.month * 100 + first.day, latest


def _agent_bitmaps(facts: DataFrame, *keys: str) -> DataFrame:
    """The agents of each group as bitmaps, one per range of ids.

    A fact is one agent's day, so counting distinct agents would shuffle a row
    per fact; bitmaps are merged before the shuffle and stay exact.
    """
    return (facts.where(F.col("agent_id").isNotNull())
            .groupBy(*keys, F.bitmap_bucket_number("agent_id").alias("id_range"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("agent_id")).alias("agents")))


def _count_agents(bitmaps: DataFrame, *keys: str) -> DataFrame:
    return bitmaps.groupBy(*keys).agg(F.sum(F.bitmap_count("agents")).alias("agents"))


def executive_overview(facts: DataFrame) -> DataFrame:
    """Headline KPIs per day plus a total row (``date_id`` NULL) over all days."""
    bitmaps = _agent_bitmaps(facts, "date_id")
    overall = bitmaps.groupBy("id_range").agg(F.bitmap_or_agg("agents").alias("agents"))
    agents = (_count_agents(bitmaps, "date_id").withColumn("total", F.lit(0))
              .unionByName(_count_agents(overall).select(F.lit(None).cast("bigint").alias("date_id"), "agents", F.lit(1).alias("total"))))
    agents = agents.withColumnsRenamed({"date_id": "day", "total": "is_total"})
    kpis = (facts.rollup("date_id").agg(
        F.grouping("date_id").cast("int").alias("total"),
        F.count("*").cast("bigint").alias("fact_rows"),
        F.sum("items_handled").cast("bigint").alias("total_items"),
        exact_mean(F.col("csat_score"), FACT_TYPES["csat_score"]).alias("avg_csat"),
        exact_mean(F.col("resolution_rate"), FACT_TYPES["resolution_rate"]).alias("avg_resolution_rate"),
        exact_mean(F.col("aht_seconds"), ROLLUP_TYPES["avg_aht"]).alias("avg_aht")))
    return (kpis.join(agents, F.col("date_id").eqNullSafe(F.col("day")) & (F.col("total") == F.col("is_total")), "left")
            .select("date_id", "fact_rows", F.coalesce("agents", F.lit(0).cast("bigint")).alias("agents"),
                    "total_items", "avg_csat", "avg_resolution_rate", "avg_aht"))


def channel_kpi_means(facts: DataFrame, channels: DataFrame) -> DataFrame:
    """Per channel name (directions together) and fact KPI: mean of non-NULL values."""
    f = facts.select("channel_id", *FACT_KPIS).join(
        F.broadcast(channels.select("channel_id", "channel_name")), "channel_id")
    aggs = []
    for k in FACT_KPIS:
        aggs += [F.sum(F.col(k).cast("decimal(38,2)")).alias(f"s__{k}"), F.count(k).alias(f"n__{k}")]
    wide = f.groupBy("channel_name").agg(*aggs)
    pairs = [F.struct(F.lit(k).alias("kpi_name"),
                      (F.col(f"s__{k}").cast("double") / F.col(f"n__{k}")).alias("actual"))
             for k in FACT_KPIS]
    return wide.select("channel_name", F.explode(F.array(*pairs)).alias("p")) \
        .select("channel_name", "p.kpi_name", "p.actual")


def channel_vs_target(facts: DataFrame, channels: DataFrame, targets: DataFrame) -> DataFrame:
    """Each usable target row with the channel's actual mean and the gap."""
    names = channels.select("channel_name").distinct()
    usable = (targets.where(F.col("channel_name").isNotNull() & F.col("kpi_name").isNotNull()
                            & F.col("target").isNotNull() & F.col("kpi_name").isin(FACT_KPIS))
              .join(F.broadcast(names), "channel_name", "left_semi"))
    means = channel_kpi_means(facts, channels)
    return (usable.join(F.broadcast(means), ["channel_name", "kpi_name"], "left")
            .select("channel_name", "kpi_name", "actual", "target",
                    (F.col("actual") - F.col("target").cast("double")).alias("gap")))


def team_scorecard(team_daily: DataFrame, teams: DataFrame, bands: DataFrame) -> DataFrame:
    """Team means of the banded measures with a Green / Amber / Red status."""
    aggs = []
    for m in ROLLUP_MEASURES:
        aggs += [F.sum(F.col(m).cast("decimal(38,2)")).alias(f"s__{m}"), F.count(m).alias(f"n__{m}")]
    wide = team_daily.groupBy("team_id").agg(*aggs)
    pairs = [F.struct(F.lit(m).alias("kpi_name"),
                      (F.col(f"s__{m}").cast("double") / F.col(f"n__{m}")).alias("value"),
                      F.col(f"s__{m}").alias("total"), F.col(f"n__{m}").alias("n"))
             for m in ROLLUP_MEASURES]
    means = wide.select("team_id", F.explode(F.array(*pairs)).alias("p")) \
        .select("team_id", "p.*")
    b = bands.where(F.col("kpi_name").isin(ROLLUP_MEASURES))
    # The mean against a limit, as total against limit times count: exact in decimals, so limits are inclusive.
    v, green, amber = F.col("total"), F.col("green") * F.col("n"), F.col("amber") * F.col("n")
    higher = (F.when(v >= green, "Green").when(v >= amber, "Amber").otherwise("Red"))
    lower = (F.when(v <= green, "Green").when(v <= amber, "Amber").otherwise("Red"))
    status = (F.when(v.isNull() | green.isNull() | amber.isNull() | F.col("higher_is_better").isNull(),
                     F.lit(None).cast("string"))
              .when(F.col("higher_is_better"), higher).otherwise(lower))
    return (means.join(teams.select("team_id", "team_name"), "team_id")
            .join(F.broadcast(b), "kpi_name")
            .select("team_id", "team_name", "kpi_name", "value", status.alias("status")))


def service_line_comparison(facts: DataFrame, teams: DataFrame, lines: DataFrame,
                            left: str = "Buyer Care", right: str = "Merchant Care") -> DataFrame:
    """The two service lines side by side, one row per KPI."""
    f = (facts.select("team_id", "items_handled", "resolution_rate", "csat_score", "aht_seconds",
                      "sla_compliance")
         .join(teams.select("team_id", "service_line_id"), "team_id")
         .join(F.broadcast(lines.select("service_line_id", "service_line_name")), "service_line_id"))
    def mean(c):
        return F.sum(F.col(c).cast("decimal(38,2)")).cast("double") / F.count(c)
    per_line = f.groupBy("service_line_name").agg(
        F.sum("items_handled").cast("double").alias("total_items"),
        mean("resolution_rate").alias("avg_resolution_rate"),
        mean("csat_score").alias("avg_csat"),
        mean("aht_seconds").alias("avg_aht"),
        mean("sla_compliance").alias("avg_sla_compliance"))
    kpis = ["total_items", "avg_resolution_rate", "avg_csat", "avg_aht", "avg_sla_compliance"]
    long = per_line.unpivot(["service_line_name"], kpis, "kpi_name", "value")
    wide = long.groupBy("kpi_name").pivot("service_line_name", [left, right]).agg(F.first("value"))
    names = F.broadcast(long.sparkSession.createDataFrame([(k,) for k in kpis], "kpi_name string"))
    return names.join(wide, "kpi_name", "left").select(
        "kpi_name", F.col(f"`{left}`").alias("buyer_care"), F.col(f"`{right}`").alias("merchant_care"))


def agent_drilldown(facts: DataFrame, teams: DataFrame, channels: DataFrame, dim_date: DataFrame,
                    agent_id: int = 42, days: int = 90) -> DataFrame:
    """One agent's daily history over the last ``days`` days of the fact table."""
    bounds = _latest_window_keys(facts, days)
    lo, hi = bounds or (1, 0)  # no facts: an empty window
    f = facts.where((F.col("agent_id") == agent_id) & F.col("date_id").between(lo, hi))
    return (f.join(F.broadcast(dim_date.select("date_id", "full_date")), "date_id", "left")
            .join(teams.select("team_id", "team_name"), "team_id", "left")
            .join(F.broadcast(channels.select("channel_id", "channel_name")), "channel_id", "left")
            .select("date_id", "full_date", "team_name", "channel_name", "items_handled",
                    "resolution_rate", "csat_score", "aht_seconds")
            .orderBy("date_id"))


def kpi_trends(facts: DataFrame, channels: DataFrame, days: int = 90) -> DataFrame:
    """Volume and quality per day and channel over the last ``days`` days."""
    bounds = _latest_window_keys(facts, days)
    lo, hi = bounds if bounds else (0, -1)
    f = facts.where(F.col("date_id").between(lo, hi)).join(
        F.broadcast(channels.select("channel_id", "channel_name")), "channel_id")
    kpis = f.groupBy("date_id", "channel_name").agg(
        F.sum("items_handled").cast("bigint").alias("total_items"),
        exact_mean(F.col("csat_score"), FACT_TYPES["csat_score"]).alias("avg_csat"),
        exact_mean(F.col("resolution_rate"), FACT_TYPES["resolution_rate"]).alias("avg_resolution_rate"))
    agents = _count_agents(_agent_bitmaps(f, "date_id", "channel_name"), "date_id", "channel_name")
    return kpis.join(agents, ["date_id", "channel_name"], "left").select(
        "date_id", "channel_name", "total_items", F.coalesce("agents", F.lit(0).cast("bigint")).alias("agents"),
        "avg_csat", "avg_resolution_rate")


def kpi_alerts(flags: DataFrame, teams: DataFrame, lines: DataFrame, channels: DataFrame,
               dim_date: DataFrame) -> DataFrame:
    """Flagged team-days with team, service line, channel and calendar date."""
    return (flags.where(F.col("is_anomaly")).select("team_id", "date_id", "score")
            .join(teams.select("team_id", "team_name", "service_line_id", "channel_id"), "team_id")
            .join(F.broadcast(lines.select("service_line_id", "service_line_name")), "service_line_id")
            .join(F.broadcast(channels.select("channel_id", "channel_name")), "channel_id")
            .join(F.broadcast(dim_date.select("date_id", "full_date")), "date_id", "left")
            .select("team_id", "date_id", "team_name", "service_line_name", "channel_name",
                    "full_date", "score"))


def risk_heatmap(agent_scores: DataFrame, agents: DataFrame, teams: DataFrame, bands: int = 5) -> DataFrame:
    """Agents and at-risk agents per roster team and score band (1..bands)."""
    band = F.least(F.lit(bands), F.floor(F.col("risk_score") * bands).cast("int") + 1)
    return (agent_scores.select("agent_id", "risk_score", "risk_flag")
            .join(agents.select("agent_id", "team_id"), "agent_id")
            .join(teams.select("team_id", "team_name"), "team_id")
            .groupBy("team_id", "team_name", band.alias("band"))
            .agg(F.count("*").cast("bigint").alias("agents"),
                 F.count_if(F.col("risk_flag")).cast("bigint").alias("flagged")))


def at_risk_agents_report(risk: DataFrame, agents: DataFrame, teams: DataFrame,
                          channels: DataFrame) -> DataFrame:
    """Flagged agents on the roster with name, roster team and its channel."""
    return (risk.where(F.col("risk_flag")).select("agent_id", "risk_score", "top_risk_factor")
            .join(agents.select("agent_id", "agent_name", "team_id"), "agent_id")
            .join(teams.select("team_id", "team_name", "channel_id"), "team_id", "left")
            .join(F.broadcast(channels.select("channel_id", "channel_name")), "channel_id", "left")
            .select("agent_id", "agent_name", "team_name", "channel_name", "risk_score",
                    "top_risk_factor"))


def forecast_report(forecast: DataFrame, teams: DataFrame) -> DataFrame:
    """Forecast rows with team names, ordered for the page."""
    return (forecast.join(teams.select("team_id", "team_name"), "team_id")
            .select("team_id", "team_name", "predicted_kpi", "prediction_date",
                    "predicted_value", "lower_bound", "upper_bound")
            .orderBy("team_name", "predicted_kpi", "prediction_date"))
