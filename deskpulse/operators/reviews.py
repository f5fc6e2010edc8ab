"""Reviews of reported figures: what a reload changes, what lies behind an anomaly, and how months compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from deskpulse.functions.numbers import exact_mean
from deskpulse.operators.anomalies import flag_anomalies, impute_team_medians, isolation_scores, standardize, team_kpi_stats
from deskpulse.operators.rollups import team_daily_rollup
from deskpulse.schemas import ROLLUP_MEASURES, ROLLUP_TYPES


def restated_kpis(before: DataFrame, after: DataFrame) -> DataFrame:
    """Team figures of the facts ``before`` that are other ones with the facts ``after``.

    One row per team-day and measure whose rounded values differ; a NULL differs
    from any number.  Team-days that only ``after`` has were never reported and
    give no rows; one that has lost its facts shows NULL as the new value.
    """
    measures = F.struct(*[F.col(m).cast("decimal(20,2)").alias(m) for m in ROLLUP_MEASURES])
    both = [team_daily_rollup(facts).select("team_id", "date_id", F.when(F.lit(old), measures).alias("old"), F.when(F.lit(not old), measures).alias("new"))
            for facts, old in ((before, True), (after, False))]
    days = (both[0].unionByName(both[1]).groupBy("team_id", "date_id")
            .agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new")).where("old IS NOT NULL"))
    pairs = [F.struct(F.lit(m).alias("kpi_name"), F.col(f"old.{m}").alias("old_value"), F.col(f"new.{m}").alias("new_value")) for m in ROLLUP_MEASURES]
    return days.select("team_id", "date_id", F.inline(F.array(*pairs))).where("NOT old_value <=> new_value")


def anomaly_causes(team_daily: DataFrame) -> DataFrame:
    """For each team-day the KPI furthest from the team's norm, and whether the day is an anomaly.

    Only stored values count, not filled gaps; of equally far KPIs the first in
    the rollup's order is named.  A day without any value has NULL as its cause.
    """
    scored = standardize(impute_team_medians(team_daily), "value", ["team_id", "kpi_name"])
    flags = flag_anomalies(isolation_scores(scored)).select("team_id", "date_id", "is_anomaly")
    place = F.array_position(F.array(*map(F.lit, ROLLUP_MEASURES)), F.col("kpi_name"))
    furthest = F.max_by(F.struct("kpi_name", "z", "value"), F.when(~F.col("imputed"), F.struct(F.round(F.abs("z"), 6), -place)))
    causes = scored.groupBy("team_id", "date_id").agg(furthest.alias("top")).select("team_id", "date_id", F.col("top.kpi_name").alias("top_kpi"), "top.z", "top.value")
    usual = team_kpi_stats(team_daily).select("team_id", F.col("kpi_name").alias("top_kpi"), F.col("median").alias("usual_value"))
    return (causes.join(flags, ["team_id", "date_id"]).join(usual, ["team_id", "top_kpi"], "left")
            .select("team_id", "date_id", "is_anomaly", "top_kpi", "z", "value", "usual_value"))


def monthly_review(team_daily: DataFrame, teams: DataFrame, lines: DataFrame, channels: DataFrame) -> DataFrame:
    """Volume and quality per service line, channel and month, with the change in volume since the month before.

    Team-days of an unknown team, service line or channel are left out.  The
    change is NULL where the calendar month before has no team-days.
    """
    keys = ["service_line_id", "service_line_name", "channel_name"]
    months = (team_daily.join(teams.select("team_id", "service_line_id", "channel_id"), "team_id")
              .join(F.broadcast(lines.select("service_line_id", "service_line_name")), "service_line_id")  # fixed dimensions
              .join(F.broadcast(channels.select("channel_id", "channel_name")), "channel_id")
              .groupBy(*keys, F.expr("CAST(date_id DIV 100 AS int)").alias("month"))
              .agg(F.sum("total_items_handled").cast("bigint").alias("total_items"),
                   *[exact_mean(F.col(m), ROLLUP_TYPES[m]).alias(m) for m in ("avg_csat", "avg_resolution_rate")]))
    number = F.expr("month DIV 100 * 12 + month % 100")
    earlier = Window.partitionBy(*keys).orderBy(number).rangeBetween(-1, -1)
    return months.withColumn("items_change", F.col("total_items") - F.first("total_items").over(earlier))
