"""Per-team KPI anomaly detection over the team-day rollup.

available KPIs -> team-median gap filling -> per-team z-scores ->
isolation forest per team -> flag scores above the team's 95th percentile.

Every grouping is by team (and KPI); a team has one rollup row per day, so
groups are bounded by the calendar, not by the data volume, and the forest's
``applyInPandas`` groups stay small however many teams there are.
"""

from __future__ import annotations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window, functions as F

from deskpulse.operators import isolation_forest
from deskpulse.operators.isolation_forest import isolation_scores as _forest
from deskpulse.operators.rollups import kpis_long
from deskpulse.schemas import ROLLUP_MEASURES

MIN_POINTS = 10

# The forest code travels with the task, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(isolation_forest)


def team_kpi_stats(team_daily: DataFrame, measures: list[str] = ROLLUP_MEASURES) -> DataFrame:
    """Per team and measure: non-NULL points and the exact (interpolated) median.

    One aggregate over the wide rollup, then an unpivot of the small result.
    """
    aggs = []
    for m in measures:
        aggs.append(F.count(m).alias(f"n__{m}"))
        aggs.append(F.percentile(F.col(m).cast("double"), 0.5).alias(f"med__{m}"))
    wide = team_daily.groupBy("team_id").agg(*aggs)
    pairs = [F.struct(F.lit(m).alias("kpi_name"), F.col(f"n__{m}").cast("bigint").alias("points"),
                      F.col(f"med__{m}").alias("median")) for m in measures]
    return wide.select("team_id", F.explode(F.array(*pairs)).alias("s")).select(
        "team_id", "s.kpi_name", "s.points", "s.median")


def available_kpis(team_daily: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Per team, the measures with at least ``min_points`` non-NULL days."""
    return team_kpi_stats(team_daily).where(F.col("points") >= min_points) \
        .select("team_id", "kpi_name", "points")


def impute_team_medians(team_daily: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Long rows of every available KPI; NULLs replaced by the team's median."""
    stats = team_kpi_stats(team_daily).where(F.col("points") >= min_points)
    long = kpis_long(team_daily)
    return (long.join(stats.select("team_id", "kpi_name", "median"), ["team_id", "kpi_name"])
            .select("team_id", "date_id", "kpi_name",
                    F.coalesce("value", "median").alias("value"),
                    F.col("value").isNull().alias("imputed")))


def standardize(df: DataFrame, value: str, by: list[str], out: str = "z") -> DataFrame:
    """Z-score with the population deviation within ``by``; a constant group gives 0."""
    w = Window.partitionBy(*by)
    mean = F.avg(value).over(w)
    sd = F.stddev_pop(value).over(w)
    z = F.when(sd > 0, (F.col(value) - mean) / sd).otherwise(F.lit(0.0))
    return df.withColumn(out, z)


def standardize_team_kpis(team_daily: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Z-score each team's available, gap-filled KPIs within the team."""
    filled = impute_team_medians(team_daily, min_points)
    return standardize(filled, "value", ["team_id", "kpi_name"]).select(
        "team_id", "date_id", "kpi_name", "z")


def isolation_scores(features_long: DataFrame, trees: int = 100, max_samples: int = 256,
                     seed: int = 42) -> DataFrame:
    """One isolation forest per team over its z-scored KPIs; a score per team-day.

    Rows are sorted by day and KPIs by name inside each group and the random
    stream is seeded from ``(seed, team_id)``, so the result does not depend
    on how Spark partitions the data.
    """
    def score_team(pdf: pd.DataFrame) -> pd.DataFrame:
        wide = pdf.pivot_table(index="date_id", columns="kpi_name", values="z", aggfunc="first")
        wide = wide.sort_index().sort_index(axis=1).fillna(0.0)
        team = int(pdf["team_id"].iloc[0])
        scores = _forest(wide.to_numpy(dtype=float), trees=trees, max_samples=max_samples,
                         seed=(seed, team))
        return pd.DataFrame({"team_id": team, "date_id": wide.index.astype("int64"),
                             "score": scores})

    # The per-team work is CPU-bound while its input is small, so adaptive
    # execution would merge all teams into one task.  An explicit partition
    # count is kept as is, and the grouping reuses this partitioning.
    spark = features_long.sparkSession
    parts = max(spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    return (features_long.select("team_id", "date_id", "kpi_name", F.col("z").cast("double"))
            .repartition(parts, "team_id")
            .groupBy("team_id").applyInPandas(score_team, "team_id long, date_id long, score double"))


def flag_anomalies(scores: DataFrame, score: str = "score", by: str = "team_id",
                   q: float = 0.95) -> DataFrame:
    """``is_anomaly`` when the score is strictly above the group's interpolated
    ``q`` percentile (all-equal scores flag nothing)."""
    threshold = F.percentile(F.col(score), q).over(Window.partitionBy(by))
    return scores.withColumn("is_anomaly", F.col(score) > threshold)


def kpi_anomalies(team_daily: DataFrame, trees: int = 100, seed: int = 42) -> DataFrame:
    """One row per rollup row of a scored team and available KPI.

    All KPI rows of a team-day share its score (rounded to 4 places) and flag;
    the flag is taken on the unrounded score.
    """
    z = standardize_team_kpis(team_daily)
    flagged = flag_anomalies(isolation_scores(z, trees=trees, seed=seed))
    return (z.select("team_id", "date_id", "kpi_name")
            .join(flagged, ["team_id", "date_id"])
            .select("team_id", "date_id", "kpi_name",
                    F.round("score", 4).cast("decimal(8,4)").alias("anomaly_score"),
                    "is_anomaly"))


def job_summary(df: DataFrame, entity: str, flag: str) -> DataFrame:
    """Row count, distinct entities and rows flagged (the job report)."""
    return df.agg(F.count("*").alias("row_count"),
                  F.count_distinct(entity).alias(f"{entity.split('_')[0]}_count"),
                  F.count_if(F.col(flag)).alias("flagged_count"))
