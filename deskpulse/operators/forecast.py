"""Seven-day KPI forecast: a least-squares line per team and KPI.

Fits come from exact integer sums (``y`` in hundredths, ``x`` in days) in one
grouped aggregate, so they are identical however the rows are partitioned:

- ``Cxx = n*Sxx - Sx^2``, ``Cxy = n*Sxy - Sx*Sy``, ``Cyy = n*Syy - Sy^2``;
- value at ``x`` = ``(Sy + Cxy/Cxx * (n*x - Sx)) / n / 100``;
- residual deviation (population) = ``sqrt(max(0, Cyy - Cxy^2/Cxx)) / n / 100``.

A series is one team's KPI, one row per day, so every group is small and the
job scales with the number of teams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from deskpulse.functions.numbers import hundredths, round_half_up
from deskpulse.schemas import FORECAST_KPIS

MIN_POINTS = 14
BAND_Z = 1.96


def team_history(team_daily: DataFrame, dim_date: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Rollup rows whose day and team both exist, with calendar date and team name."""
    return (team_daily.select("team_id", "date_id", *FORECAST_KPIS)
            .join(F.broadcast(dim_date.select("date_id", "full_date")), "date_id")
            .join(dim_teams.select("team_id", "team_name"), "team_id")
            .select("team_id", "team_name", "full_date", "total_items_handled", "avg_csat",
                    "avg_resolution_rate", "avg_aht", "avg_sla_compliance"))


def eligible_series(history: DataFrame, kpis: list[str] = FORECAST_KPIS,
                    min_points: int = MIN_POINTS) -> DataFrame:
    """Non-NULL points of series with at least ``min_points`` of them.

    Adds ``day_index`` (days since the series' first date, gaps counting),
    ``value`` (double) and ``y100`` (the value in exact hundredths).
    """
    wide = history.select("team_id", "full_date",
                          *[F.col(k).cast("decimal(20,2)").alias(k) for k in kpis])
    long = wide.unpivot(["team_id", "full_date"], kpis, "kpi_name", "v").where(F.col("v").isNotNull())
    w = Window.partitionBy("team_id", "kpi_name")
    return (long.withColumn("points", F.count("*").over(w))
            .where(F.col("points") >= min_points)
            .select("team_id", "kpi_name", "full_date",
                    F.datediff("full_date", F.min("full_date").over(w)).cast("int").alias("day_index"),
                    F.col("v").cast("double").alias("value"),
                    hundredths(F.col("v")).alias("y100")))


def _sums(series: DataFrame) -> DataFrame:
    x = F.col("day_index").cast("decimal(38,0)")
    y = F.col("y100").cast("decimal(38,0)")
    return series.groupBy("team_id", "kpi_name").agg(
        F.count("*").cast("bigint").alias("n"),
        F.min("full_date").alias("first_date"), F.max("full_date").alias("last_date"),
        F.max("day_index").alias("last_x"),
        F.sum(x).alias("sx"), F.sum(y).alias("sy"), F.sum(x * x).alias("sxx"),
        F.sum(x * y).alias("sxy"), F.sum(y * y).alias("syy"))


def trend_fits(series: DataFrame) -> DataFrame:
    """Per series: the fitted line, the residual spread and the pieces a
    projection needs."""
    s = _sums(series)
    n = F.col("n").cast("decimal(38,0)")
    cxx = (n * F.col("sxx") - F.col("sx") * F.col("sx")).cast("double")
    cxy = (n * F.col("sxy") - F.col("sx") * F.col("sy")).cast("double")
    cyy = (n * F.col("syy") - F.col("sy") * F.col("sy")).cast("double")
    slope_h = cxy / cxx
    nd = F.col("n").cast("double")
    return s.select(
        "team_id", "kpi_name", "n", "first_date", "last_date", "last_x",
        F.col("sx").cast("double").alias("sx_d"), F.col("sy").cast("double").alias("sy_d"),
        slope_h.alias("slope_h"),
        (slope_h / 100).alias("slope"),
        ((F.col("sy").cast("double") - slope_h * F.col("sx").cast("double")) / nd / 100).alias("intercept"),
        (F.sqrt(F.greatest(F.lit(0.0), cyy - cxy * cxy / cxx)) / nd / 100).alias("resid_sd"))


def team_trend_fits(series: DataFrame) -> DataFrame:
    return trend_fits(series).select(
        "team_id", "kpi_name", F.col("n").alias("points"), "first_date", "last_date",
        "slope", "intercept", "resid_sd")


def project_trend(fits: DataFrame, anchor, days: int = 7) -> DataFrame:
    """Steps 1..days: value at the series' last ``x`` + i, dated ``anchor`` + i;
    bounds are value -/+ 1.96 residual deviations; all rounded half up to 4 places."""
    steps = fits.select("*", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("i"))
    nd = F.col("n").cast("double")
    x = (F.col("last_x") + F.col("i")).cast("double")
    value = (F.col("sy_d") + F.col("slope_h") * (nd * x - F.col("sx_d"))) / nd / 100
    band = F.lit(BAND_Z) * F.col("resid_sd")
    return steps.select(
        "team_id", F.date_add(F.lit(anchor), F.col("i")).alias("prediction_date"),
        F.col("kpi_name").alias("predicted_kpi"),
        round_half_up(value, 4).alias("predicted_value"),
        round_half_up(value - band, 4).alias("lower_bound"),
        round_half_up(value + band, 4).alias("upper_bound"))


def forecast_from_history(history: DataFrame, days: int = 7) -> DataFrame:
    """Forecast rows from a history (see :func:`team_history`).

    The anchor is the latest date over the whole history: a single-value
    aggregate read back as a literal.
    """
    anchor = history.agg(F.max("full_date")).first()[0]
    if anchor is None:
        return project_trend(trend_fits(eligible_series(history)), None, days).limit(0)
    return project_trend(trend_fits(eligible_series(history)), anchor, days)


def backtest(history: DataFrame, days: int = 7) -> DataFrame:
    """Per KPI, how close forecasts of the last ``days`` days came to what happened.

    The forecasts are made from the days before alone.  A KPI without any
    forecast value to compare has no row.
    """
    last = history.agg(F.max("full_date")).first()[0]
    start = F.date_sub(F.lit(last).cast("date"), days - 1)
    actual = (history.where(F.col("full_date") >= start)
              .select("team_id", F.col("full_date").alias("prediction_date"),
                      *[F.col(k).cast("decimal(20,2)").cast("double").alias(k) for k in FORECAST_KPIS])
              .unpivot(["team_id", "prediction_date"], FORECAST_KPIS, "predicted_kpi", "actual")
              .where(F.col("actual").isNotNull()))
    forecast = forecast_from_history(history.where(F.col("full_date") < start), days)
    inside = F.col("actual").between(F.col("lower_bound"), F.col("upper_bound"))
    return (forecast.join(actual, ["team_id", "prediction_date", "predicted_kpi"])
            .groupBy("predicted_kpi").agg(
                F.count_distinct("team_id").alias("teams"), F.count("*").alias("points"),
                F.avg(F.abs(F.col("predicted_value") - F.col("actual"))).alias("mean_abs_error"),
                F.avg(inside.cast("double")).alias("coverage")))


def team_forecast(team_daily: DataFrame, dim_date: DataFrame, dim_teams: DataFrame,
                  days: int = 7) -> DataFrame:
    return forecast_from_history(team_history(team_daily, dim_date, dim_teams), days)
