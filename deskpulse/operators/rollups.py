"""Team-day rollup of the fact table and the long (one KPI per row) reshape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from deskpulse.functions.numbers import exact_mean, hundredths, mean_from_parts
from deskpulse.schemas import AVG_MEASURES, ROLLUP_MEASURES, ROLLUP_SOURCES, ROLLUP_TYPES

ROLLUP_COLUMNS = ["team_id", "date_id"] + ROLLUP_MEASURES


def team_daily_rollup(facts: DataFrame) -> DataFrame:
    """One row per ``(team_id, date_id)`` of the facts, using the fact's own team.

    ``total_items_handled`` is the sum of items; each ``avg_`` measure is the
    unweighted mean of its non-NULL source values, exact and then rounded half
    up to two places (NULL when every value is NULL).  Sums and counts combine
    map-side, so a hot team-day costs no more shuffle than any other.
    """
    aggs = [F.sum("items_handled").cast("bigint").alias("total_items_handled")]
    aggs += [exact_mean(F.col(ROLLUP_SOURCES[m]), ROLLUP_TYPES[m]).alias(m) for m in AVG_MEASURES]
    return facts.groupBy("team_id", "date_id").agg(*aggs).select(*ROLLUP_COLUMNS)


def rollup_parts(facts: DataFrame, sign: Column | None = None) -> DataFrame:
    """Per team and day what its rollup adds up from: facts, items, and each KPI's sum in hundredths and count.

    With ``sign`` (1 or -1 per row), rows are added or taken away.
    """
    sign = F.lit(1) if sign is None else sign
    aggs = [F.sum(sign).cast("bigint").alias("facts"), F.sum(F.col("items_handled") * sign).cast("bigint").alias("items_handled")]
    for c in ROLLUP_SOURCES.values():
        aggs += [F.coalesce(F.sum(hundredths(F.col(c)) * sign), F.lit(0)).alias(f"sum_{c}"),
                 F.coalesce(F.sum(F.when(F.col(c).isNotNull(), sign)), F.lit(0)).cast("bigint").alias(f"count_{c}")]
    return facts.groupBy("team_id", "date_id").agg(*aggs)


def rollup_from_parts(parts: DataFrame) -> DataFrame:
    """The rollup that :func:`team_daily_rollup` gives for the facts behind ``parts``; team-days without facts have no row."""
    names = [c for c in parts.columns if c not in ("team_id", "date_id", "batch")]
    total = parts.groupBy("team_id", "date_id").agg(*[F.sum(c).alias(c) for c in names]).where("facts > 0")
    means = [mean_from_parts(F.col(f"sum_{ROLLUP_SOURCES[m]}"), F.col(f"count_{ROLLUP_SOURCES[m]}"), ROLLUP_TYPES[m]).alias(m) for m in AVG_MEASURES]
    return total.select("team_id", "date_id", F.col("items_handled").alias("total_items_handled"), *means)


def kpis_long(team_daily: DataFrame, measures: list[str] = ROLLUP_MEASURES,
              keys: tuple[str, ...] = ("team_id", "date_id")) -> DataFrame:
    """One row per team, day and measure: ``kpi_name`` and ``value`` (double, NULL kept)."""
    wide = team_daily.select(*keys, *[F.col(m).cast("double").alias(m) for m in measures])
    return wide.unpivot(list(keys), measures, "kpi_name", "value")
