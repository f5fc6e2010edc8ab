"""Dimension builders and dimension lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from deskpulse.functions.dates import calendar_columns, key_to_date
from deskpulse.functions.names import path_date, team_name

DIM_DATE_COLUMNS = ["date_id", "full_date", "day_of_week", "week_num", "month_num", "quarter"]


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One calendar row per day from ``start`` to ``end`` inclusive."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("d"))
    return days.select(*calendar_columns(F.col("d")))


def calendar_for(dates: DataFrame, column: str = "d") -> DataFrame:
    """Calendar rows for the distinct dates of a date column."""
    return dates.select(F.col(column).alias("d")).where(F.col("d").isNotNull()) \
        .distinct().select(*calendar_columns(F.col("d")))


def covering_date_dimension(*keyed: DataFrame) -> DataFrame:
    """Every day from the smallest to the largest ``date_id`` of the inputs.

    One global min/max aggregate feeds a ``sequence``; the day list is
    bounded by the calendar span, not by the data volume.
    """
    keys = None
    for df in keyed:
        part = df.select("date_id")
        keys = part if keys is None else keys.unionByName(part)
    bounds = keys.agg(F.min("date_id").alias("lo"), F.max("date_id").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(key_to_date(F.col("lo")), key_to_date(F.col("hi")))).alias("d"))
    return days.select(*calendar_columns(F.col("d")))


def missing_dates(dim_date: DataFrame, dates: DataFrame, column: str = "d") -> DataFrame:
    """Calendar rows for dates in ``dates`` that ``dim_date`` lacks."""
    needed = calendar_for(dates, column)
    return needed.join(F.broadcast(dim_date.select("date_id")), "date_id", "left_anti").select(*DIM_DATE_COLUMNS)


def extend_date_dimension(dim_date: DataFrame, dates: DataFrame, column: str = "d") -> DataFrame:
    """``dim_date`` unchanged plus a row for each needed date it lacks.

    The date dimension is bounded by the calendar (one row per day), which is
    what makes the broadcast safe.
    """
    return dim_date.select(*DIM_DATE_COLUMNS).unionByName(
        missing_dates(dim_date, dates, column).select(*DIM_DATE_COLUMNS))


def landing_dates(landing_lines: DataFrame) -> DataFrame:
    """Distinct days named by landing file paths, as column ``d``."""
    return landing_lines.select(path_date(F.col("file_path")).alias("d")).distinct()


def base_team_dimension(service_lines: DataFrame, channels: DataFrame) -> DataFrame:
    """Every service line crossed with every channel-direction, in nesting order.

    ``team_id = (line position - 1) * channel count + channel position`` and
    ``team_name = '{line} - {channel} {direction}'``.  Both inputs are the
    fixed, tiny service-line and channel dimensions, so the product is
    bounded (2 x 8 rows) and the ordinal windows run on a handful of rows.
    """
    lines = service_lines.select(
        "service_line_id", "service_line_name",
        F.row_number().over(Window.orderBy("service_line_id")).alias("line_pos"))
    chans = channels.select(
        "channel_id", "channel_name", "direction",
        F.row_number().over(Window.orderBy("channel_id")).alias("chan_pos"),
        F.count("*").over(Window.partitionBy()).alias("n_chan"))
    grid = F.broadcast(lines).crossJoin(F.broadcast(chans))
    return grid.select(
        ((F.col("line_pos") - 1) * F.col("n_chan") + F.col("chan_pos")).cast("bigint").alias("team_id"),
        "service_line_id", "channel_id",
        team_name(F.col("service_line_name"), F.col("channel_name"), F.col("direction")).alias("team_name"))


def agent_roster(agents: DataFrame, teams: DataFrame, channels: DataFrame) -> DataFrame:
    """Each agent with current team and channel (inner joins; names as stored)."""
    return (agents.select("agent_id", "agent_name", "team_id")
            .join(teams.select("team_id", "team_name", "channel_id"), "team_id")
            .join(F.broadcast(channels), "channel_id")
            .select("agent_id", "agent_name", "team_id", "team_name", "channel_id",
                    "channel_name", "direction"))


def resolve_target_channels(targets: DataFrame, channels: DataFrame) -> DataFrame:
    """Channel ids for target rows by exact channel name; unmatched rows kept.

    A name normally matches both the Inbound and the Outbound id.  A target
    with no match (or a NULL name) gives one row with ``channel_id`` NULL.
    """
    t = targets.select("channel_name", "kpi_name", "target")
    c = F.broadcast(channels.select(F.col("channel_name").alias("c_name"), "channel_id"))
    joined = t.join(c, t["channel_name"] == c["c_name"], "left")
    return joined.select("channel_name", "kpi_name", "target", "channel_id",
                         F.col("channel_id").isNotNull().alias("resolved"))
