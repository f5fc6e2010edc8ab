"""Names and paths built from dimension values."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def team_name(service_line_name: Column, channel_name: Column, direction: Column) -> Column:
    """``{line} - {channel} {direction}``, the base team naming rule."""
    return F.format_string("%s - %s %s", service_line_name, channel_name, direction)


def channel_folder(channel_name: Column) -> Column:
    """Landing folder of a channel: lower case, spaces as underscores."""
    return F.lower(F.regexp_replace(channel_name, " ", "_"))


def landing_path(folder: Column, day: Column) -> Column:
    """``{folder}/yyyy-MM-dd.csv`` for a folder and a date column."""
    return F.concat(folder, F.lit("/"), F.date_format(day, "yyyy-MM-dd"), F.lit(".csv"))


def path_folder(file_path: Column) -> Column:
    """The channel folder of a landing path (the part before the last slash)."""
    return F.regexp_extract(file_path, r"([^/]+)/[^/]+$", 1)


def path_date(file_path: Column) -> Column:
    """The day named by a landing file ``.../YYYY-MM-DD.csv``; NULL if none."""
    return F.try_to_date(F.regexp_extract(file_path, r"([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$", 1),
                         "yyyy-MM-dd")
