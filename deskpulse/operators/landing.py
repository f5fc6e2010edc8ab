"""Landing-file level views: which files arrived and which days can load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from deskpulse.functions.dates import day_range
from deskpulse.functions.names import path_date, path_folder
from deskpulse.schemas import CHANNEL_FOLDERS


def landing_paths(days: list[dt.date], folders: list[str] = CHANNEL_FOLDERS) -> list[str]:
    """``{folder}/yyyy-MM-dd.csv`` for every folder and day."""
    return [f"{f}/{d.isoformat()}.csv" for d in days for f in folders]


def lines_for_days(landing: DataFrame, days: list[dt.date],
                   folders: list[str] = CHANNEL_FOLDERS) -> DataFrame:
    """The lines of the channel files of the given days (an IN filter on the path,
    which Parquet pushes down to the scan)."""
    return landing.where(F.col("file_path").isin(landing_paths(days, folders)))


def file_grid(spark: SparkSession, days: list[dt.date],
              folders: list[str] = CHANNEL_FOLDERS) -> DataFrame:
    """One row per channel folder and day: the files a range expects."""
    return spark.createDataFrame([(f, d) for f in folders for d in days],
                                 "channel_folder string, file_date date")


def landing_file_inventory(spark: SparkSession, landing: DataFrame, start, days: int) -> DataFrame:
    """Per folder and day of the range: whether the file arrived and its line count."""
    span = day_range(start, days)
    counts = (lines_for_days(landing, span)
              .groupBy(path_folder(F.col("file_path")).alias("channel_folder"),
                       path_date(F.col("file_path")).alias("file_date"))
              .agg(F.count("*").alias("line_count")))
    grid = file_grid(spark, span)
    return (grid.join(counts, ["channel_folder", "file_date"], "left")
            .select("channel_folder", "file_date",
                    F.col("line_count").isNotNull().alias("present"),
                    F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count")))


def day_load_status(spark: SparkSession, assessed_days: DataFrame, start, days: int) -> DataFrame:
    """Per day: files present, valid rows (identical lines once) and the status a
    daily load would log: Failed (a file missing), Skipped (no valid rows) or Success.

    ``assessed_days`` are the assessed lines (see ``assess_landing``) of the
    range's channel files.
    """
    from deskpulse.schemas import FACT_COLUMNS
    span = day_range(start, days)
    with_day = assessed_days.withColumn("file_date", path_date(F.col("file_path")))
    files = (with_day.groupBy("file_date")
             .agg(F.count_distinct(path_folder(F.col("file_path"))).alias("files_present")))
    valid = (with_day.where(F.size("reasons") == 0)
             .select("file_date", *FACT_COLUMNS).dropDuplicates()
             .groupBy("file_date").agg(F.count("*").alias("valid_rows")))
    grid = spark.createDataFrame([(d,) for d in span], "file_date date")
    out = grid.join(files, "file_date", "left").join(valid, "file_date", "left")
    fp = F.coalesce("files_present", F.lit(0)).cast("int")
    vr = F.coalesce("valid_rows", F.lit(0)).cast("bigint")
    status = (F.when(fp < len(CHANNEL_FOLDERS), F.lit("Failed"))
              .when(vr == 0, F.lit("Skipped")).otherwise(F.lit("Success")))
    return out.select("file_date", fp.alias("files_present"), vr.alias("valid_rows"),
                      status.alias("status"))


def landing_reason_counts(assessed: DataFrame) -> DataFrame:
    """Per landing day and reason: how many lines were set aside for it."""
    bad = assessed.where(F.size("reasons") > 0).select(
        path_date(F.col("file_path")).alias("file_date"), F.explode("reasons").alias("reason"))
    return bad.groupBy("file_date", "reason").agg(F.count("*").cast("bigint").alias("lines"))
