"""Run-log rows and the run-log reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from deskpulse.schemas import TABLE_SCHEMAS

RUN_LOG_COLUMNS = TABLE_SCHEMAS["run_log"].fieldNames()


def normalized_status(status) -> F.Column:
    """Success, Failed or Skipped regardless of case and trailing spaces;
    any other value as stored without trailing spaces."""
    key = F.lower(F.rtrim(status))
    return (F.when(key == "success", F.lit("Success"))
            .when(key == "failed", F.lit("Failed"))
            .when(key == "skipped", F.lit("Skipped"))
            .otherwise(F.rtrim(status)))


def log_id(started: dt.datetime, day: dt.date) -> int:
    """The id of the log row of a run for a day: later runs have higher ones.

    It is made from the run's start in microseconds and the day, so jobs that
    run side by side need no shared counter.
    """
    micros = (started - dt.datetime(2020, 1, 1)) // dt.timedelta(microseconds=1)
    return micros * 4096 + day.toordinal() % 4096


def log_rows(spark: SparkSession, entries: list[dict], started: dt.datetime) -> DataFrame:
    """Run-log DataFrame for a handful of run records (one per job run or day)."""
    rows = []
    for e in entries:
        rows.append((log_id(started, e["run_date"]), e["run_date"], e["pipeline_name"], e["status"],
                     e.get("rows_loaded"), e.get("error_message"), e.get("duration_secs"),
                     e["logged_at"]))
    return spark.createDataFrame(rows, TABLE_SCHEMAS["run_log"])


def run_status_summary(log: DataFrame) -> DataFrame:
    """Per status: number of runs and the mean duration truncated to whole seconds."""
    return (log.groupBy(F.trim(normalized_status(F.col("status"))).alias("status"))
            .agg(F.count("*").alias("runs"),
                 F.sum("duration_secs").alias("_s"), F.count("duration_secs").alias("_n"))
            .select("status", F.col("runs").cast("bigint"),
                    F.when(F.col("_n") > 0, F.floor(F.col("_s") / F.col("_n"))).cast("bigint")
                    .alias("avg_duration_secs")))


def recent_runs(log: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest entries (logged_at, then log_id, descending).

    A top-k: each partition keeps its own ``n`` best before the final merge.
    """
    return log.orderBy(F.desc("logged_at"), F.desc("log_id")).limit(n).select(*RUN_LOG_COLUMNS)


def run_health(log: DataFrame) -> DataFrame:
    """Per run date: runs by status, the latest run's status and rows loaded."""
    s = normalized_status(F.col("status"))
    return (log.select("run_date", "log_id", "rows_loaded", s.alias("s"))
            .groupBy("run_date")
            .agg(F.count("*").cast("bigint").alias("runs"),
                 F.count_if(F.col("s") == "Success").cast("bigint").alias("successes"),
                 F.count_if(F.col("s") == "Failed").cast("bigint").alias("failures"),
                 F.count_if(F.col("s") == "Skipped").cast("bigint").alias("skipped"),
                 F.max_by("s", "log_id").alias("last_status"),
                 F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("bigint").alias("total_rows_loaded")))


def now_ntz() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def run_start() -> dt.datetime:
    """The instant (UTC) that names a run in its log ids."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
