"""Key, column and length rules of the stored tables, which Parquet itself cannot enforce."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from deskpulse.schemas import TABLE_SCHEMAS

CHECKED_TABLES = ("dim_service_lines", "dim_channels", "dim_teams", "dim_agents", "dim_date", "daily_facts", "team_daily", "run_log")
UNIQUE_KEYS = {"daily_facts": ("agent_id", "date_id"), "team_daily": ("team_id", "date_id")}
REQUIRED = {
    "daily_facts": ("metric_id", "agent_id", "team_id", "channel_id", "date_id", "items_handled", "resolution_rate", "csat_score"),
    "team_daily": ("agg_id", "team_id", "date_id", "total_items_handled"),
    "run_log": ("log_id", "run_date", "pipeline_name", "status", "logged_at"),
}
MAX_LENGTHS = {"direction": 10, "status": 20, "service_line_name": 50, "channel_name": 50, "team_name": 100, "agent_name": 100,
               "pipeline_name": 100, "error_message": 1000}


def check_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, rule, column_name, row_count, violations)``, also for rules without violations.

    Keys count every row whose key has a NULL or occurs more than once.  A
    NULL text has no length.
    """
    return reduce(DataFrame.unionByName, [part for name in CHECKED_TABLES for part in _table_checks(name, tables[name])])


def _table_checks(name: str, table: DataFrame) -> list[DataFrame]:
    columns = TABLE_SCHEMAS[name].fieldNames()
    required = REQUIRED.get(name, columns)
    checks = ([("not_null", c, F.col(c).isNull()) for c in required]
              + [("max_length", c, F.length(c) > MAX_LENGTHS[c]) for c in columns if c in MAX_LENGTHS])
    counted = table.agg(F.count("*").alias("row_count"), *[F.count_if(broken).alias(f"_{i}") for i, (_, _, broken) in enumerate(checks)])
    results = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name"), "row_count", F.col(f"_{i}").alias("violations"))
                        for i, (rule, c, _) in enumerate(checks)])
    keys = [("primary_key", (columns[0],)), *([("unique_key", UNIQUE_KEYS[name])] if name in UNIQUE_KEYS else [])]
    return [counted.select(F.inline(results)).select(F.lit(name).alias("table_name"), "*"), *(_key_check(name, table, *key) for key in keys)]


def _key_check(name: str, table: DataFrame, rule: str, key: tuple[str, ...]) -> DataFrame:
    no_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    sizes = table.groupBy(*key).agg(F.count("*").alias("n"))
    zero = F.lit(0).cast("bigint")
    return sizes.agg(F.coalesce(F.sum("n"), zero).alias("row_count"), F.coalesce(F.sum(F.when(no_key | (F.col("n") > 1), F.col("n"))), zero).alias("violations")).select(
        F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), F.lit(",".join(key)).alias("column_name"), "row_count", "violations")
