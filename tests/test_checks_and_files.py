"""Stored-table rules, the comparison of two fact sources, and loads from real CSV files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from deskpulse.operators.constraints import CHECKED_TABLES, check_constraints
from deskpulse.operators.reconcile import reconcile_facts
from deskpulse.plans import catalog, loads
from deskpulse.schemas import FACT_COLUMNS
from deskpulse.sources.tables import Tables
from deskpulse.sources.warehouse import Warehouse
from tests.test_jobs import AS_OF, filler


def test_constraints_count_rows_that_break_a_rule(spark, sf0001):
    tables = {name: Tables(spark, sf0001)[name] for name in CHECKED_TABLES}
    assert {r.violations for r in check_constraints(tables).collect()} == {0}
    facts = tables["daily_facts"].orderBy("metric_id").limit(3)
    tables["daily_facts"] = facts.unionByName(facts.limit(1)).unionByName(facts.limit(1).withColumn("agent_id", F.lit(None).cast("bigint")))
    tables["dim_teams"] = tables["dim_teams"].limit(1).withColumn("team_name", F.lit("x" * 101))
    found = {(r.table_name, r.rule, r.column_name): (r.row_count, r.violations) for r in check_constraints(tables).collect() if r.violations}
    assert found == {("daily_facts", "primary_key", "metric_id"): (5, 3), ("daily_facts", "unique_key", "agent_id,date_id"): (5, 3),
                     ("daily_facts", "not_null", "agent_id"): (5, 1), ("dim_teams", "max_length", "team_name"): (1, 1)}


def test_equal_sources_reconcile(spark, sf0001):
    facts = spark.read.parquet(f"{sf0001}/daily_facts.parquet").where("date_id <= 20250110")
    for row in reconcile_facts(facts, facts).collect():
        assert row.only_landing == row.only_stream == 0 and row.in_both == row.identical and row.landing_items == row.stream_items
    changed = facts.withColumn("csat_score", F.lit(0).cast("decimal(3,2)"))
    assert reconcile_facts(facts, changed.where("date_id > 20250105")).agg(F.sum("only_landing")).first()[0] == facts.where("date_id <= 20250105").count()


def test_tables_are_created_once_and_described(spark, sf0001):
    rows = {r.table_name: r for r in catalog.create_tables(spark, sf0001).collect()}
    assert not rows["daily_facts"].created and rows["daily_facts"].row_count == spark.read.parquet(f"{sf0001}/daily_facts.parquet").count()
    assert rows["landing_quarantine"].created and rows["landing_quarantine"].row_count == 0


def test_loads_from_files_find_columns_by_name(spark, sf0001, scratch):
    days = [dt.date(2025, 4, 1) + dt.timedelta(days=i) for i in range(3)]
    agent = spark.read.parquet(f"{sf0001}/dim_agents.parquet").agg(F.min("agent_id")).first()[0]
    for day in days:
        for path, _, *fields in filler(day):
            named = dict(zip(FACT_COLUMNS, fields)) | {"agent_id": str(agent), "note": '"a, b"'}
            order = list(reversed(FACT_COLUMNS)) + ["note"] if path.startswith("chat") else list(FACT_COLUMNS)
            if day == days[1] and path.startswith("email"):
                order.remove("csat_score")
            os.makedirs(f"{scratch}/in/{path.split('/')[0]}", exist_ok=True)
            with open(f"{scratch}/in/{path}", "w") as file:
                file.write(",".join(order) + "\n")
                if path.startswith("chat"):  # the others hold only a header
                    file.write(",".join(named[c] for c in order) + "\n")
    os.rename(f"{scratch}/in/call/{days[2]}.csv", f"{scratch}/late.csv")
    wh = Warehouse(spark, f"{scratch}/wh", base=sf0001)
    result = loads.run_file_loads(wh, f"{scratch}/in", days[0], 3, as_of=AS_OF)
    assert [result.statuses[d] for d in days] == ["Success", "Failed", "Failed"]
    assert [(r.team_id, r.date_id, r.total_items_handled) for r in result.rollup.collect()] == [(3, 20250401, 10)]
    errors = {r.run_date: r.error_message for r in wh.read("run_log").where(F.col("run_date").isin(days)).collect()}
    assert "csat_score" in errors[days[1]] and "missing" in errors[days[2]]
