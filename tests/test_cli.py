"""The command line runs the jobs against a warehouse folder."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from deskpulse.__main__ import main
from deskpulse.sources.warehouse import Warehouse


def test_seed_load_and_score(spark, sf0001, scratch, capsys):
    wh_dir = os.path.join(scratch, "wh")
    assert main(["create-tables", "--warehouse", wh_dir, "--seed-from", sf0001]) == 0
    landing = os.path.join(sf0001, "landing_rows.parquet")
    assert main(["daily-load", "--warehouse", wh_dir, "--landing", landing, "--day", "2025-04-01"]) == 0
    assert main(["forecast", "--warehouse", wh_dir]) == 0
    out = capsys.readouterr().out
    assert "Success" in out and "row_count" in out
    wh = Warehouse(spark, wh_dir)
    assert wh.read("team_daily").where(F.col("date_id") == 20250401).count() > 0
    assert wh.read("run_log").where(F.col("pipeline_name") == "daily_load").count() == 1
    assert wh.read("agg_team_predictions").count() > 0
