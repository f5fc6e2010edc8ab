"""Command line: run the warehouse jobs.

    python -m deskpulse create-tables --warehouse W [--seed-from FOLDER]
    python -m deskpulse daily-load    --warehouse W --landing L --day 2025-04-01
    python -m deskpulse backfill      --warehouse W --landing L --day 2025-03-18 --days 21
    python -m deskpulse anomalies|risk|forecast --warehouse W [--day D]
    python -m deskpulse nightly       --warehouse W --landing L --day D
    python -m deskpulse stream        --warehouse W --events E --checkpoint C

``--landing`` is a folder of ``{channel}/yyyy-MM-dd.csv`` files, or a
``landing_rows`` Parquet table when it ends in ``.parquet``.
"""

from __future__ import annotations

import argparse
import datetime as dt

from deskpulse.functions.dates import day_range
from deskpulse.plans import loads, models
from deskpulse.schemas import TABLE_SCHEMAS
from deskpulse.session import build_session
from deskpulse.sources.landing import read_landing_csv
from deskpulse.sources.warehouse import Warehouse


def _landing(spark, path: str, day: dt.date, days: int, skip_missing: bool):
    if path.endswith(".parquet"):
        return spark.read.schema(TABLE_SCHEMAS["landing_rows"]).parquet(path)
    return read_landing_csv(spark, path, day_range(day, days), skip_missing=skip_missing)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="deskpulse")
    parser.add_argument("job", choices=["create-tables", "daily-load", "backfill", "anomalies", "risk",
                                        "forecast", "nightly", "stream", "fold-changes"])
    parser.add_argument("--warehouse", required=True)
    parser.add_argument("--landing")
    parser.add_argument("--events")
    parser.add_argument("--checkpoint")
    parser.add_argument("--day", type=dt.date.fromisoformat, default=dt.date.today())
    parser.add_argument("--days", type=int, default=1)
    parser.add_argument("--reset", action="store_true")
    parser.add_argument("--seed-from", help="folder of Parquet tables to import on creation")
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession
    owned = SparkSession.getActiveSession() is None
    spark = build_session(args.master)
    wh = Warehouse(spark, args.warehouse)
    failed = False
    if args.job == "create-tables":
        if args.seed_from:
            wh.import_tables(Warehouse(spark, args.seed_from),
                             [t for t in models.WAREHOUSE_TABLES if not wh.exists(t)])
        models.create_tables(wh).show(truncate=False)
    elif args.job == "daily-load":
        landing = _landing(spark, args.landing, args.day, 1, skip_missing=True)
        result = loads.run_daily_load(wh, landing, args.day)
        print(result.statuses[args.day], result.team_rows[args.day])
    elif args.job == "backfill":
        landing = _landing(spark, args.landing, args.day, args.days, skip_missing=True)
        result = loads.run_backfill(wh, landing, args.day, args.days, reset=args.reset)
        for d, status in sorted(result.statuses.items()):
            print(d, status, result.team_rows.get(d, 0))
    elif args.job == "anomalies":
        print(models.run_anomaly_job(wh).report("kpi_anomalies"))
    elif args.job == "risk":
        print(models.run_risk_job(wh, args.day).report("agent_risk"))
    elif args.job == "forecast":
        print(models.run_forecast_job(wh).report("team_forecast"))
    elif args.job == "nightly":
        landing = _landing(spark, args.landing, args.day, 1, skip_missing=True)
        steps = models.nightly_refresh(wh, landing, args.day).collect()
        for s in steps:
            print(s.step, s.job, s.status, s.rows)
        failed = any(s.status == "Failed" for s in steps)
    elif args.job == "stream":
        from deskpulse.streaming.ingest import read_event_stream, start_fact_stream
        start_fact_stream(wh, read_event_stream(spark, args.events), args.checkpoint).awaitTermination()
    elif args.job == "fold-changes":
        wh.fold_changes()
    if owned:
        spark.stop()
    return int(failed)


if __name__ == "__main__":
    raise SystemExit(main())
