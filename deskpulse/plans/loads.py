"""Daily load, replay of daily loads and backfill.

All three are one set-based plan over however many days they cover: one
scan of the landing lines, one validation, one keyed merge per table and one
rollup aggregate.  Each day's lines carry only that day's ``date_id`` (any
other is a ``date_mismatch``) and a day's load touches only its own date
partition, so loading days together gives exactly the tables that loading
them one after another would, in any order.  Nothing loops over days on the
driver except the per-day bookkeeping (file presence, log rows), which is a
few rows per day.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F

from deskpulse.functions.dates import day_range, key_of, to_date_value
from deskpulse.functions.names import path_date
from deskpulse.operators.dimensions import missing_dates
from deskpulse.operators.landing import landing_paths, lines_for_days
from deskpulse.operators.merge import merge_rollup, upsert_facts
from deskpulse.operators.quality import assess_landing, check_lines, duplicate_keys, landing_violations, valid_landing_facts, with_duplicate_keys
from deskpulse.operators.rollups import team_daily_rollup
from deskpulse.operators.value_counts import count_values
from deskpulse.operators.runlog import log_id, log_rows, now_ntz, run_start
from deskpulse.schemas import CHANNEL_FOLDERS, FACT_COLUMNS, TABLE_SCHEMAS
from deskpulse.session import shared_dir
from deskpulse.sources.landing import MISSING_FILE, header_line, read_landing_by_name
from deskpulse.sources.warehouse import Warehouse

log = logging.getLogger("deskpulse.jobs")


class StoppedError(RuntimeError):
    """The job was stopped; nothing more is written, and the next start takes it up."""


@dataclass
class LoadResult:
    rollup: DataFrame
    statuses: dict[dt.date, str] = field(default_factory=dict)
    team_rows: dict[dt.date, int] = field(default_factory=dict)


def add_missing_dates(wh: Warehouse, days: list[dt.date]) -> int:
    """Add calendar rows for ``days`` that ``dim_date`` lacks; returns how many."""
    if not days:
        return 0
    missing = missing_dates(wh.read("dim_date"), wh.spark.createDataFrame([(d,) for d in days], "d date")).collect()
    if missing:
        keys = [row["date_id"] for row in missing]
        wh.add_rows_once("dim_date", wh.spark.createDataFrame(missing, TABLE_SCHEMAS["dim_date"]), f"days-{min(keys)}-{max(keys)}")
    return len(missing)


def forget_counts(wh: Warehouse, days: list[int]) -> None:
    """Empty the days of the tables that are counted from facts."""
    for name in ("team_day_parts", "fact_value_counts"):
        if wh.exists(name):
            wh.replace_partitions(name, wh.spark.createDataFrame([], TABLE_SCHEMAS[name]), days, reads_target=False)


def value_counts(wh: Warehouse) -> DataFrame:
    """The stored counts of all KPI values; only days that lack them read their facts."""
    wh.create("fact_value_counts")
    days = [{r[0] for r in wh.read(name).select("date_id").distinct().collect()} for name in ("daily_facts", "fact_value_counts")]
    if new := sorted(days[0] - days[1]):
        facts = wh.read("daily_facts").where(F.col("date_id").isin(new))
        wh.replace_partitions("fact_value_counts", count_values(facts).withColumn("batch", F.lit("")), reads_target=False)
    return wh.read("fact_value_counts")


def store_facts(wh: Warehouse, facts: DataFrame, days: list[int], empty_days: list[int] | None = None) -> None:
    """Replace the facts of ``days``.  What was counted from them is emptied first; whoever needs it counts anew."""
    forget_counts(wh, days)
    wh.replace_partitions("daily_facts", facts, empty_days)


@contextmanager
def assessed_once(wh: Warehouse, lines: DataFrame) -> Iterator[DataFrame]:
    """Validate once and keep the result for the block, so quarantine, merge
    and counts all read the same materialised rows (and lineage stops here).

    The duplicate keys are found in the stored lines, which saves parsing all lines again."""
    path = f"{wh.root}/_staging/assessed-{uuid.uuid4().hex[:12]}"
    try:
        check_lines(lines, wh.read("dim_agents"), wh.read("dim_teams"), wh.read("dim_channels")).write.parquet(f"{path}/lines")
        checked = wh.spark.read.parquet(f"{path}/lines")
        duplicate_keys(checked).write.parquet(f"{path}/duplicate_keys")
        yield with_duplicate_keys(checked, wh.spark.read.parquet(f"{path}/duplicate_keys"))
    finally:
        wh._drop_staging(path)


def quarantine_lines(wh: Warehouse, assessed: DataFrame, days: list[dt.date]) -> None:
    """Replace the quarantined lines of the given days and of any others that ``assessed`` has rejects of."""
    bad = landing_violations(assessed).withColumn("run_date", path_date(F.col("file_path")))
    rejected = {r[0] for r in bad.select("run_date").distinct().collect()}
    wh.replace_partitions("landing_quarantine", bad, [d for d in days if d not in rejected], reads_target=False)


def _run(wh: Warehouse, landing: DataFrame, days: list[dt.date], *, replace: bool,
         skip_missing: bool, pipeline_name: str, as_of: dt.datetime | None,
         faults: dict[str, str] | None = None, run: dt.datetime | None = None,
         on_facts_stored: Callable[[], None] | None = None) -> LoadResult:
    """``faults`` says which landing files can't be loaded and why; without it, files without lines are missing.

    ``skip_missing`` leaves missing files out; other faults always fail their day.
    ``run`` names the run in its log ids.
    """
    started, run = time.time(), run or run_start()
    logged_at = as_of or now_ntz()
    if faults is None:
        present = {r[0] for r in lines_for_days(landing, days).select("file_path").distinct().collect()}
        faults = {p: MISSING_FILE for p in landing_paths(days) if p not in present}
    missing = {d: [f"{faults[p]}: {p}" for p in landing_paths([d]) if p in faults and not (skip_missing and faults[p] == MISSING_FILE)] for d in days}
    run_days = [d for d in days if not missing[d]]
    statuses: dict[dt.date, str] = {}
    messages: dict[dt.date, str] = {}
    for d in days:
        if d not in run_days:
            statuses[d] = "Failed"
            messages[d] = ", ".join(missing[d])
    team_rows: dict[dt.date, int] = {}
    loaded: list[dt.date] = []
    try:
        if run_days:
            with assessed_once(wh, lines_for_days(landing, run_days)) as assessed:
                quarantine_lines(wh, assessed, run_days)
                valid = valid_landing_facts(assessed)
                counts = {r[0]: r[1] for r in valid.groupBy("date_id").count().collect()}
                with_rows = [d for d in run_days if counts.get(key_of(d), 0) > 0]
                for d in run_days:
                    if d not in with_rows:
                        statuses[d] = "Skipped"
                loaded = run_days if replace else with_rows
                if loaded:
                    keys = [key_of(d) for d in loaded]
                    add_missing_dates(wh, loaded)
                    if replace:
                        wh.fold_changes()  # a streamed fact without a line must not come back
                    stored = wh.read("daily_facts").where(F.col("date_id").isin(keys))
                    merged = upsert_facts(stored, valid, keep_unmatched=not replace)
                    empty = [key_of(d) for d in loaded if d not in with_rows] if replace else None
                    store_facts(wh, merged, keys, empty)
                    if on_facts_stored:
                        on_facts_stored()
                    facts_now = wh.read("daily_facts").where(F.col("date_id").isin(keys))
                    rollup = team_daily_rollup(facts_now)
                    stored_td = wh.read("team_daily").where(F.col("date_id").isin(keys))
                    wh.replace_partitions("team_daily",
                                          merge_rollup(stored_td, rollup, keep_unmatched=not replace),
                                          empty)
                    team_rows = {r[0]: r[1] for r in rollup.groupBy("date_id").count().collect()}
                    for d in with_rows:
                        statuses[d] = "Success"
    except StoppedError:
        raise
    except Exception as exc:
        for d in run_days:
            if statuses.get(d) != "Failed":
                statuses[d] = "Failed"
                messages[d] = str(exc)
        _log(wh, days, statuses, messages, team_rows, pipeline_name, logged_at, started, run)
        raise
    _log(wh, days, statuses, messages, team_rows, pipeline_name, logged_at, started, run)
    ok_keys = [key_of(d) for d in days if statuses[d] == "Success"]
    out = team_daily_rollup(wh.read("daily_facts").where(F.col("date_id").isin(ok_keys)))
    return LoadResult(out, statuses, {d: team_rows.get(key_of(d), 0) for d in days})


def _log(wh, days, statuses, messages, team_rows, pipeline_name, logged_at, started, run) -> None:
    duration = int(time.time() - started)
    entries = []
    for d in days:
        status = statuses.get(d, "Skipped")
        entries.append({
            "run_date": d, "pipeline_name": pipeline_name, "status": status,
            "rows_loaded": team_rows.get(key_of(d), 0) if status == "Success" else 0,
            "error_message": messages.get(d) if status == "Failed" else None,
            "duration_secs": duration, "logged_at": logged_at,
        })
    wh.append("run_log", log_rows(wh.spark, entries, run))


class MissingFileError(RuntimeError):
    """A channel's landing file of the day has not arrived."""


def run_daily_load(wh: Warehouse, landing: DataFrame, day, as_of: dt.datetime | None = None) -> LoadResult:
    """Load one day's four channel files, upsert the facts, merge the day's rollup.

    Raises ``MissingFileError`` (and writes nothing but its log row) when a channel file is missing;
    logs Skipped when the files hold no valid row.  Safe to rerun.
    """
    day = to_date_value(day)
    result = _run(wh, landing, [day], replace=False, skip_missing=False, pipeline_name="daily_load", as_of=as_of)
    if result.statuses[day] == "Failed":
        raise MissingFileError(f"a landing file of {day} is missing; see the run log")
    return result


def run_replay(wh: Warehouse, landing: DataFrame, start, days: int,
               as_of: dt.datetime | None = None) -> LoadResult:
    """The daily load of every day of a range; failed days change no table."""
    return _run(wh, landing, day_range(start, days), replace=False, skip_missing=False,
                pipeline_name="daily_load", as_of=as_of)


def run_days_in_order(wh: Warehouse, landing: DataFrame, start, days: int, job: str, as_of: dt.datetime | None = None,
                      on_facts_stored: Callable[[dt.date], None] | None = None) -> dt.datetime:
    """Daily loads one after another, taken up again where a stop left them.

    A day's log row is its last write and says that its facts and rollup agree.
    After a stop, the next start of the same ``job`` loads the days without such
    a row, the one that broke off included.  Returns the start that names the
    run in its log ids.  ``on_facts_stored`` is called with a day between the
    writes of its facts and its rollup.
    """
    run = dt.datetime.fromisoformat(wh.open_run(job, run_start().isoformat().replace(":", "")))
    span = day_range(start, days)
    finished = {r[0] for r in wh.read("run_log").where(F.col("log_id").isin([log_id(run, d) for d in span])).select("run_date").collect()}
    for day in span:
        if day not in finished:
            _run(wh, landing, [day], replace=False, skip_missing=False, pipeline_name="daily_load", as_of=as_of, run=run,
                 on_facts_stored=(lambda d=day: on_facts_stored(d)) if on_facts_stored else None)
    wh.close_run(job, run.isoformat().replace(":", ""))
    return run


def run_days_side_by_side(wh: Warehouse, landing: DataFrame, start, days: int, as_of: dt.datetime | None = None) -> dt.datetime:
    """Daily loads of several days at the same time, as after an outage.  A day that fails is logged and stops no other."""
    run, span = run_start(), day_range(start, days)
    for name in ("run_log", "dim_date"):
        wh.own(name)

    def load(day: dt.date) -> None:
        try:
            _run(wh, landing, [day], replace=False, skip_missing=False, pipeline_name="daily_load", as_of=as_of, run=run)
        except Exception:
            log.exception("the load of %s failed; see the run log", day)

    with ThreadPoolExecutor(len(span)) as pool:
        list(pool.map(load, span))
    return run


def loaded_days(wh: Warehouse, start, days: int, run: dt.datetime) -> DataFrame:
    """Per day of a range: the run's log row, and the facts and team rollups that the tables hold."""
    span = day_range(start, days)
    rows = wh.spark.createDataFrame([(d, key_of(d), log_id(run, d)) for d in span], "run_date date, date_id bigint, log_id bigint")
    logged = wh.read("run_log").groupBy("log_id").agg(F.count("*").alias("log_rows"), F.first("status").alias("status"), F.first("rows_loaded").alias("rows_loaded"))
    rows = rows.join(logged, "log_id", "left").withColumn("log_rows", F.coalesce("log_rows", F.lit(0)))
    for table, items, names in (("daily_facts", "items_handled", ("facts", "fact_items")), ("team_daily", "total_items_handled", ("team_days", "rollup_items"))):
        held = wh.read(table).where(F.col("date_id").isin([key_of(d) for d in span])).groupBy("date_id").agg(F.count("*").alias(names[0]), F.sum(items).alias(names[1]))
        rows = rows.join(held, "date_id", "left").withColumns({n: F.coalesce(n, F.lit(0)).cast("bigint") for n in names})
    return rows


def run_file_loads(wh: Warehouse, root: str, start, days: int, as_of: dt.datetime | None = None) -> LoadResult:
    """The daily load of every day of a range from its CSV files under ``root``.

    A day with a missing file, or one whose header lacks a fact column, is
    logged as failed and changes no table; other days still load.
    """
    span = day_range(start, days)
    lines, faults = read_landing_by_name(wh.spark, root, span)
    return _run(wh, lines, span, replace=False, skip_missing=False, pipeline_name="daily_load", as_of=as_of, faults=faults)


def run_file_backfill(wh: Warehouse, root: str, start, days: int, as_of: dt.datetime | None = None) -> LoadResult:
    """Reload a range from its CSV files under ``root``: each day's facts and rollups become exactly its valid lines.

    Missing files are skipped.  A day with a file whose header lacks a fact
    column is logged as failed and keeps its facts and rollups.
    """
    span = day_range(start, days)
    lines, faults = read_landing_by_name(wh.spark, root, span)
    return _run(wh, lines, span, replace=True, skip_missing=True, pipeline_name="backfill", as_of=as_of, faults=faults)


def rejected_file_lines(spark: SparkSession, root: str, start, days: int, agents: DataFrame, teams: DataFrame, channels: DataFrame) -> DataFrame:
    """``(file_path, line_number, reasons, line)`` for every line of the days' CSV files that a load would reject.

    ``line`` is the text as it stands in the file, and its number counts from 1
    with the header.  A header that lacks a fact column is the only line listed
    of its file, as ``bad_header``.
    """
    lines, faults = read_landing_by_name(spark, root, day_range(start, days))
    rejected = assess_landing(lines, agents, teams, channels).where(F.size("reasons") > 0)
    headers = [(path, 1, ["bad_header"], header_line(spark, f"{root}/{path}")) for path, fault in faults.items() if fault != MISSING_FILE]
    return rejected.select("file_path", F.col("line_no").alias("line_number"), "reasons", "line").unionByName(
        spark.createDataFrame(headers, "file_path string, line_number bigint, reasons array<string>, line string"))


def run_backfill(wh: Warehouse, landing: DataFrame, start, days: int, reset: bool = False,
                 as_of: dt.datetime | None = None) -> LoadResult:
    """Reload a range: each day's facts and rollups become exactly its valid lines.

    Missing files are skipped.  Only the range's partitions are rewritten,
    unless ``reset`` empties both tables first.
    """
    span = day_range(start, days)
    if reset:
        wh.fold_changes()
        wh.overwrite("daily_facts", wh.spark.createDataFrame([], TABLE_SCHEMAS["daily_facts"]))
        wh.overwrite("team_daily", wh.spark.createDataFrame([], TABLE_SCHEMAS["team_daily"]))
    result = _run(wh, landing, span, replace=True, skip_missing=True,
                  pipeline_name="backfill", as_of=as_of)
    keys = [key_of(d) for d in span]
    result.rollup = team_daily_rollup(wh.read("daily_facts").where(F.col("date_id").isin(keys)))
    return result


class ExistingKeyError(RuntimeError):
    """A strict append found agent-days that are already loaded."""


def run_append_facts(wh: Warehouse, landing: DataFrame, day) -> DataFrame:
    """Insert one day's valid lines as new facts (plain insert, no update).

    Fails without writing anything when any source agent-day already exists.
    Returns the appended rows.
    """
    from deskpulse.operators.merge import generated_id
    d = to_date_value(day)
    assessed = assess_landing(lines_for_days(landing, [d]), wh.read("dim_agents"),
                              wh.read("dim_teams"), wh.read("dim_channels"))
    shared_dir(wh.spark)
    source = valid_landing_facts(assessed).checkpoint()  # checked, written and returned from one validation
    key = key_of(d)
    clash = source.join(wh.read("daily_facts").where(F.col("date_id") == key),
                        ["agent_id", "date_id"], "left_semi")
    if not clash.isEmpty():
        raise ExistingKeyError("agent-days already loaded; nothing was written")
    add_missing_dates(wh, [d])
    rows = source.select(generated_id(F.col("agent_id"), F.col("date_id")).alias("metric_id"),
                         *FACT_COLUMNS, F.lit(None).cast("bigint").alias("seq"))
    store_facts(wh, wh.read("daily_facts").where(F.col("date_id") == key).unionByName(rows), [key])
    return (wh.read("daily_facts").where(F.col("date_id") == key)
            .join(source.select("agent_id", "date_id"), ["agent_id", "date_id"], "left_semi")
            .select(*FACT_COLUMNS, "seq"))


def run_upsert(wh: Warehouse, landing: DataFrame) -> DataFrame:
    """Update or insert every valid landing line into the facts.

    Invalid lines go to the quarantine; only the days the valid lines touch
    are read and rewritten.  Returns the fact table after the merge.
    """
    with assessed_once(wh, landing) as assessed:
        days = [r[0] for r in landing.select(path_date(F.col("file_path"))).distinct().collect() if r[0] is not None]
        quarantine_lines(wh, assessed, days)
        source = valid_landing_facts(assessed)
        keys = sorted(r[0] for r in source.select("date_id").distinct().collect())
        stored = wh.read("daily_facts").where(F.col("date_id").isin(keys))
        store_facts(wh, upsert_facts(stored, source), keys)
    return wh.read("daily_facts")
