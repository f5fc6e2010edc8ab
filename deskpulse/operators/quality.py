"""Data-quality operators.

Parquet tables cannot declare keys, so constraints become checks that return
the offending rows with their reasons.  A load fails or quarantines on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from deskpulse.functions.dates import date_key
from deskpulse.functions.names import path_date
from deskpulse.functions.numbers import is_numeral, parse_decimal, trim_text
from deskpulse.schemas import (CHANNEL_KPIS, FACT_COLUMNS, FACT_TYPES, INTEGER_FACT_COLUMNS,
                               OPTIONAL_FACT_KPIS, REQUIRED_FACT_COLUMNS)

LANDING_REASONS = ["bad_number", "date_mismatch", "duplicate_key", "missing_required",
                   "out_of_range", "unknown_agent", "unknown_channel", "unknown_team"]


def _reasons(pairs: list[tuple[Column, str]]) -> Column:
    """Sorted, distinct array of the reason names whose condition holds."""
    return F.array_sort(F.array_distinct(F.array_compact(
        F.array(*[F.when(cond, F.lit(name)) for cond, name in pairs]))))


def parse_fact_fields(df: DataFrame, prefix: str = "t_") -> DataFrame:
    """Trim the 14 text columns and type them.

    Adds ``t_<col>`` (trimmed text, NULL when empty), ``<col>`` (typed value)
    and the per-line flags ``missing_required``, ``bad_number`` and
    ``out_of_range``.  A numeral is plain decimal notation; an integer column
    accepts a zero fraction (``300.0`` is 300); a decimal column accepts at
    most two places and must fit the column's precision.

    The work is split into three projections (trim, pattern tests, typing)
    so that every pattern is evaluated once per field.
    """
    keep = [F.col(c) for c in df.columns if c not in FACT_COLUMNS]
    trimmed = df.select(*keep, *[trim_text(F.col(c)).alias(prefix + c) for c in FACT_COLUMNS])
    tests = []
    for c in FACT_COLUMNS:
        t = F.col(prefix + c)
        tests.append(is_numeral(t).alias("n__" + c))
        if c in INTEGER_FACT_COLUMNS:
            tests.append(t.rlike(r"^[+-]?[0-9]+(\.0+)?$").alias("z__" + c))
    tested = trimmed.select("*", *tests)
    typed, bad, over = [], [], []
    for c in FACT_COLUMNS:
        t, numeral = F.col(prefix + c), F.col("n__" + c)
        if c in INTEGER_FACT_COLUMNS:
            zero = F.col("z__" + c)
            value = F.when(zero, F.regexp_replace(t, r"\.0+$", "").try_cast(FACT_TYPES[c]))
            bad.append(t.isNotNull() & ~zero)
        else:
            value = F.when(numeral, parse_decimal(t, FACT_TYPES[c]))
            bad.append(t.isNotNull() & ~numeral)
        typed.append(value.alias(c))
    valued = tested.select("*", *typed)
    for c in FACT_COLUMNS:
        t = F.col(prefix + c)
        ok = F.col("z__" + c) if c in INTEGER_FACT_COLUMNS else F.col("n__" + c)
        over.append(t.isNotNull() & ok & F.col(c).isNull())
    missing = F.lit(False)
    for c in REQUIRED_FACT_COLUMNS:
        missing = missing | F.col(prefix + c).isNull()
    out = valued.select("*", missing.alias("missing_required"), _any(bad).alias("bad_number"),
                        _any(over).alias("out_of_range"))
    return out.drop(*[c for c in out.columns if c.startswith(("n__", "z__"))])


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def _known(df: DataFrame, dim: DataFrame, key: str, flag: str, broadcast: bool = False) -> DataFrame:
    """Left join a dimension's ids (unique by the table's key) as a flag column."""
    ids = dim.select(F.col(key), F.lit(True).alias(flag))
    if broadcast:
        ids = F.broadcast(ids)
    return df.join(ids, key, "left")


def assess_landing(lines: DataFrame, agents: DataFrame, teams: DataFrame,
                   channels: DataFrame) -> DataFrame:
    """Every landing line with trimmed text, typed columns and ``reasons``.

    Reasons: missing_required, bad_number, out_of_range, unknown_agent,
    unknown_team, unknown_channel, date_mismatch (``date_id`` is not the day in
    the file name) and duplicate_key (among otherwise clean lines, one agent
    and day on lines whose 14 trimmed fields differ).  Lines identical in all
    14 trimmed fields are not violations.  ``reasons`` is sorted and distinct.

    Lines are parsed twice, for their own reasons and to find the duplicate keys.
    A job stores :func:`check_lines` in between and parses once.
    """
    checked = check_lines(lines, agents, teams, channels)
    return with_duplicate_keys(checked, duplicate_keys(checked))


def check_lines(lines: DataFrame, agents: DataFrame, teams: DataFrame, channels: DataFrame) -> DataFrame:
    """Every line with trimmed text, typed columns and ``base_reasons``: all reasons but ``duplicate_key``."""
    parsed = parse_fact_fields(lines)
    parsed = _known(parsed, agents, "agent_id", "known_agent")
    parsed = _known(parsed, teams, "team_id", "known_team")
    parsed = _known(parsed, channels, "channel_id", "known_channel", broadcast=True)
    file_key = date_key(path_date(F.col("file_path")))
    keep = [c for c in lines.columns if c not in FACT_COLUMNS]
    return parsed.select(
        *keep, *["t_" + c for c in FACT_COLUMNS], *FACT_COLUMNS,
        _reasons([
            (F.col("missing_required"), "missing_required"),
            (F.col("bad_number"), "bad_number"),
            (F.col("out_of_range"), "out_of_range"),
            (F.col("agent_id").isNotNull() & F.col("known_agent").isNull(), "unknown_agent"),
            (F.col("team_id").isNotNull() & F.col("known_team").isNull(), "unknown_team"),
            (F.col("channel_id").isNotNull() & F.col("known_channel").isNull(), "unknown_channel"),
            (F.col("date_id").isNotNull() & F.coalesce(F.col("date_id") != file_key, F.lit(True)),
             "date_mismatch"),
        ]).alias("base_reasons"))


def duplicate_keys(checked: DataFrame) -> DataFrame:
    """``(agent_id, date_id, clash)`` of the keys that clean lines of different text share."""
    clean = checked.where(F.size("base_reasons") == 0)
    # Two or more distinct line texts for a key <=> the smallest and largest
    # hash of its texts differ.  Two independent hashes (64 + 32 bits) keep a
    # false "identical" below 1e-28 per pair, and min/max over numbers stays a
    # hash aggregate with constant state per key, combined map-side however
    # many lines one key has.
    texts = [F.coalesce(F.col("t_" + c), F.lit("")) for c in FACT_COLUMNS]
    h1, h2 = F.xxhash64(*texts), F.hash(*texts)
    return (clean.groupBy("agent_id", "date_id")
            .agg(F.min(h1).alias("lo1"), F.max(h1).alias("hi1"),
                 F.min(h2).alias("lo2"), F.max(h2).alias("hi2"))
            .where((F.col("lo1") != F.col("hi1")) | (F.col("lo2") != F.col("hi2")))
            .select("agent_id", "date_id", F.lit(True).alias("clash")))


def with_duplicate_keys(checked: DataFrame, duplicates: DataFrame) -> DataFrame:
    """The checked lines with all their ``reasons``."""
    reasons = F.when(F.size("base_reasons") == 0,
                     F.when(F.col("clash"), F.array(F.lit("duplicate_key")))
                      .otherwise(F.array().cast("array<string>"))).otherwise(F.col("base_reasons"))
    return (checked.join(duplicates, ["agent_id", "date_id"], "left")
            .select(*[c for c in checked.columns if c != "base_reasons"], reasons.alias("reasons")))


def landing_violations(assessed: DataFrame) -> DataFrame:
    """The offending lines: ``file_path, line_no, reasons``."""
    return assessed.where(F.size("reasons") > 0).select("file_path", "line_no", "reasons")


def conformed_lines(lines: DataFrame) -> DataFrame:
    """Typed lines whose values all parse and fit (no key or date checks).

    Identical lines are all kept; optional KPIs that are empty become NULL.
    """
    parsed = parse_fact_fields(lines)
    ok = ~(F.col("missing_required") | F.col("bad_number") | F.col("out_of_range"))
    return parsed.where(ok).select("file_path", "line_no", *FACT_COLUMNS)


def valid_landing_facts(assessed: DataFrame) -> DataFrame:
    """Typed fact rows of lines without reasons, identical lines once."""
    return assessed.where(F.size("reasons") == 0).select(*FACT_COLUMNS).dropDuplicates(FACT_COLUMNS)


def check_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, with their row count."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def check_columns(df: DataFrame, required: list[str]) -> DataFrame:
    """Rows with a NULL in a required column, with the columns that are NULL."""
    reasons = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    return df.select("*", reasons.alias("null_columns")).where(F.size("null_columns") > 0)


def check_channel_kpis(facts: DataFrame, channels: DataFrame) -> DataFrame:
    """Fact rows whose optional KPIs do not match their channel.

    Per fact and optional KPI: ``stray`` when the value is present but the
    channel lacks the KPI, ``missing`` when the channel has it and it is NULL.
    Only the issues are exploded, so clean facts cost a filter, not 7 rows.
    Facts with an unknown channel give no rows.
    """
    carried = {k: [ch for ch, ks in CHANNEL_KPIS.items() if k in ks] for k in OPTIONAL_FACT_KPIS}
    f = facts.select("metric_id", "agent_id", "date_id", "channel_id", *OPTIONAL_FACT_KPIS) \
        .join(F.broadcast(channels.select("channel_id", "channel_name")), "channel_id")
    issues = []
    for k in OPTIONAL_FACT_KPIS:
        has = F.col("channel_name").isin(carried[k])
        issue = F.when(F.col(k).isNotNull() & ~has, F.lit("stray")) \
                 .when(F.col(k).isNull() & has, F.lit("missing"))
        issues.append(F.struct(F.lit(k).alias("kpi_name"), issue.alias("issue")))
    found = F.filter(F.array(*issues), lambda s: s["issue"].isNotNull())
    return (f.select("metric_id", "agent_id", "date_id", "channel_name",
                     F.explode(found).alias("i"))
            .select("metric_id", "agent_id", "date_id", "channel_name",
                    F.col("i.kpi_name").alias("kpi_name"), F.col("i.issue").alias("issue")))


def check_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Id values that point to no dimension row, across the warehouse's foreign keys.

    Child columns are first reduced to their distinct values with counts
    (a map-side combined aggregate), so the anti-join sees one row per id.
    """
    fks = [
        ("dim_teams", "service_line_id", "dim_service_lines", "service_line_id"),
        ("dim_teams", "channel_id", "dim_channels", "channel_id"),
        ("dim_agents", "team_id", "dim_teams", "team_id"),
        ("daily_facts", "agent_id", "dim_agents", "agent_id"),
        ("daily_facts", "team_id", "dim_teams", "team_id"),
        ("daily_facts", "channel_id", "dim_channels", "channel_id"),
        ("daily_facts", "date_id", "dim_date", "date_id"),
        ("team_daily", "team_id", "dim_teams", "team_id"),
        ("team_daily", "date_id", "dim_date", "date_id"),
    ]
    out = None
    for child, col, parent, key in fks:
        counts = (tables[child].where(F.col(col).isNotNull())
                  .groupBy(F.col(col).alias("missing_id")).agg(F.count("*").alias("row_count")))
        parent_ids = tables[parent].select(F.col(key).alias("missing_id")).distinct()
        missing = counts.join(parent_ids, "missing_id", "left_anti").select(
            F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
            F.col("missing_id").cast("bigint"), F.col("row_count").cast("bigint"))
        out = missing if out is None else out.unionByName(missing)
    return out


def roster_mismatch_facts(facts: DataFrame, agents: DataFrame) -> DataFrame:
    """Facts whose team differs from the agent's current roster team."""
    roster = agents.select("agent_id", F.col("team_id").alias("roster_team_id"))
    return (facts.select("metric_id", "agent_id", "date_id", F.col("team_id").alias("fact_team_id"))
            .join(roster, "agent_id")
            .where(F.col("fact_team_id") != F.col("roster_team_id"))
            .select("metric_id", "agent_id", "date_id", "fact_team_id", "roster_team_id"))


def facts_before_hire(facts: DataFrame, agents: DataFrame) -> DataFrame:
    """Facts dated before the agent's hire date, with how many days before."""
    day = F.to_date(F.col("date_id").cast("string"), "yyyyMMdd")
    return (facts.select("metric_id", "agent_id", "date_id")
            .join(agents.select("agent_id", "hire_date"), "agent_id")
            .where(day < F.col("hire_date"))
            .select("metric_id", "agent_id", "date_id", "hire_date",
                    F.datediff(F.col("hire_date"), day).alias("days_before_hire")))


def agent_team_spans(facts: DataFrame) -> DataFrame:
    """Per agent with facts under more than one team: each team's first and
    last fact day and number of fact days (the agent's transfer history)."""
    spans = facts.groupBy("agent_id", "team_id").agg(
        F.min("date_id").alias("first_date_id"), F.max("date_id").alias("last_date_id"),
        F.count("*").alias("fact_days"))
    movers = spans.groupBy("agent_id").agg(F.count("*").alias("teams")).where(F.col("teams") > 1)
    return spans.join(movers.select("agent_id"), "agent_id", "left_semi") \
        .select("agent_id", "team_id", "first_date_id", "last_date_id", "fact_days")
