"""Reference SQL statements, DuckDB dialect."""

from __future__ import annotations

from deskpulse.schemas import FACT_COLUMNS, FACT_KPIS, FORECAST_KPIS, REQUIRED_FACT_COLUMNS

INTEGER_TYPES = {"agent_id": "BIGINT", "team_id": "BIGINT", "channel_id": "BIGINT",
                 "date_id": "BIGINT", "items_handled": "INTEGER", "aht_seconds": "INTEGER"}
DECIMAL_TYPES = {"resolution_rate": "DECIMAL(5,2)", "csat_score": "DECIMAL(3,2)",
                 "first_call_resolution": "DECIMAL(5,2)", "concurrent_chats_avg": "DECIMAL(4,2)",
                 "avg_response_hours": "DECIMAL(6,2)", "sla_compliance": "DECIMAL(5,2)",
                 "avg_days_to_close": "DECIMAL(6,2)", "reopen_rate": "DECIMAL(5,2)"}
REQUIRED = REQUIRED_FACT_COLUMNS
ROLLUP = [("avg_aht", "aht_seconds", "DECIMAL(8,2)"), ("avg_csat", "csat_score", "DECIMAL(3,2)"),
          ("avg_resolution_rate", "resolution_rate", "DECIMAL(5,2)"),
          ("avg_fcr", "first_call_resolution", "DECIMAL(5,2)"),
          ("avg_concurrent_chats", "concurrent_chats_avg", "DECIMAL(4,2)"),
          ("avg_response_hours", "avg_response_hours", "DECIMAL(6,2)"),
          ("avg_sla_compliance", "sla_compliance", "DECIMAL(5,2)"),
          ("avg_days_to_close", "avg_days_to_close", "DECIMAL(6,2)"),
          ("avg_reopen_rate", "reopen_rate", "DECIMAL(5,2)")]
MEASURES = ["total_items_handled"] + [m for m, _, _ in ROLLUP]
NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
ZERO_FRACTION = r"^[+-]?[0-9]+(\.0+)?$"


def exact_mean(col: str, dtype: str) -> str:
    """Mean of non-NULL values, exact, rounded half up to 2 places."""
    s = f"SUM(CAST({col} * 100 AS BIGINT))"
    n = f"COUNT({col})"
    return (f"CAST(CASE WHEN {n} > 0 THEN CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) AS DECIMAL(38,0)) / 100 END AS {dtype})")


def rollup_select(source: str) -> str:
    cols = ",\n  ".join(f"{exact_mean(src, t)} AS {m}" for m, src, t in ROLLUP)
    return (f"SELECT team_id, date_id, CAST(SUM(items_handled) AS BIGINT) AS total_items_handled,\n  {cols}\n"
            f"FROM {source} GROUP BY team_id, date_id")


def _trim(c: str) -> str:
    return f"NULLIF(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '')"


def _parsed_lines(source: str) -> str:
    """Landing lines with trimmed text t_*, typed values and value-level flags."""
    texts = ",\n    ".join(f"{_trim(c)} AS t_{c}" for c in FACT_COLUMNS)
    typed, bad, over = [], [], []
    for c in FACT_COLUMNS:
        t = f"t_{c}"
        num = f"regexp_matches({t}, '{NUMERAL}')"
        if c in INTEGER_TYPES:
            zf = f"regexp_matches({t}, '{ZERO_FRACTION}')"
            val = f"CASE WHEN {num} AND {zf} THEN TRY_CAST(regexp_replace({t}, '\\.0+$', '') AS {INTEGER_TYPES[c]}) END"
            bad.append(f"({t} IS NOT NULL AND (NOT {num} OR NOT {zf}))")
            over.append(f"({t} IS NOT NULL AND {num} AND {zf} AND ({val}) IS NULL)")
        else:
            digits = f"length(regexp_extract({t}, '\\.([0-9]*)$', 1))"
            val = f"CASE WHEN {num} AND {digits} <= 2 THEN TRY_CAST({t} AS {DECIMAL_TYPES[c]}) END"
            bad.append(f"({t} IS NOT NULL AND NOT {num})")
            over.append(f"({t} IS NOT NULL AND {num} AND ({val}) IS NULL)")
        typed.append(f"{val} AS {c}")
    missing = " OR ".join(f"t_{c} IS NULL" for c in REQUIRED)
    return f"""
  texts AS (
    SELECT file_path, line_no,
    {texts}
    FROM {source}),
  parsed AS (
    SELECT file_path, line_no, {", ".join("t_" + c for c in FACT_COLUMNS)},
      {(",\n      ").join(typed)},
      ({missing}) AS missing_required,
      ({" OR ".join(bad)}) AS bad_number,
      ({" OR ".join(over)}) AS out_of_range
    FROM texts)"""


def assessed_cte(source: str = "landing_rows") -> str:
    """``assessed``: every line with typed columns and sorted reasons."""
    key = ("year(TRY_STRPTIME(regexp_extract(p.file_path, '([0-9]{4}-[0-9]{2}-[0-9]{2})\\.csv$', 1), '%Y-%m-%d')) * 10000 + "
           "month(TRY_STRPTIME(regexp_extract(p.file_path, '([0-9]{4}-[0-9]{2}-[0-9]{2})\\.csv$', 1), '%Y-%m-%d')) * 100 + "
           "day(TRY_STRPTIME(regexp_extract(p.file_path, '([0-9]{4}-[0-9]{2}-[0-9]{2})\\.csv$', 1), '%Y-%m-%d'))")
    line_text = ", ".join(f"coalesce(t_{c}, '')" for c in FACT_COLUMNS)
    return f"""WITH {_parsed_lines(source)},
  base AS (
    SELECT p.*,
      list_sort(list_filter([
        CASE WHEN missing_required THEN 'missing_required' END,
        CASE WHEN bad_number THEN 'bad_number' END,
        CASE WHEN out_of_range THEN 'out_of_range' END,
        CASE WHEN p.agent_id IS NOT NULL AND p.agent_id NOT IN (SELECT agent_id FROM dim_agents) THEN 'unknown_agent' END,
        CASE WHEN p.team_id IS NOT NULL AND p.team_id NOT IN (SELECT team_id FROM dim_teams) THEN 'unknown_team' END,
        CASE WHEN p.channel_id IS NOT NULL AND p.channel_id NOT IN (SELECT channel_id FROM dim_channels) THEN 'unknown_channel' END,
        CASE WHEN p.date_id IS NOT NULL AND coalesce(p.date_id <> ({key}), TRUE) THEN 'date_mismatch' END
      ], lambda x: x IS NOT NULL)) AS base_reasons
    FROM parsed p),
  clashes AS (
    SELECT agent_id, date_id FROM base WHERE len(base_reasons) = 0
    GROUP BY agent_id, date_id HAVING count(DISTINCT [{line_text}]) > 1),
  assessed AS (
    SELECT b.*,
      CASE WHEN len(b.base_reasons) > 0 THEN b.base_reasons
           WHEN c.agent_id IS NOT NULL THEN ['duplicate_key']
           ELSE []::VARCHAR[] END AS reasons
    FROM base b LEFT JOIN clashes c ON b.agent_id = c.agent_id AND b.date_id = c.date_id)"""


def _valid_facts(where: str = "TRUE") -> str:
    return f"SELECT DISTINCT {', '.join(FACT_COLUMNS)} FROM assessed WHERE len(reasons) = 0 AND {where}"


def _file_date(col: str = "file_path") -> str:
    return f"TRY_STRPTIME(regexp_extract({col}, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\.csv$', 1), '%Y-%m-%d')::DATE"


def _day_filter(days: list[str]) -> str:
    paths = ", ".join(f"'{f}/{d}.csv'" for d in days for f in ["call", "chat", "email", "issue_resolution"])
    return f"(SELECT * FROM landing_rows WHERE file_path IN ({paths}))"


def _days(start: str, n: int) -> list[str]:
    import datetime as dt
    d0 = dt.date.fromisoformat(start)
    return [(d0 + dt.timedelta(days=i)).isoformat() for i in range(n)]


def _calendar(d: str) -> str:
    return (f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS BIGINT) AS date_id, {d} AS full_date, "
            f"CAST(isodow({d}) AS INTEGER) AS day_of_week, CAST(weekofyear({d}) AS INTEGER) AS week_num, "
            f"CAST(month({d}) AS INTEGER) AS month_num, CAST(quarter({d}) AS INTEGER) AS quarter")


def _key_to_date(k: str) -> str:
    return f"make_date(CAST({k} // 10000 AS INTEGER), CAST({k} // 100 % 100 AS INTEGER), CAST({k} % 100 AS INTEGER))"


_LONG_MEASURES = " UNION ALL ".join(
    f"SELECT team_id, date_id, '{m}' AS kpi_name, CAST({m} AS DOUBLE) AS value FROM team_daily" for m in MEASURES)

_TEAM_STATS = " UNION ALL ".join(
    f"SELECT team_id, '{m}' AS kpi_name, count({m}) AS points, quantile_cont(CAST({m} AS DOUBLE), 0.5) AS median "
    f"FROM team_daily GROUP BY team_id" for m in MEASURES)

_IMPUTED = f"""WITH stats AS ({_TEAM_STATS}),
  long AS ({_LONG_MEASURES}),
  imputed AS (
    SELECT l.team_id, l.date_id, l.kpi_name, coalesce(l.value, s.median) AS value, l.value IS NULL AS imputed
    FROM long l JOIN stats s ON l.team_id = s.team_id AND l.kpi_name = s.kpi_name
    WHERE s.points >= 10)"""

_HISTORY = """SELECT td.team_id, t.team_name, d.full_date, td.total_items_handled, td.avg_csat,
    td.avg_resolution_rate, td.avg_aht, td.avg_sla_compliance
  FROM team_daily td JOIN dim_date d ON td.date_id = d.date_id JOIN dim_teams t ON td.team_id = t.team_id"""


def _series(history: str) -> str:
    long = " UNION ALL ".join(
        f"SELECT team_id, '{k}' AS kpi_name, full_date, CAST({k} AS DECIMAL(20,2)) AS v FROM history WHERE {k} IS NOT NULL"
        for k in FORECAST_KPIS)
    return f"""history AS ({history}),
  long AS ({long}),
  series AS (
    SELECT team_id, kpi_name, full_date,
      CAST(date_diff('day', min(full_date) OVER w, full_date) AS INTEGER) AS day_index,
      CAST(v AS DOUBLE) AS value, CAST(v * 100 AS BIGINT) AS y100,
      count(*) OVER w AS points
    FROM long WINDOW w AS (PARTITION BY team_id, kpi_name))"""


def _fits() -> str:
    return """sums AS (
    SELECT team_id, kpi_name, count(*) AS n, min(full_date) AS first_date, max(full_date) AS last_date,
      max(day_index) AS last_x,
      SUM(CAST(day_index AS HUGEINT)) AS sx, SUM(CAST(y100 AS HUGEINT)) AS sy,
      SUM(CAST(day_index AS HUGEINT) * day_index) AS sxx, SUM(CAST(day_index AS HUGEINT) * y100) AS sxy,
      SUM(CAST(y100 AS HUGEINT) * y100) AS syy
    FROM series WHERE points >= 14 GROUP BY team_id, kpi_name),
  fits AS (
    SELECT *, CAST(n * sxx - sx * sx AS DOUBLE) AS cxx, CAST(n * sxy - sx * sy AS DOUBLE) AS cxy,
      CAST(n * syy - sy * sy AS DOUBLE) AS cyy FROM sums)"""


def _forecast(history: str) -> str:
    return f"""WITH {_series(history)},
  {_fits()},
  anchor AS (SELECT max(full_date) AS a FROM history),
  steps AS (SELECT f.*, i FROM fits f, range(1, 8) r(i)),
  vals AS (
    SELECT team_id, kpi_name, i,
      (CAST(sy AS DOUBLE) + cxy / cxx * (CAST(n AS DOUBLE) * CAST(last_x + i AS DOUBLE) - CAST(sx AS DOUBLE))) / CAST(n AS DOUBLE) / 100 AS v,
      sqrt(greatest(0.0, cyy - cxy * cxy / cxx)) / CAST(n AS DOUBLE) / 100 AS s
    FROM steps)
SELECT team_id, CAST((SELECT a FROM anchor) + CAST(i AS INTEGER) AS DATE) AS prediction_date, kpi_name AS predicted_kpi,
  floor(v * 10000 + 0.5) / 10000 AS predicted_value,
  floor((v - 1.96 * s) * 10000 + 0.5) / 10000 AS lower_bound,
  floor((v + 1.96 * s) * 10000 + 0.5) / 10000 AS upper_bound
FROM vals"""


def _status(col: str, trim: str = "trim") -> str:
    k = f"lower(rtrim({col}))"
    return (f"CASE WHEN {k} = 'success' THEN 'Success' WHEN {k} = 'failed' THEN 'Failed' "
            f"WHEN {k} = 'skipped' THEN 'Skipped' ELSE {trim}({col}) END")


def _load_rollup(days: list[str], require_all_files: bool, replace: bool) -> str:
    """Team rollups of the given days after a load of their landing files."""
    lines = _day_filter(days)
    keys = ", ".join(d.replace("-", "") for d in days)
    ok_days = (f"(SELECT {_file_date()} AS d FROM {lines} l GROUP BY 1 HAVING count(DISTINCT regexp_extract(file_path, '^([^/]+)/', 1)) = 4)"
               if require_all_files else
               f"(SELECT {_file_date()} AS d FROM {lines} l GROUP BY 1)")
    kept = "" if replace else f"""
    UNION ALL
    SELECT {', '.join('f.' + c for c in FACT_COLUMNS)} FROM daily_facts f
    WHERE f.date_id IN (SELECT date_id FROM loaded_keys)
      AND NOT EXISTS (SELECT 1 FROM source s WHERE s.agent_id = f.agent_id AND s.date_id = f.date_id)"""
    return f"""{assessed_cte(lines)},
  ok_days AS {ok_days},
  source AS ({_valid_facts(f"{_file_date()} IN (SELECT d FROM ok_days)")}),
  loaded_keys AS (SELECT DISTINCT date_id FROM source WHERE date_id IN ({keys})),
  facts AS (
    SELECT {', '.join(FACT_COLUMNS)} FROM source{kept})
{rollup_select("facts")}"""


QUERIES: dict[str, str] = {}

QUERIES["team_daily_rollup"] = rollup_select("daily_facts")

QUERIES["team_kpis_long"] = _LONG_MEASURES

QUERIES["build_date_dimension"] = f"""WITH keys AS (SELECT date_id FROM daily_facts UNION ALL SELECT date_id FROM team_daily),
  b AS (SELECT min(date_id) AS lo, max(date_id) AS hi FROM keys),
  days AS (SELECT CAST(unnest(generate_series({_key_to_date('lo')}, {_key_to_date('hi')}, INTERVAL 1 DAY)) AS DATE) AS d FROM b)
SELECT {_calendar('d')} FROM days"""

QUERIES["extend_date_dimension"] = f"""WITH needed AS (
    SELECT DISTINCT {_file_date()} AS d FROM landing_rows WHERE {_file_date()} IS NOT NULL)
SELECT * FROM dim_date
UNION ALL
SELECT {_calendar('d')} FROM needed
WHERE CAST(year(d) * 10000 + month(d) * 100 + day(d) AS BIGINT) NOT IN (SELECT date_id FROM dim_date)"""

QUERIES["build_team_dimension"] = """WITH l AS (SELECT *, row_number() OVER (ORDER BY service_line_id) AS lp FROM dim_service_lines),
  c AS (SELECT *, row_number() OVER (ORDER BY channel_id) AS cp, count(*) OVER () AS nc FROM dim_channels)
SELECT CAST((lp - 1) * nc + cp AS BIGINT) AS team_id, service_line_id, channel_id,
  service_line_name || ' - ' || channel_name || ' ' || direction AS team_name
FROM l CROSS JOIN c"""

QUERIES["agent_roster"] = """SELECT a.agent_id, a.agent_name, a.team_id, t.team_name, t.channel_id, c.channel_name, c.direction
FROM dim_agents a JOIN dim_teams t ON a.team_id = t.team_id JOIN dim_channels c ON t.channel_id = c.channel_id"""

QUERIES["resolve_target_channels"] = """SELECT t.channel_name, t.kpi_name, t.target, c.channel_id, c.channel_id IS NOT NULL AS resolved
FROM kpi_targets t LEFT JOIN dim_channels c ON t.channel_name = c.channel_name"""

QUERIES["validate_landing"] = f"""{assessed_cte()}
SELECT file_path, line_no, reasons FROM assessed WHERE len(reasons) > 0"""

QUERIES["conform_landing_rows"] = f"""WITH {_parsed_lines('landing_rows')}
SELECT file_path, line_no, {', '.join(FACT_COLUMNS)} FROM parsed
WHERE NOT (missing_required OR bad_number OR out_of_range)"""

_RANGE = _days("2025-03-18", 21)
_grid_days = ", ".join(f"(DATE '{d}')" for d in _RANGE)
_grid = ", ".join(f"('{f}', DATE '{d}')" for f in ["call", "chat", "email", "issue_resolution"] for d in _RANGE)

QUERIES["landing_file_inventory"] = f"""WITH grid(channel_folder, file_date) AS (VALUES {_grid}),
  counts AS (
    SELECT regexp_extract(file_path, '([^/]+)/[^/]+$', 1) AS channel_folder, {_file_date()} AS file_date, count(*) AS n
    FROM landing_rows GROUP BY 1, 2)
SELECT g.channel_folder, g.file_date, c.n IS NOT NULL AS present, CAST(coalesce(c.n, 0) AS BIGINT) AS line_count
FROM grid g LEFT JOIN counts c ON g.channel_folder = c.channel_folder AND g.file_date = c.file_date"""

QUERIES["day_load_status"] = f"""{assessed_cte(_day_filter(_RANGE))},
  grid(file_date) AS (VALUES {_grid_days}),
  files AS (SELECT {_file_date()} AS file_date, count(DISTINCT regexp_extract(file_path, '([^/]+)/[^/]+$', 1)) AS fp
            FROM assessed GROUP BY 1),
  valid AS (SELECT file_date, count(*) AS vr FROM (
              SELECT DISTINCT {_file_date()} AS file_date, {', '.join(FACT_COLUMNS)} FROM assessed WHERE len(reasons) = 0)
            GROUP BY 1)
SELECT g.file_date, CAST(coalesce(fp, 0) AS INTEGER) AS files_present, CAST(coalesce(vr, 0) AS BIGINT) AS valid_rows,
  CASE WHEN coalesce(fp, 0) < 4 THEN 'Failed' WHEN coalesce(vr, 0) = 0 THEN 'Skipped' ELSE 'Success' END AS status
FROM grid g LEFT JOIN files f ON g.file_date = f.file_date LEFT JOIN valid v ON g.file_date = v.file_date"""

_CARRIED = {"aht_seconds": ["Call", "Chat"], "first_call_resolution": ["Call"],
            "concurrent_chats_avg": ["Chat"], "avg_response_hours": ["Email"],
            "sla_compliance": ["Email", "Issue Resolution"], "avg_days_to_close": ["Issue Resolution"],
            "reopen_rate": ["Issue Resolution"]}
QUERIES["check_channel_kpis"] = " UNION ALL ".join(
    f"""SELECT f.metric_id, f.agent_id, f.date_id, c.channel_name, '{k}' AS kpi_name,
  CASE WHEN f.{k} IS NOT NULL THEN 'stray' ELSE 'missing' END AS issue
FROM daily_facts f JOIN dim_channels c ON f.channel_id = c.channel_id
WHERE (f.{k} IS NOT NULL AND c.channel_name NOT IN ({', '.join(repr(x) for x in ch)}))
   OR (f.{k} IS NULL AND c.channel_name IN ({', '.join(repr(x) for x in ch)}))""" for k, ch in _CARRIED.items())

_FKS = [("dim_teams", "service_line_id", "dim_service_lines", "service_line_id"),
        ("dim_teams", "channel_id", "dim_channels", "channel_id"),
        ("dim_agents", "team_id", "dim_teams", "team_id"),
        ("daily_facts", "agent_id", "dim_agents", "agent_id"),
        ("daily_facts", "team_id", "dim_teams", "team_id"),
        ("daily_facts", "channel_id", "dim_channels", "channel_id"),
        ("daily_facts", "date_id", "dim_date", "date_id"),
        ("team_daily", "team_id", "dim_teams", "team_id"),
        ("team_daily", "date_id", "dim_date", "date_id")]
QUERIES["check_references"] = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS BIGINT) AS missing_id, count(*) AS row_count
FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL) GROUP BY {c}"""
    for t, c, p, k in _FKS)

QUERIES["roster_mismatch_facts"] = """SELECT f.metric_id, f.agent_id, f.date_id, f.team_id AS fact_team_id, a.team_id AS roster_team_id
FROM daily_facts f JOIN dim_agents a ON f.agent_id = a.agent_id WHERE f.team_id <> a.team_id"""

QUERIES["available_team_kpis"] = f"""WITH stats AS ({_TEAM_STATS})
SELECT team_id, kpi_name, CAST(points AS BIGINT) AS points FROM stats WHERE points >= 10"""

QUERIES["impute_team_medians"] = f"""{_IMPUTED}
SELECT * FROM imputed"""

QUERIES["standardize_team_kpis"] = f"""{_IMPUTED}
SELECT team_id, date_id, kpi_name,
  CASE WHEN stddev_pop(value) OVER w > 0 THEN (value - avg(value) OVER w) / stddev_pop(value) OVER w ELSE 0.0 END AS z
FROM imputed WINDOW w AS (PARTITION BY team_id, kpi_name)"""

_THRESHOLDS = """SELECT channel_id, quantile_cont(CAST(resolution_rate AS DOUBLE), 0.2) AS resolution_p20,
  quantile_cont(CAST(csat_score AS DOUBLE), 0.2) AS csat_p20 FROM daily_facts GROUP BY channel_id"""
QUERIES["channel_risk_thresholds"] = _THRESHOLDS

QUERIES["agent_day_risk_labels"] = f"""WITH t AS ({_THRESHOLDS})
SELECT f.agent_id, f.date_id, f.channel_id,
  CASE WHEN CAST(f.resolution_rate AS DOUBLE) <= t.resolution_p20 AND CAST(f.csat_score AS DOUBLE) <= t.csat_p20 THEN 1 ELSE 0 END AS risk_label
FROM daily_facts f LEFT JOIN t ON f.channel_id = t.channel_id"""

_MEDIANS = ", ".join(f"quantile_cont(CAST({k} AS DOUBLE), 0.5) AS m_{k}" for k in FACT_KPIS)
_FILLED = ", ".join(f"coalesce(CAST(f.{k} AS DOUBLE), m.m_{k}) AS {k}" for k in FACT_KPIS)
QUERIES["impute_global_medians"] = f"""WITH m AS (SELECT {_MEDIANS} FROM daily_facts)
SELECT f.agent_id, f.date_id, {_FILLED} FROM daily_facts f, m"""

_Z = ", ".join(f"CASE WHEN stddev_pop({k}) OVER () > 0 THEN ({k} - avg({k}) OVER ()) / stddev_pop({k}) OVER () "
               f"WHEN {k} IS NOT NULL THEN 0.0 END AS {k}" for k in FACT_KPIS)
QUERIES["standardize_risk_features"] = f"""WITH m AS (SELECT {_MEDIANS} FROM daily_facts),
  filled AS (SELECT f.agent_id, f.date_id, {_FILLED} FROM daily_facts f, m)
SELECT agent_id, date_id, {_Z} FROM filled"""

QUERIES["team_kpi_history"] = _HISTORY

QUERIES["forecast_eligible_series"] = f"""WITH {_series(_HISTORY)}
SELECT team_id, kpi_name, full_date, day_index, value FROM series WHERE points >= 14"""

QUERIES["team_trend_fits"] = f"""WITH {_series(_HISTORY)},
  {_fits()}
SELECT team_id, kpi_name, CAST(n AS BIGINT) AS points, first_date, last_date,
  cxy / cxx / 100 AS slope, (CAST(sy AS DOUBLE) - cxy / cxx * CAST(sx AS DOUBLE)) / CAST(n AS DOUBLE) / 100 AS intercept,
  sqrt(greatest(0.0, cyy - cxy * cxy / cxx)) / CAST(n AS DOUBLE) / 100 AS resid_sd
FROM fits"""

QUERIES["team_forecast"] = _forecast(_HISTORY)

QUERIES["forecast_backtest"] = f"""WITH all_days AS ({_HISTORY}), last AS (SELECT max(full_date) AS d FROM all_days),
  forecast AS ({_forecast("SELECT * FROM all_days WHERE full_date < (SELECT d FROM last) - 6")}),
  actual AS ({" UNION ALL ".join(f"SELECT team_id, full_date, '{k}' AS kpi, CAST({k} AS DOUBLE) AS v FROM all_days WHERE {k} IS NOT NULL" for k in FORECAST_KPIS)})
SELECT predicted_kpi, count(DISTINCT f.team_id) AS teams, count(*) AS points, avg(abs(predicted_value - v)) AS mean_abs_error,
  avg(CASE WHEN v BETWEEN lower_bound AND upper_bound THEN 1.0 ELSE 0.0 END) AS coverage
FROM forecast f JOIN actual a ON f.team_id = a.team_id AND prediction_date = full_date AND predicted_kpi = kpi GROUP BY predicted_kpi"""

QUERIES["forecast_from_facts"] = _forecast(
    f"""SELECT r.team_id, t.team_name, d.full_date, r.total_items_handled, r.avg_csat, r.avg_resolution_rate,
    r.avg_aht, r.avg_sla_compliance
  FROM ({rollup_select('daily_facts')}) r JOIN dim_date d ON r.date_id = d.date_id JOIN dim_teams t ON r.team_id = t.team_id""")

QUERIES["forecast_report"] = f"""WITH fc AS ({_forecast(_HISTORY)})
SELECT fc.team_id, t.team_name, fc.predicted_kpi, fc.prediction_date, fc.predicted_value, fc.lower_bound, fc.upper_bound
FROM fc JOIN dim_teams t ON fc.team_id = t.team_id
ORDER BY t.team_name, fc.predicted_kpi, fc.prediction_date"""

QUERIES["executive_overview"] = f"""SELECT date_id, count(*) AS fact_rows, count(DISTINCT agent_id) AS agents,
  CAST(SUM(items_handled) AS BIGINT) AS total_items,
  {exact_mean('csat_score', 'DECIMAL(3,2)')} AS avg_csat,
  {exact_mean('resolution_rate', 'DECIMAL(5,2)')} AS avg_resolution_rate,
  {exact_mean('aht_seconds', 'DECIMAL(8,2)')} AS avg_aht
FROM daily_facts GROUP BY ROLLUP (date_id)"""

_CH_MEANS = " UNION ALL ".join(
    f"SELECT c.channel_name, '{k}' AS kpi_name, CAST(SUM(CAST(f.{k} AS DECIMAL(38,2))) AS DOUBLE) / count(f.{k}) AS actual "
    f"FROM daily_facts f JOIN dim_channels c ON f.channel_id = c.channel_id GROUP BY c.channel_name" for k in FACT_KPIS)
QUERIES["channel_vs_target"] = f"""WITH means AS ({_CH_MEANS})
SELECT t.channel_name, t.kpi_name, m.actual, t.target, m.actual - CAST(t.target AS DOUBLE) AS gap
FROM kpi_targets t LEFT JOIN means m ON t.channel_name = m.channel_name AND t.kpi_name = m.kpi_name
WHERE t.channel_name IN (SELECT channel_name FROM dim_channels) AND t.target IS NOT NULL
  AND t.kpi_name IN ({', '.join(repr(k) for k in FACT_KPIS)})"""

_TEAM_MEANS = " UNION ALL ".join(
    f"SELECT team_id, '{m}' AS kpi_name, CAST(SUM(CAST({m} AS DECIMAL(38,2))) AS DOUBLE) / count({m}) AS value "
    f"FROM team_daily GROUP BY team_id" for m in MEASURES)
QUERIES["team_scorecard"] = f"""WITH means AS ({_TEAM_MEANS})
SELECT m.team_id, t.team_name, b.kpi_name, m.value,
  CASE WHEN m.value IS NULL OR b.green IS NULL OR b.amber IS NULL OR b.higher_is_better IS NULL THEN NULL
       WHEN b.higher_is_better THEN CASE WHEN m.value >= b.green THEN 'Green' WHEN m.value >= b.amber THEN 'Amber' ELSE 'Red' END
       ELSE CASE WHEN m.value <= b.green THEN 'Green' WHEN m.value <= b.amber THEN 'Amber' ELSE 'Red' END END AS status
FROM means m JOIN dim_teams t ON m.team_id = t.team_id JOIN kpi_bands b ON m.kpi_name = b.kpi_name"""

QUERIES["service_line_comparison"] = """WITH f AS (
    SELECT l.service_line_name, f.* FROM daily_facts f JOIN dim_teams t ON f.team_id = t.team_id
    JOIN dim_service_lines l ON t.service_line_id = l.service_line_id),
  per AS (
    SELECT service_line_name,
      CAST(SUM(items_handled) AS DOUBLE) AS total_items,
      CAST(SUM(CAST(resolution_rate AS DECIMAL(38,2))) AS DOUBLE) / count(resolution_rate) AS avg_resolution_rate,
      CAST(SUM(CAST(csat_score AS DECIMAL(38,2))) AS DOUBLE) / count(csat_score) AS avg_csat,
      CAST(SUM(CAST(aht_seconds AS DECIMAL(38,2))) AS DOUBLE) / count(aht_seconds) AS avg_aht,
      CAST(SUM(CAST(sla_compliance AS DECIMAL(38,2))) AS DOUBLE) / count(sla_compliance) AS avg_sla_compliance
    FROM f GROUP BY service_line_name),
  long AS (UNPIVOT per ON total_items, avg_resolution_rate, avg_csat, avg_aht, avg_sla_compliance
           INTO NAME kpi_name VALUE value),
  names(kpi_name) AS (VALUES ('total_items'), ('avg_resolution_rate'), ('avg_csat'), ('avg_aht'), ('avg_sla_compliance'))
SELECT n.kpi_name,
  max(CASE WHEN l.service_line_name = 'Buyer Care' THEN l.value END) AS buyer_care,
  max(CASE WHEN l.service_line_name = 'Merchant Care' THEN l.value END) AS merchant_care
FROM names n LEFT JOIN long l ON n.kpi_name = l.kpi_name GROUP BY n.kpi_name"""

_WINDOW = f"""bounds AS (SELECT max(date_id) AS hi,
      CAST(strftime({_key_to_date('max(date_id)')} - INTERVAL 89 DAY, '%Y%m%d') AS BIGINT) AS lo FROM daily_facts)"""
QUERIES["agent_drilldown"] = f"""WITH {_WINDOW}
SELECT f.date_id, d.full_date, t.team_name, c.channel_name, f.items_handled, f.resolution_rate, f.csat_score, f.aht_seconds
FROM daily_facts f LEFT JOIN dim_date d ON f.date_id = d.date_id LEFT JOIN dim_teams t ON f.team_id = t.team_id
LEFT JOIN dim_channels c ON f.channel_id = c.channel_id, bounds b
WHERE f.agent_id = 42 AND f.date_id BETWEEN b.lo AND b.hi ORDER BY f.date_id"""

QUERIES["kpi_trends"] = f"""WITH {_WINDOW}
SELECT f.date_id, c.channel_name, CAST(SUM(f.items_handled) AS BIGINT) AS total_items, count(DISTINCT f.agent_id) AS agents,
  {exact_mean('f.csat_score', 'DECIMAL(3,2)')} AS avg_csat,
  {exact_mean('f.resolution_rate', 'DECIMAL(5,2)')} AS avg_resolution_rate
FROM daily_facts f JOIN dim_channels c ON f.channel_id = c.channel_id, bounds b
WHERE f.date_id BETWEEN b.lo AND b.hi GROUP BY f.date_id, c.channel_name"""

QUERIES["run_status_summary"] = f"""SELECT {_status('status')} AS status, count(*) AS runs,
  CAST(floor(SUM(duration_secs) / count(duration_secs)) AS BIGINT) AS avg_duration_secs
FROM run_log GROUP BY 1"""

QUERIES["recent_runs"] = """SELECT * FROM run_log ORDER BY logged_at DESC, log_id DESC LIMIT 20"""

QUERIES["run_health"] = f"""SELECT run_date, count(*) AS runs,
  count(*) FILTER (WHERE {_status('status', 'rtrim')} = 'Success') AS successes,
  count(*) FILTER (WHERE {_status('status', 'rtrim')} = 'Failed') AS failures,
  count(*) FILTER (WHERE {_status('status', 'rtrim')} = 'Skipped') AS skipped,
  arg_max({_status('status', 'rtrim')}, log_id) AS last_status,
  CAST(coalesce(SUM(rows_loaded), 0) AS BIGINT) AS total_rows_loaded
FROM run_log GROUP BY run_date"""

QUERIES["daily_load"] = _load_rollup(["2025-04-01"], require_all_files=True, replace=False)
QUERIES["replay_daily_loads"] = _load_rollup(_RANGE, require_all_files=True, replace=False)
QUERIES["backfill_range"] = _load_rollup(_RANGE, require_all_files=False, replace=True)

QUERIES["append_facts_strict"] = f"""{assessed_cte(_day_filter(['2025-04-02']))}
SELECT {', '.join(FACT_COLUMNS)}, CAST(NULL AS BIGINT) AS seq FROM ({_valid_facts()})"""

QUERIES["write_landing_files"] = """SELECT lower(replace(c.channel_name, ' ', '_')) || '/' ||
    strftime(make_date(CAST(f.date_id // 10000 AS INTEGER), CAST(f.date_id // 100 % 100 AS INTEGER), CAST(f.date_id % 100 AS INTEGER)), '%Y-%m-%d') || '.csv' AS file_path,
  count(*) AS data_lines
FROM daily_facts f JOIN dim_channels c ON f.channel_id = c.channel_id GROUP BY 1"""

_GEN = "1000000000000000"
QUERIES["merge_team_daily"] = f"""WITH src AS ({rollup_select('daily_facts')})
SELECT coalesce(t.agg_id, {_GEN} + s.team_id * 100000000 + s.date_id) AS agg_id, s.team_id, s.date_id,
  {', '.join('s.' + m for m in MEASURES)}
FROM src s LEFT JOIN team_daily t ON s.team_id = t.team_id AND s.date_id = t.date_id
UNION ALL
SELECT t.* FROM team_daily t WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.team_id = t.team_id AND s.date_id = t.date_id)"""

QUERIES["upsert_landing_into_facts"] = f"""{assessed_cte()},
  src AS ({_valid_facts()})
SELECT coalesce(f.metric_id, {_GEN} + s.agent_id * 100000000 + s.date_id) AS metric_id,
  {', '.join('s.' + c for c in FACT_COLUMNS)}, f.seq
FROM src s LEFT JOIN daily_facts f ON s.agent_id = f.agent_id AND s.date_id = f.date_id
UNION ALL
SELECT f.* FROM daily_facts f WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.agent_id = f.agent_id AND s.date_id = f.date_id)"""


def _decoded_events() -> str:
    """``decoded``: every message with typed fields and sorted reasons."""
    fields = FACT_COLUMNS + ["seq"]
    ints = dict(INTEGER_TYPES, seq="BIGINT")
    texts = ",\n    ".join(f"json_extract_string(v, '$.{c}') AS t_{c}" for c in fields)
    typed, bad, over = [], [], []
    for c in fields:
        t = f"t_{c}"
        num = f"regexp_matches({t}, '{NUMERAL}')"
        if c in ints:
            zf = f"regexp_matches({t}, '{ZERO_FRACTION}')"
            val = f"CASE WHEN {zf} THEN TRY_CAST(regexp_replace({t}, '\\.0+$', '') AS {ints[c]}) END"
            bad.append(f"({t} IS NOT NULL AND NOT {zf})")
            over.append(f"({t} IS NOT NULL AND {zf} AND ({val}) IS NULL)")
        else:
            digits = f"(CASE WHEN instr({t}, '.') > 0 THEN length({t}) - instr({t}, '.') ELSE 0 END)"
            val = f"CASE WHEN {num} AND {digits} <= 2 THEN TRY_CAST({t} AS {DECIMAL_TYPES[c]}) END"
            bad.append(f"({t} IS NOT NULL AND NOT {num})")
            over.append(f"({t} IS NOT NULL AND {num} AND ({val}) IS NULL)")
        typed.append(f"{val} AS {c}")
    missing = " OR ".join(f"t_{c} IS NULL" for c in REQUIRED + ["seq"])
    real_date = f"TRY_STRPTIME(CAST(date_id AS VARCHAR), '%Y%m%d') IS NOT NULL AND length(CAST(date_id AS VARCHAR)) = 8"
    return f"""WITH src AS (
    SELECT topic_partition, event_offset, received_at,
      coalesce(json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value ELSE 'null' END) = 'OBJECT', FALSE) AS is_object,
      CASE WHEN json_valid(value) THEN value ELSE '{{}}' END AS v
    FROM metric_events),
  texts AS (SELECT topic_partition, event_offset, received_at, is_object,
    {texts}
    FROM src),
  typed AS (SELECT topic_partition, event_offset, received_at, is_object,
      {(",\n      ").join(typed)},
      ({missing}) AS f_missing, ({" OR ".join(bad)}) AS f_bad, ({" OR ".join(over)}) AS f_over
    FROM texts),
  decoded AS (
    SELECT *,
      CASE WHEN NOT is_object THEN ['malformed_json'] ELSE list_sort(list_filter([
        CASE WHEN f_missing THEN 'missing_required' END,
        CASE WHEN f_bad THEN 'bad_number' END,
        CASE WHEN f_over THEN 'out_of_range' END,
        CASE WHEN date_id IS NOT NULL AND NOT ({real_date}) THEN 'bad_date' END,
        CASE WHEN agent_id IS NOT NULL AND agent_id NOT IN (SELECT agent_id FROM dim_agents) THEN 'unknown_agent' END,
        CASE WHEN team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM dim_teams) THEN 'unknown_team' END,
        CASE WHEN channel_id IS NOT NULL AND channel_id NOT IN (SELECT channel_id FROM dim_channels) THEN 'unknown_channel' END
      ], lambda x: x IS NOT NULL)) END AS reasons
    FROM typed),
  valid AS (SELECT * FROM decoded WHERE len(reasons) = 0)"""


QUERIES["stream_quarantine_events"] = f"""{_decoded_events()}
SELECT topic_partition, event_offset, reasons FROM decoded WHERE len(reasons) > 0"""

QUERIES["latest_event_snapshots"] = f"""{_decoded_events()},
  ranked AS (SELECT *, row_number() OVER (PARTITION BY agent_id, date_id
      ORDER BY seq DESC, received_at DESC, topic_partition DESC, event_offset DESC) AS rn FROM valid)
SELECT agent_id, date_id, team_id, channel_id, {', '.join(FACT_COLUMNS[4:])}, seq, received_at
FROM ranked WHERE rn = 1"""

QUERIES["late_event_report"] = f"""{_decoded_events()},
  late AS (
    SELECT date_id, agent_id,
      date_diff('day', {_key_to_date('date_id')}, CAST(timezone('UTC', received_at) AS DATE)) AS days_late
    FROM valid)
SELECT date_id, count(*) AS late_events, count(DISTINCT agent_id) AS agents, CAST(max(days_late) AS INTEGER) AS max_days_late
FROM late WHERE days_late > 0 GROUP BY date_id"""

QUERIES["facts_before_hire"] = """SELECT f.metric_id, f.agent_id, f.date_id, a.hire_date,
  CAST(date_diff('day', strptime(CAST(f.date_id AS VARCHAR), '%Y%m%d')::DATE, a.hire_date) AS INTEGER) AS days_before_hire
FROM daily_facts f JOIN dim_agents a ON f.agent_id = a.agent_id
WHERE strptime(CAST(f.date_id AS VARCHAR), '%Y%m%d')::DATE < a.hire_date"""

QUERIES["agent_team_spans"] = """WITH spans AS (
    SELECT agent_id, team_id, min(date_id) AS first_date_id, max(date_id) AS last_date_id, count(*) AS fact_days
    FROM daily_facts GROUP BY agent_id, team_id)
SELECT * FROM spans WHERE agent_id IN (SELECT agent_id FROM spans GROUP BY agent_id HAVING count(*) > 1)"""

QUERIES["landing_reason_counts"] = f"""{assessed_cte()}
SELECT {_file_date()} AS file_date, reason, count(*) AS lines
FROM (SELECT file_path, unnest(reasons) AS reason FROM assessed WHERE len(reasons) > 0)
GROUP BY 1, 2"""

_OLD_AND_NEW = " UNION ALL ".join(
    f"SELECT o.team_id, o.date_id, '{m}' AS kpi_name, CAST(o.{m} AS DECIMAL(20,2)) AS old_value, CAST(n.{m} AS DECIMAL(20,2)) AS new_value "
    "FROM old_days o LEFT JOIN new_days n ON o.team_id IS NOT DISTINCT FROM n.team_id AND o.date_id IS NOT DISTINCT FROM n.date_id" for m in MEASURES)
QUERIES["restated_team_kpis"] = f"""WITH new_facts AS ({QUERIES['upsert_landing_into_facts']}),
  old_days AS ({rollup_select('daily_facts')}),
  new_days AS ({rollup_select('new_facts')})
SELECT * FROM ({_OLD_AND_NEW}) WHERE old_value IS DISTINCT FROM new_value"""

QUERIES["monthly_review"] = f"""WITH team_days AS ({QUERIES['merge_team_daily']}),
  months AS (
    SELECT l.service_line_id, l.service_line_name, c.channel_name, CAST(d.date_id // 100 AS INTEGER) AS month,
      CAST(sum(d.total_items_handled) AS BIGINT) AS total_items,
      {exact_mean('d.avg_csat', 'DECIMAL(3,2)')} AS avg_csat, {exact_mean('d.avg_resolution_rate', 'DECIMAL(5,2)')} AS avg_resolution_rate
    FROM team_days d JOIN dim_teams t ON d.team_id = t.team_id JOIN dim_service_lines l ON t.service_line_id = l.service_line_id
      JOIN dim_channels c ON t.channel_id = c.channel_id
    GROUP BY ALL)
SELECT m.*, m.total_items - p.total_items AS items_change
FROM months m LEFT JOIN months p ON m.service_line_id = p.service_line_id AND m.service_line_name = p.service_line_name
  AND m.channel_name = p.channel_name AND p.month = CASE WHEN m.month % 100 = 1 THEN m.month - 89 ELSE m.month - 1 END"""

#: What lies behind each team-day; the anomaly flag, which an isolation forest sets, is left out.
ANOMALY_CAUSES_WITHOUT_FLAG = f"""{_IMPUTED},
  scored AS (SELECT *, CASE WHEN stddev_pop(value) OVER w > 0 THEN (value - avg(value) OVER w) / stddev_pop(value) OVER w ELSE 0 END AS z
    FROM imputed WINDOW w AS (PARTITION BY team_id, kpi_name)),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY team_id, date_id
      ORDER BY imputed, round(abs(z), 6) DESC, list_position({MEASURES}, kpi_name)) AS place FROM scored)
SELECT r.team_id, r.date_id, r.kpi_name AS top_kpi, r.z, r.value, s.median AS usual_value
FROM ranked r JOIN stats s ON r.team_id = s.team_id AND r.kpi_name = s.kpi_name WHERE place = 1"""
