"""Declared schemas of every warehouse table and the KPI vocabularies.

Tables are always read with these schemas, never inferred, so an empty
partition or a missing file cannot change a column's type.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T


_SIMPLE_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "date": T.DateType(), "boolean": T.BooleanType(), "double": T.DoubleType(),
    "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(),
    "array<string>": T.ArrayType(T.StringType()),
}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def struct(spec: str) -> T.StructType:
    """Build a StructType from ``"name type, name type"`` (all nullable).

    Works without a running session, so schemas are plain module constants.
    """
    fields = []
    for item in re.split(r",\s*(?![^()]*\))", spec):
        name, type_name = item.strip().split(" ", 1)
        fields.append(T.StructField(name, _type(type_name.strip())))
    return T.StructType(fields)


# The fourteen columns of a landing line / fact row, in file order.
FACT_COLUMNS = [
    "agent_id", "team_id", "channel_id", "date_id", "items_handled",
    "resolution_rate", "csat_score", "aht_seconds", "first_call_resolution",
    "concurrent_chats_avg", "avg_response_hours", "sla_compliance",
    "avg_days_to_close", "reopen_rate",
]

# Spark type of each fact column.  Ids are bigint, counts int, KPIs decimals
# with two places.
FACT_TYPES = {
    "agent_id": T.LongType(), "team_id": T.LongType(), "channel_id": T.LongType(),
    "date_id": T.LongType(), "items_handled": T.IntegerType(),
    "resolution_rate": T.DecimalType(5, 2), "csat_score": T.DecimalType(3, 2),
    "aht_seconds": T.IntegerType(), "first_call_resolution": T.DecimalType(5, 2),
    "concurrent_chats_avg": T.DecimalType(4, 2), "avg_response_hours": T.DecimalType(6, 2),
    "sla_compliance": T.DecimalType(5, 2), "avg_days_to_close": T.DecimalType(6, 2),
    "reopen_rate": T.DecimalType(5, 2),
}

REQUIRED_FACT_COLUMNS = ["agent_id", "team_id", "channel_id", "date_id",
                         "items_handled", "resolution_rate", "csat_score"]
INTEGER_FACT_COLUMNS = ["agent_id", "team_id", "channel_id", "date_id",
                        "items_handled", "aht_seconds"]

# The ten KPI columns of a fact row, in model feature order.
FACT_KPIS = ["items_handled", "resolution_rate", "csat_score", "aht_seconds",
             "first_call_resolution", "concurrent_chats_avg", "avg_response_hours",
             "sla_compliance", "avg_days_to_close", "reopen_rate"]
OPTIONAL_FACT_KPIS = FACT_KPIS[3:]

# Optional KPIs each channel carries (channel_name -> KPI columns).
CHANNEL_KPIS = {
    "Call": ["aht_seconds", "first_call_resolution"],
    "Chat": ["aht_seconds", "concurrent_chats_avg"],
    "Email": ["avg_response_hours", "sla_compliance"],
    "Issue Resolution": ["sla_compliance", "avg_days_to_close", "reopen_rate"],
}

# Landing folders, in load order, and the channel each one holds.
CHANNEL_FOLDERS = ["call", "chat", "email", "issue_resolution"]

# Rollup measure -> the fact column it averages (total_items_handled sums).
ROLLUP_SOURCES = {
    "avg_aht": "aht_seconds", "avg_csat": "csat_score",
    "avg_resolution_rate": "resolution_rate", "avg_fcr": "first_call_resolution",
    "avg_concurrent_chats": "concurrent_chats_avg",
    "avg_response_hours": "avg_response_hours",
    "avg_sla_compliance": "sla_compliance", "avg_days_to_close": "avg_days_to_close",
    "avg_reopen_rate": "reopen_rate",
}
ROLLUP_TYPES = {
    "avg_aht": T.DecimalType(8, 2), "avg_csat": T.DecimalType(3, 2),
    "avg_resolution_rate": T.DecimalType(5, 2), "avg_fcr": T.DecimalType(5, 2),
    "avg_concurrent_chats": T.DecimalType(4, 2), "avg_response_hours": T.DecimalType(6, 2),
    "avg_sla_compliance": T.DecimalType(5, 2), "avg_days_to_close": T.DecimalType(6, 2),
    "avg_reopen_rate": T.DecimalType(5, 2),
}
AVG_MEASURES = list(ROLLUP_SOURCES)
# The ten rollup measures, in table order.
ROLLUP_MEASURES = ["total_items_handled"] + AVG_MEASURES
# KPIs the forecast projects.
FORECAST_KPIS = ["total_items_handled", "avg_csat", "avg_resolution_rate",
                 "avg_aht", "avg_sla_compliance"]

RUN_STATUSES = ["Success", "Failed", "Skipped"]

_FACT_DDL = ("agent_id bigint, team_id bigint, channel_id bigint, date_id bigint, "
             "items_handled int, resolution_rate decimal(5,2), csat_score decimal(3,2), "
             "aht_seconds int, first_call_resolution decimal(5,2), "
             "concurrent_chats_avg decimal(4,2), avg_response_hours decimal(6,2), "
             "sla_compliance decimal(5,2), avg_days_to_close decimal(6,2), "
             "reopen_rate decimal(5,2)")
_ROLLUP_DDL = ("total_items_handled bigint, avg_aht decimal(8,2), avg_csat decimal(3,2), "
               "avg_resolution_rate decimal(5,2), avg_fcr decimal(5,2), "
               "avg_concurrent_chats decimal(4,2), avg_response_hours decimal(6,2), "
               "avg_sla_compliance decimal(5,2), avg_days_to_close decimal(6,2), "
               "avg_reopen_rate decimal(5,2)")

TABLE_SCHEMAS = {
    "dim_service_lines": struct("service_line_id bigint, service_line_name string"),
    "dim_channels": struct("channel_id bigint, channel_name string, direction string"),
    "dim_teams": struct("team_id bigint, service_line_id bigint, channel_id bigint, team_name string"),
    "dim_agents": struct("agent_id bigint, team_id bigint, agent_name string, hire_date date"),
    "dim_date": struct("date_id bigint, full_date date, day_of_week int, week_num int, "
                       "month_num int, quarter int"),
    "kpi_targets": struct("channel_name string, kpi_name string, target decimal(10,4)"),
    "kpi_bands": struct("kpi_name string, green decimal(10,4), amber decimal(10,4), "
                        "higher_is_better boolean"),
    "daily_facts": struct("metric_id bigint, " + _FACT_DDL + ", seq bigint"),
    "team_daily": struct("agg_id bigint, team_id bigint, date_id bigint, " + _ROLLUP_DDL),
    "landing_rows": struct("file_path string, line_no bigint, "
                           + ", ".join(f"{c} string" for c in FACT_COLUMNS)),
    "metric_events": struct("topic_partition int, event_offset bigint, received_at timestamp, "
                            "event_key string, value string"),
    "run_log": struct("log_id bigint, run_date date, pipeline_name string, status string, "
                      "rows_loaded int, error_message string, duration_secs int, "
                      "logged_at timestamp_ntz"),
    "fact_kpi_anomalies": struct("anomaly_id bigint, team_id bigint, date_id bigint, "
                                 "kpi_name string, anomaly_score decimal(8,4), "
                                 "is_anomaly boolean, detected_at timestamp_ntz"),
    "fact_agent_risk": struct("risk_id bigint, agent_id bigint, scored_date date, "
                              "risk_score decimal(5,4), risk_flag boolean, "
                              "top_risk_factor string, scored_at timestamp_ntz"),
    "agg_team_predictions": struct("pred_id bigint, team_id bigint, prediction_date date, "
                                   "predicted_kpi string, predicted_value double, "
                                   "lower_bound double, upper_bound double, "
                                   "generated_at timestamp_ntz"),
    "landing_quarantine": struct("file_path string, line_no bigint, reasons array<string>, "
                                 "run_date date"),
    "event_quarantine": struct("topic_partition int, event_offset bigint, "
                               "reasons array<string>, batch_id bigint"),
    # Streamed facts that aren't folded into daily_facts yet, by the batch that brought them.
    "fact_changes": struct("metric_id bigint, " + _FACT_DDL + ", seq bigint, batch string"),
    # How often each KPI value occurs per day and channel, kept like team_day_parts.
    "fact_value_counts": struct("date_id bigint, channel_id bigint, kpi_name string, value decimal(12,2), n bigint, batch string"),
    # What team-day rollups add up from: sums in hundredths and counts, with the last stream batch's share apart.
    "team_day_parts": struct("team_id bigint, date_id bigint, facts bigint, items_handled bigint, "
                             + ", ".join(f"sum_{c} bigint, count_{c} bigint" for c in ROLLUP_SOURCES.values()) + ", batch string"),
}

# Tables stored partitioned by day, so loads rewrite only the dates they touch.
PARTITION_COLUMNS = {"daily_facts": "date_id", "team_daily": "date_id",
                     "landing_quarantine": "run_date", "event_quarantine": "batch_id",
                     "team_day_parts": "date_id", "fact_value_counts": "date_id"}

# A landing line as text: the CSV columns without any typing.
LANDING_TEXT_SCHEMA = struct(", ".join(f"{c} string" for c in FACT_COLUMNS))
# The JSON payload of one metric message; every field is read as text so
# numbers sent as strings and numbers sent as numbers are parsed alike.
EVENT_PAYLOAD_SCHEMA = struct(", ".join(f"{c} string" for c in FACT_COLUMNS + ["seq"]))
