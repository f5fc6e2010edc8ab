"""Alerts for supervisors: agent-days whose streamed figures fall into the channel's at-risk range.

Each batch adds one row per agent-day with its first at-risk event and its newest
snapshot.  Such rows combine in any order, so late, repeated and redelivered
events and restarts change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from deskpulse.functions.numbers import hundredths
from deskpulse.sources.warehouse import Warehouse
from deskpulse.streaming.events import decode_events, spread_messages, valid_events

COLUMNS = "agent_id bigint, date_id bigint, first_alert_at timestamp, newest struct<seq: bigint, received_at: timestamp, topic_partition: int, event_offset: bigint, at_risk: boolean>, batch bigint"


def alert_rows(valid: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per agent and day of valid events: the first at-risk one's arrival and the newest snapshot.  ``thresholds`` has one row per channel."""
    # A percentile lies at least a fifth of 0.01 from any other value; the margin only absorbs rounding of doubles.
    at_risk = F.lit(True)
    for kpi, threshold in (("resolution_rate", "resolution_p20"), ("csat_score", "csat_p20")):
        at_risk = at_risk & (hundredths(F.col(kpi)) <= F.col(threshold) * 100 + 0.001)
    judged = valid.join(F.broadcast(thresholds), "channel_id", "left").withColumn("at_risk", F.coalesce(at_risk, F.lit(False)))
    return judged.groupBy("agent_id", "date_id").agg(
        F.min(F.when(F.col("at_risk"), F.col("received_at"))).alias("first_alert_at"),
        F.max(F.struct("seq", "received_at", "topic_partition", "event_offset", "at_risk")).alias("newest"))


def start_alert_stream(wh: Warehouse, events: DataFrame, thresholds: DataFrame, checkpoint: str, path: str) -> StreamingQuery:
    """Adds the alerts of a stream of broker rows to the table at ``path``; resumes from ``checkpoint``."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        valid = valid_events(decode_events(spread_messages(batch), wh.read("dim_agents"), wh.read("dim_teams"), wh.read("dim_channels")))
        (alert_rows(valid, thresholds).withColumn("batch", F.lit(batch_id).cast("bigint")).write.partitionBy("batch").mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(path))

    return events.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_alerts(spark, path: str) -> DataFrame:
    """One row per agent and day with an at-risk event: when the first arrived, and whether the newest snapshot still is at risk."""
    return (spark.read.schema(COLUMNS).parquet(path).groupBy("agent_id", "date_id")
            .agg(F.min("first_alert_at").alias("first_alert_at"), F.max("newest").alias("newest"))
            .where("first_alert_at IS NOT NULL").select("agent_id", "date_id", "first_alert_at", F.col("newest.at_risk").alias("still_at_risk")))
