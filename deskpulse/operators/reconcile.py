"""Compares two sources of the same facts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from deskpulse.schemas import FACT_COLUMNS


def reconcile_facts(landing: DataFrame, stream: DataFrame) -> DataFrame:
    """Per day: agents with a fact in one source or both, equal facts, and the items of agents in both.

    Both sides have one fact per agent and day.
    """
    values = [c for c in FACT_COLUMNS if c not in ("agent_id", "date_id")]
    left = landing.select("agent_id", "date_id", F.struct(*values).alias("landed"))
    right = stream.select("agent_id", "date_id", F.struct(*[F.col(c).cast(landing.schema[c].dataType).alias(c) for c in values]).alias("streamed"))
    both = F.col("landed").isNotNull() & F.col("streamed").isNotNull()
    equal = reduce(lambda a, b: a & b, [F.col(f"landed.{c}").eqNullSafe(F.col(f"streamed.{c}")) for c in values])

    def items(side: str) -> Column:
        return F.coalesce(F.sum(F.when(both, F.col(f"{side}.items_handled").cast("bigint"))), F.lit(0).cast("bigint"))

    return left.join(right, ["agent_id", "date_id"], "full").groupBy("date_id").agg(
        F.count_if(F.col("streamed").isNull()).alias("only_landing"), F.count_if(F.col("landed").isNull()).alias("only_stream"),
        F.count_if(both).alias("in_both"), F.count_if(both & equal).alias("identical"),
        items("landed").alias("landing_items"), items("streamed").alias("stream_items"))
