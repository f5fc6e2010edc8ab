"""Keyed upserts for Parquet tables, expressed as anti-join + union.

The caller restricts ``target`` to the partitions (days) the source touches
and writes the result back over exactly those partitions, so the cost of a
merge follows the size of the batch, not the size of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from deskpulse.schemas import FACT_COLUMNS, ROLLUP_MEASURES

# Ids generated for new rows start here; batch-loaded ids are sequential and
# stay far below, so the two ranges never meet.  A generated id is a function
# of the row's key, so it is stable when the row is updated or reloaded.
GENERATED_ID_BASE = 10 ** 15


def generated_id(entity: Column, date_id: Column) -> Column:
    """Deterministic id for a ``(entity, yyyyMMdd)`` grain."""
    return (F.lit(GENERATED_ID_BASE) + entity.cast("bigint") * F.lit(10 ** 8)
            + date_id.cast("bigint")).cast("bigint")


def upsert_facts(target: DataFrame, source: DataFrame, keep_unmatched: bool = True) -> DataFrame:
    """Update or insert ``source`` fact rows on ``(agent_id, date_id)``.

    Matched keys take the source's 14 columns and keep the stored
    ``metric_id`` and ``seq``; new keys get a generated id and a NULL ``seq``.
    Rows of ``target`` without a source key are returned unchanged, or
    dropped when ``keep_unmatched`` is False (a reload that replaces whole
    days).  ``source`` must hold at most one row per key.
    """
    keys = ["agent_id", "date_id"]
    stored = target.select(*keys, "metric_id", "seq")
    updated = (source.select(*FACT_COLUMNS)
               .join(stored, keys, "left")
               .withColumn("metric_id", F.coalesce("metric_id", generated_id(F.col("agent_id"), F.col("date_id")))))
    cols = ["metric_id"] + FACT_COLUMNS + ["seq"]
    if not keep_unmatched:
        return updated.select(*cols)
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.select(*cols).unionByName(updated.select(*cols))


def changed_facts(target: DataFrame, winners: DataFrame) -> DataFrame:
    """The stream winners that replace or extend ``target``, with the row they replace as ``old``.

    A winner counts when its key is new or the stored ``seq`` is NULL or lower,
    so a replayed batch gives no rows.  It keeps the stored ``metric_id``.
    ``winners`` holds the 14 fact columns plus ``seq``, one row per key.
    """
    keys = ["agent_id", "date_id"]
    stored = target.select(*keys, F.struct("metric_id", *FACT_COLUMNS, "seq").alias("old"))
    return (winners.join(stored, keys, "left").where("old.seq IS NULL OR seq > old.seq")
            .select(F.coalesce("old.metric_id", generated_id(F.col("agent_id"), F.col("date_id"))).alias("metric_id"), *FACT_COLUMNS, "seq", "old"))


def with_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """``target`` with the newest row of each changed key.

    The row with the highest ``seq`` counts, and the stored one if they are
    equal.  Only changed keys are compared, so while they are few the table is
    not shuffled.
    """
    keys, columns = ["agent_id", "date_id"], ["metric_id", *FACT_COLUMNS, "seq"]
    changed = changes.select(*keys).distinct()
    rows = (target.join(changed, keys, "left_semi").select(*columns, F.lit(True).alias("stored"))
            .unionByName(changes.select(*columns, F.lit(False).alias("stored"))))
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), F.struct("seq", "stored")).alias("row")).select("row.*")
    return target.join(changed, keys, "left_anti").select(*columns).unionByName(newest)


def merge_rollup(target: DataFrame, source: DataFrame, keep_unmatched: bool = True) -> DataFrame:
    """Merge a team-day rollup into ``team_daily``.

    Keys in ``source`` get all ten measures from the source and keep their
    stored ``agg_id``; new keys get a generated id.  Nothing is deleted
    unless ``keep_unmatched`` is False (whole days being replaced).
    """
    keys = ["team_id", "date_id"]
    updated = (source.select(*keys, *ROLLUP_MEASURES)
               .join(target.select(*keys, "agg_id"), keys, "left")
               .withColumn("agg_id", F.coalesce("agg_id", generated_id(F.col("team_id"), F.col("date_id")))))
    cols = ["agg_id"] + keys + ROLLUP_MEASURES
    if not keep_unmatched:
        return updated.select(*cols)
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.select(*cols).unionByName(updated.select(*cols))
