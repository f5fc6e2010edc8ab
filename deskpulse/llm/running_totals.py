"""Running totals over a whole sorted table, without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from deskpulse.session import new_work_dir


def with_start(rows: DataFrame, order: list[str], size: str) -> DataFrame:
    """``rows`` with ``start``: the sum of ``size`` over all rows before, in ascending ``order`` (NULL first).

    Rows that are equal in ``order`` follow one another in any order.  The rows
    are range-partitioned and stored; only one total per partition is added up
    in a single task.
    """
    folder = new_work_dir(rows.sparkSession, "totals")
    rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).write.parquet(folder + "/rows")
    placed = rows.sparkSession.read.parquet(folder + "/rows")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_part").agg(F.sum(size).alias("_total")).select("_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    before = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (placed.join(F.broadcast(parts), "_part")  # one row per partition
            .withColumn("start", F.col("_before") + F.coalesce(F.sum(size).over(before), F.lit(0))).drop("_part", "_before"))
