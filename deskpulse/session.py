"""Spark session helpers and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "deskpulse",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Adaptive execution stays on so shuffle partition counts, broadcast
    decisions and skewed joins are settled at run time from real sizes.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors: the session's checkpoint directory.

    On a cluster this must be configured (``spark.checkpoint.dir``); it is
    where lineage is cut and where job outputs and staging data are written.
    Only a local-mode session without the setting gets a private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="deskpulse-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, kind: str) -> str:
    """A new folder name under the shared directory; whoever writes there first makes it."""
    base = shared_dir(spark)
    return f"{base}/{kind}-{uuid.uuid4().hex[:12]}"
