"""A warehouse is a folder of Parquet tables with declared schemas.

``daily_facts`` and ``team_daily`` are partitioned by ``date_id`` so a load
rewrites only the days it touches (dynamic partition overwrite) and reads of
one day prune every other partition.  Every write that could read its own
target goes through a staging folder first: Spark cannot overwrite a path it
is reading from, and the staged copy also cuts the lineage of long jobs.

Streamed facts go to ``fact_changes`` first, which batches only add to; reading
``daily_facts`` picks each key's newest row.  Writing a day's facts folds its
changes in.

Parquet has no MERGE, keys or transactions.  Jobs may write different
days, and append to other tables, at the same time; two jobs must not load the
same day.  Rerunning a job gives the same tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from deskpulse.operators.merge import with_changes
from deskpulse.schemas import PARTITION_COLUMNS, TABLE_SCHEMAS


class Warehouse:
    """Tables under one root folder (local path or any Hadoop file system URI).

    With ``base`` set, a table not yet present under ``root`` is read from
    the ``base`` folder.  Of a day-partitioned table, ``root`` only ever holds
    the days that were written; the others are still read from ``base``.  That runs jobs against a
    published snapshot without ever modifying it.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = Warehouse(spark, base) if base else None

    # -- paths -----------------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs, p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def _own_path(self, name: str) -> str:
        single = f"{self.root}/{name}.parquet"
        if self._exists(single):
            return single
        return f"{self.root}/{name}"

    def path(self, name: str) -> str:
        """Location of a table: ``name/`` folder, or a single ``name.parquet`` file."""
        own = self._own_path(name)
        if self.base is not None and not self._exists(own) and self.base.exists(name):
            return self.base.path(name)
        return own

    def exists(self, name: str) -> bool:
        return self._exists(self.path(name))

    def _target(self, name: str) -> str:
        """Where writes go: the folder that reads use."""
        own = self._own_path(name)
        fs, p = self._fs_path(own)
        if fs.exists(p) and fs.getFileStatus(p).isFile():
            raise ValueError(f"{own} is a single file and cannot be written to; import it into a warehouse first")
        return own

    def _own_keys(self, name: str) -> list[str]:
        """The partition values of a table that lie in this warehouse's own folder."""
        fs, p = self._fs_path(self._own_path(name))
        prefix = PARTITION_COLUMNS[name] + "="
        names = [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
        return sorted(n[len(prefix):] for n in names if n.startswith(prefix))

    def _layered(self, name: str) -> bool:
        """Whether days of a partitioned table that aren't in the own folder still come from ``base``."""
        return (self.base is not None and name in PARTITION_COLUMNS and self.base.exists(name)
                and not self._exists(f"{self._own_path(name)}/_whole"))

    def own(self, name: str) -> None:
        """Copy an unpartitioned table from ``base`` before its first append."""
        if self.base is not None and not self._exists(self._own_path(name)) and self.base.exists(name):
            self._conform(name, self.base.read(name)).write.mode("overwrite").parquet(self._target(name))

    # -- reads -----------------------------------------------------------
    def read(self, name: str, without_batch: str | None = None) -> DataFrame:
        """Read a table with its declared schema, columns in declared order.

        Facts come with their changes, or with those of all batches but one.
        """
        stored = self._stored(name)
        if name != "daily_facts" or not self._exists(self._changes_path()):
            return stored
        changes = self.changes()
        return with_changes(stored, changes if without_batch is None else changes.where(F.col("batch") != without_batch))

    def _stored(self, name: str) -> DataFrame:
        schema = TABLE_SCHEMAS[name]
        layered = self._layered(name)
        keys = self._own_keys(name) if layered else []
        if layered and not keys:
            return self.base.read(name)
        df = self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.fieldNames())
        if layered:
            part = PARTITION_COLUMNS[name]
            kept = self.base.read(name)
            df = df.unionByName(kept.where(kept[part].isNull() | ~kept[part].isin([F.lit(k).cast(schema[part].dataType) for k in keys])))
        return df

    def matches_schema(self, name: str) -> bool:
        """Whether the stored files have the declared columns and types, in any order; a table without files has none that differ."""
        if not self.read(name).inputFiles():
            return True
        stored = self.spark.read.parquet(self.path(name)).schema
        part = PARTITION_COLUMNS.get(name)  # its type comes from folder names
        return ({(f.name, f.dataType.simpleString()) for f in stored if f.name != part}
                == {(f.name, f.dataType.simpleString()) for f in TABLE_SCHEMAS[name] if f.name != part})

    # -- streamed facts ----------------------------------------------------
    def _changes_path(self) -> str:
        """The folder that batches add to; those before it are folded in and no longer read."""
        fs, p = self._fs_path(f"{self.root}/fact_changes/*/_folded")
        return f"{self.root}/fact_changes/{len(fs.globStatus(p) or [])}"

    def changes(self) -> DataFrame:
        """The streamed facts that aren't folded in yet."""
        schema, path = TABLE_SCHEMAS["fact_changes"], self._changes_path()
        return self.spark.read.schema(schema).parquet(path) if self._exists(path) else self.spark.createDataFrame([], schema)

    def put_changes(self, df: DataFrame, batch: str) -> None:
        """Add a batch's facts; the same batch again replaces them."""
        rows = self._conform("fact_changes", df.withColumn("batch", F.lit(batch)))
        (rows.hint("rebalance").write.partitionBy("batch").mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(self._changes_path()))

    def fold_changes(self) -> None:
        """Write the changed days' facts anew with their changes.  A stop midway does no harm: equal rows count once."""
        if not self._exists(self._changes_path()):
            return
        days = [r[0] for r in self.changes().select("date_id").distinct().collect()]
        if days:
            self.replace_partitions("daily_facts", self.read("daily_facts").where(F.col("date_id").isin(days)))
        fs, p = self._fs_path(self._changes_path() + "/_folded")
        fs.create(p, True).close()

    # -- runs that can be taken up again --------------------------------------
    def open_run(self, job: str, started: str) -> str:
        """When the job's unfinished run started; without one, a run begins at ``started``."""
        fs, p = self._fs_path(f"{self.root}/_runs/{job}/*")
        names = {status.getPath().getName() for status in fs.globStatus(p) or []}
        unfinished = sorted(n for n in names if not n.endswith("_done") and n + "_done" not in names)
        if unfinished:
            return unfinished[-1]
        fs.create(self._fs_path(f"{self.root}/_runs/{job}/{started}")[1], True).close()
        return started

    def close_run(self, job: str, started: str) -> None:
        fs, p = self._fs_path(f"{self.root}/_runs/{job}/{started}_done")
        fs.create(p, True).close()

    # -- writes ----------------------------------------------------------
    def _writer(self, name: str, df: DataFrame):
        """Writer for a table.  Day-partitioned tables are rebalanced on the
        partition column first: adaptive execution then sizes the write
        tasks (splitting a hot day, merging small ones), so each day gets a
        few well-sized files instead of one file per upstream task."""
        part = PARTITION_COLUMNS.get(name)
        if part:
            return df.hint("rebalance", part).write.partitionBy(part)
        return df.write

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        schema = TABLE_SCHEMAS[name]
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def _stage(self, name: str, df: DataFrame) -> tuple[DataFrame, str]:
        staging = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"
        df.write.mode("overwrite").parquet(staging)
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(staging), staging

    def _drop_staging(self, staging: str) -> None:
        # Only the staging folder created by this call is removed.
        fs, p = self._fs_path(staging)
        fs.delete(p, True)

    def create(self, name: str) -> bool:
        """Create an empty table unless it exists.  Returns True when created."""
        if self.exists(name):
            return False
        empty = self.spark.createDataFrame([], TABLE_SCHEMAS[name])
        self._writer(name, empty).mode("errorifexists").parquet(f"{self.root}/{name}")
        return True

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace the whole table with ``df`` (static overwrite)."""
        staged, staging = self._stage(name, self._conform(name, df))
        (self._writer(name, staged).mode("overwrite")
         .option("partitionOverwriteMode", "static").parquet(self._target(name)))
        fs, p = self._fs_path(f"{self._own_path(name)}/_whole")
        fs.create(p, True).close()  # nothing of the base shows through any more
        self._drop_staging(staging)

    def append(self, name: str, df: DataFrame) -> None:
        if self._layered(name):
            part = PARTITION_COLUMNS[name]
            own = set(self._own_keys(name))
            days = [r[0] for r in df.select(part).distinct().collect() if str(r[0]) not in own]
            kept = self.base.read(name).where(F.col(part).isin(days))
            self._writer(name, self._conform(name, kept)).mode("append").parquet(self._target(name))
        else:
            self.own(name)
            if name not in PARTITION_COLUMNS:
                self._add_files(name, df)
                return
        self._writer(name, self._conform(name, df)).mode("append").parquet(self._target(name))

    def _add_files(self, name: str, df: DataFrame, file_name: str | None = None) -> None:
        """Write files elsewhere and move them in, so that jobs can append to a table at the same time.

        A ``file_name`` is for rows that several jobs may add: equal names are one file.
        """
        staged, staging = self._stage(name, self._conform(name, df.coalesce(1) if file_name else df))
        fs, p = self._fs_path(self._target(name))
        fs.mkdirs(p)
        for status in fs.globStatus(self._fs_path(f"{staging}/part-*")[1]):
            path = status.getPath()
            fs.rename(path, self._fs_path(f"{self._target(name)}/{file_name or path.getName()}")[1])
        self._drop_staging(staging)

    def add_rows_once(self, name: str, rows: DataFrame, key: str) -> None:
        """Add the few rows of a key; jobs that do so at the same time add them once."""
        self.own(name)
        self._add_files(name, rows, f"{key}.parquet")

    def replace_partitions(self, name: str, df: DataFrame, empty_keys: list | None = None,
                           reads_target: bool = True) -> None:
        """Replace the day partitions present in ``df``; empty ``empty_keys``.

        ``empty_keys`` are partition values the caller knows ``df`` has no
        rows for; each is overwritten with an empty file, so a day that lost
        all its rows reads as empty.  ``reads_target`` says whether ``df``
        reads this table (then it is staged first, since Spark cannot
        overwrite a path it is reading).
        """
        part = PARTITION_COLUMNS[name]
        layered = self._layered(name)
        conformed = self._conform(name, df)
        staging = None
        if reads_target:
            conformed, staging = self._stage(name, conformed)
        (self._writer(name, conformed).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(self._target(name)))
        if empty_keys:
            schema = TABLE_SCHEMAS[name]
            columns = [f for f in schema.fields if f.name != part]
            empty = self.spark.createDataFrame([], type(schema)(columns))
            for key in sorted(set(empty_keys)):
                target = f"{self._own_path(name)}/{part}={key}"
                if layered or self._exists(target):
                    empty.write.mode("overwrite").parquet(target)
        if staging:
            self._drop_staging(staging)

    # -- set-up ----------------------------------------------------------
    def import_tables(self, source: "Warehouse", names: list[str]) -> None:
        """Copy tables from another folder (for example a published snapshot)."""
        for name in names:
            if source.exists(name):
                self._writer(name, self._conform(name, source.read(name))) \
                    .mode("overwrite").parquet(f"{self.root}/{name}")
            else:
                self.create(name)
