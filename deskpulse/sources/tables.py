"""Read a table folder with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.sources.warehouse import Warehouse


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan one table of ``folder``; ``columns`` prunes the read to a column list."""
    df = Warehouse(spark, folder).read(name)
    return df.select(*columns) if columns else df


class Tables:
    """Lazy access to all tables of one folder: ``Tables(spark, d)["daily_facts"]``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._wh = Warehouse(spark, folder)

    def __getitem__(self, name: str) -> DataFrame:
        return self._wh.read(name)
