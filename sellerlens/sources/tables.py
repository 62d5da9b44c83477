"""Reading the input tables.

A ``TableSet`` names a folder (or any Hadoop-compatible URI) that holds one
Parquet dataset per table, ``<root>/<name>.parquet``. Tables are read lazily
with their declared schema, so Catalyst prunes columns and pushes filters into
the Parquet scan of each report.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table with its declared schema (columns the files lack read as NULL)."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(path)


class TableSet:
    """The input tables of one deployment, read by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def today(self) -> date:
        """The calendar's current date (the day whose ``day_age`` is 0).

        Reads a single row of the small calendar table; jobs call it only when
        the caller gives no ``as_of``.
        """
        row = self["calendar_day"].where(F.col("day_age") == 0).select("cal_dt").first()
        if row is None:
            raise ValueError("calendar_day has no row with day_age 0; pass as_of explicitly")
        return row[0]


def tables(spark: SparkSession, root: str) -> TableSet:
    return TableSet(spark, root)
