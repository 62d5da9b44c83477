"""Writing tables: full refresh, one-day reload and the JSON dashboard feed.

Every sink writes Parquet (or JSON for the feed) under a caller-given path and
returns the table read back, so a job's result is what a later reader sees.
Writes replace whole directories, so rerunning a job after a failure or a
lost executor gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def full_refresh(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it read back.

    Rows of a partition are gathered before the write, so it gets one file, or
    several where it is large, whatever the number of tasks.
    """
    writer = (df.hint("rebalance", partition_by) if partition_by else df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def at_once(spark: SparkSession, jobs: dict[str, Callable[[], Any]]) -> dict[str, Any]:
    """Run jobs that don't need each other's tables at the same time; returns their results by name.

    Each write ends with few tasks and with moving files. Another one uses the free cores meanwhile.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        running = {name: pool.submit(inheritable_thread_target(spark)(job)) for name, job in jobs.items()}
    return {name: job.result() for name, job in running.items()}


def reload_day(df: DataFrame, path: str, day: date, column: str = "dt") -> DataFrame:
    """Replace only partition ``column = day`` of the table at ``path``.

    ``df`` must hold rows of that day only. The partition directory is
    overwritten as a whole (a static partition overwrite), so an empty input
    clears the day and other days are untouched. Returns the day read back.
    """
    spark = df.sparkSession
    day_path = f"{path.rstrip('/')}/{column}={day.isoformat()}"
    body = df.where(F.col(column) == F.lit(day)).drop(column)
    body.write.mode("overwrite").parquet(day_path)
    return read_partitioned(spark, path, df.schema).where(F.col(column) == F.lit(day))


def replace_days(df: DataFrame, path: str, days: Sequence[date], column: str = "dt") -> None:
    """Replace partitions ``column`` = each of ``days`` of the table at ``path``; a day without rows in ``df`` is cleared."""
    kept = df.where(F.col(column).isin(list(days)))
    filled = {r[0] for r in kept.select(column).distinct().collect()}
    if filled:
        (kept.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(column).parquet(path))
    for day in set(days) - filled:
        df.where(F.lit(False)).drop(column).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={day.isoformat()}")


def read_partitioned(spark, path: str, schema=None) -> DataFrame:
    """Read a day-partitioned table; ``schema`` must list the partition column too."""
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def export_feed(df: DataFrame, path: str, partition_by: str | None = "timeframe") -> DataFrame:
    """Publish rows as JSON lines, one folder per grain, keeping explicit nulls."""
    writer = df.write.mode("overwrite").option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.json(path)
    reader = df.sparkSession.read.schema(df.schema)
    return reader.json(path).select(*df.columns)
