"""Seller snapshots: one row per seller and report date.

A report reads either the snapshot dated ``as_of`` (empty until it lands) or
the newest snapshot in the whole table, as a rule without test accounts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def non_test(df: DataFrame) -> DataFrame:
    # NULL is not 0, so rows with an unknown test flag are dropped too.
    return df.where(F.col("is_test_user") == 0)


def snapshot_on(df: DataFrame, as_of: date) -> DataFrame:
    """Non-test rows of the snapshot dated ``as_of`` (a partition filter)."""
    return non_test(df.where(F.col("report_dt") == F.lit(as_of)))


def snapshot_newest(df: DataFrame) -> DataFrame:
    """All rows, test accounts included, of the newest snapshot over the whole table (not per seller).

    The newest date is an uncorrelated scalar subquery, planned lazily by
    Spark; nothing is collected.
    """
    newest = df.select(F.max("report_dt")).scalar()
    return df.where(F.col("report_dt") == newest)


def snapshot_latest(df: DataFrame) -> DataFrame:
    """Non-test rows of the newest snapshot over the whole table."""
    return non_test(snapshot_newest(df))
