"""Shared seller inputs as jobs: snapshots, the seller lookup and the retail calendar."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.config import ATTRS
from sellerlens.operators.joins import seller_lookup
from sellerlens.plans.common import context
from sellerlens.sources.calendar import current_weeks, retail_calendar
from sellerlens.sources.snapshot import snapshot_latest, snapshot_on
from sellerlens.sources.tables import TableSet


def snapshot_on_date_job(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Non-test seller rows of the snapshot dated ``as_of``; empty until it lands."""
    t, cfg = context(spark, tables_dir, as_of)
    return snapshot_on(t.seller_snapshot, cfg.as_of)


def snapshot_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-test seller rows of the newest snapshot in the whole table."""
    return snapshot_latest(TableSet(spark, tables_dir).seller_snapshot)


def seller_dim_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seller lookup keyed by long seller id, one row per seller, text trimmed."""
    return seller_lookup(TableSet(spark, tables_dir).seller_dim, ATTRS, clean_text=True)


def retail_calendar_job(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                        start: date | None = None, end: date | None = None) -> DataFrame:
    """The generated retail calendar; by default over the deployment calendar's range."""
    t, cfg = context(spark, tables_dir, as_of)
    if start is None or end is None:
        lo, hi = t.calendar_day.agg(F.min("cal_dt"), F.max("cal_dt")).first()
        start, end = start or lo, end or hi
    return retail_calendar(spark, start, end, cfg.as_of)


def current_retail_weeks_job(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Bounds, name and age of the current and the last complete retail week."""
    t, cfg = context(spark, tables_dir, as_of)
    from sellerlens.sources.calendar import calendar
    return current_weeks(calendar(t, cfg.as_of))
