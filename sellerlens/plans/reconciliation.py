"""Shows as three sources tell of them: the schedule, the broadcast log and the measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.functions.columns import primary_host
from sellerlens.operators.reshape import stack_tagged
from sellerlens.plans.lifecycle import real_broadcasts
from sellerlens.plans.store import is_published
from sellerlens.sources.tables import TableSet

SOURCES = ("scheduled", "broadcast", "measured")


def show_reconciliation(live_events: DataFrame, show_activity: DataFrame, show_metrics: DataFrame) -> DataFrame:
    """Per show: which sources know it, its start and lengths by each, and how many sellers they name.

    Broadcast rows that are equal in every column count once. Rows are summed per
    show and seller first, so that distinct sellers are a plain count.
    """
    rows = stack_tagged("source", {
        "scheduled": live_events.where(is_published()).select(
            F.col("event_id").alias("show_id"), primary_host("host_ids").alias("seller_id"), "scheduled_start_ts"),
        "broadcast": real_broadcasts(show_activity).distinct().select(
            F.col("live_event_id").alias("show_id"), "seller_id", F.col("duration_min").alias("broadcast_mins")),
        "measured": show_metrics.select(
            F.col("live_event_id").alias("show_id"), "seller_id", F.col("event_duration_mins").alias("measured_mins"))})
    rows = rows.select("*", *[(F.col("source") == s).cast("int").alias(s) for s in SOURCES])
    sums = ("broadcast_mins", "measured_mins")
    totals = [F.max(c).alias(c) for c in (*SOURCES, "scheduled_start_ts")] + [F.sum(c).alias(c) for c in sums]
    shows = rows.groupBy("show_id", "seller_id").agg(*totals).groupBy("show_id").agg(*totals, F.count("seller_id").alias("sellers"))
    return shows.select("show_id", *SOURCES, "scheduled_start_ts", *sums, "sellers")


def show_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match all scheduled, broadcast and measured shows."""
    t = TableSet(spark, tables_dir)
    return show_reconciliation(t.live_events, t.show_activity, t.show_metrics)
