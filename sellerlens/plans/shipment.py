"""Shipment after the first show: seven numerator/denominator pairs per seller and grain.

Sellers are grouped by account-creation cohort (day, complete retail week,
month, all time) with progress from the newest snapshot. The long table keeps
components, not rates, so any slice can be re-aggregated before dividing.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.config import DIMS
from sellerlens.functions.ratios import ratio
from sellerlens.operators.filters import slice_by
from sellerlens.operators.grains import GRAINS, grains_for, label_grains
from sellerlens.operators.joins import seller_lookup, with_dims
from sellerlens.operators.reshape import lengthen
from sellerlens.plans.common import context
from sellerlens.session import storage_root
from sellerlens.sources.calendar import calendar
from sellerlens.sources.sinks import full_refresh
from sellerlens.sources.snapshot import snapshot_latest

# The seven first-show shipment metrics: name, numerator column, denominator column.
# The shipped-order metric is shipped over paid orders (not its complement), and
# numerators are not conditioned on their denominators.
SHIPMENT_METRICS = (
    ("any_shipped", "n_order_fulfilled", "n_show_w_sales"),
    ("all_shipped", "n_all_fulfilled", "n_show_w_sales"),
    ("shipped_gmv", "first_show_shipped_gmv", "first_show_gmv"),
    ("shipped_orders", "first_show_shipped_order_count", "first_show_paid_order_count"),
    ("platform_label", "first_show_platform_label_cnt", "first_show_shipped_order_count"),
    ("own_carrier", "first_show_off_platform_cnt", "first_show_shipped_order_count"),
    ("untracked", "first_show_untracked_cnt", "first_show_shipped_order_count"),
)


def shipment_long(latest: DataFrame, lookup: DataFrame, cal: DataFrame, dims: Sequence[str] = DIMS,
                  grains: Sequence[str] = GRAINS) -> DataFrame:
    """One row per seller, grain and metric with its numerator and denominator (doubles).

    One unpivot and one grain explode over the snapshot: no union of per-metric
    or per-grain queries, and no shuffle beyond the dimension lookup.
    """
    base = with_dims(latest.withColumn("cohort_dt", F.to_date("account_created_ts")), lookup,
                     attrs=dims, unknown="Unknown")
    pairs = {m: (F.col(n), F.col(d)) for m, n, d in SHIPMENT_METRICS}
    long = lengthen(base, ["seller_id", "cohort_dt", *dims], pairs)
    grained = label_grains(long, "cohort_dt", cal, grains)
    return grained.select("seller_id", "timeframe", "label", "metric_name", "numerator", "denominator", *dims)


def shipment_rates(long: DataFrame, timeframe: str = "Overall", **dims) -> DataFrame:
    """Per label and metric over a slice: summed components and their ratio (may exceed 1)."""
    s = slice_by(long.where(F.col("timeframe") == timeframe), **dims)
    a = s.groupBy("label", "metric_name").agg(F.sum("numerator").alias("numerator"),
                                              F.sum("denominator").alias("denominator"))
    return a.withColumn("rate", ratio("numerator", "denominator"))


def shipment_plan(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                  grains: Sequence[str] = GRAINS) -> DataFrame:
    t, cfg = context(spark, tables_dir, as_of)
    latest = snapshot_latest(t.seller_snapshot).dropDuplicates(["seller_id"])
    return shipment_long(latest, seller_lookup(t.seller_dim, DIMS), calendar(t, cfg.as_of), grains=grains)


def shipment_metrics_long_job(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                              target: str | None = None) -> DataFrame:
    """Full refresh of the long shipment table; returns it read back."""
    target = target or f"{storage_root(spark)}/shipment_metrics_long"
    return full_refresh(shipment_plan(spark, tables_dir, as_of), target)


def shipment_rates_job(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                       timeframe: str = "Overall", **dims) -> DataFrame:
    """The seven shipment rates for one timeframe and any dimension slice."""
    return shipment_rates(shipment_plan(spark, tables_dir, as_of, grains_for(timeframe)), timeframe, **dims)
