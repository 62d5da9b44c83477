"""Sellers and segments compared: standing among peers, and why GMV per hour moved."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.config import DIMS
from sellerlens.functions.ratios import pct
from sellerlens.operators.filters import period_bounds, trailing
from sellerlens.operators.joins import seller_lookup, with_dims
from sellerlens.operators.ranking import rows_below
from sellerlens.plans.common import context

# The measures a seller is compared by, and their column of standings.
STANDINGS = {"gmv_per_hour": "gmv_per_hour_standing", "sell_through_pct": "sell_through_standing", "quality_pct": "quality_standing"}


def peer_report(shows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per seller: recent show results and the share of peers in the category who do worse.

    Shows are reduced to one row per seller before the category is looked up. A
    standing counts peers whose rounded value is lower, among those that have one.
    """
    per_show = shows.groupBy("seller_id", "live_event_id").agg(*[F.sum(c).alias(c) for c in (
        "gmv_during", "event_duration_mins", "items_sold_during", "total_items_listed", "quality_viewers", "total_unique_viewers")])
    sums = per_show.groupBy("seller_id").agg(
        F.count("live_event_id").alias("shows"),
        pct(F.sum("gmv_during"), F.sum("event_duration_mins"), 2, scale=60).alias("gmv_per_hour"),
        pct(F.sum("items_sold_during"), F.sum("total_items_listed")).alias("sell_through_pct"),
        pct(F.sum("quality_viewers"), F.sum("total_unique_viewers")).alias("quality_pct"))
    sellers = with_dims(sums, lookup, attrs=["category"], unknown="Unknown")
    # One row per seller and measure, so that all measures are ranked together.
    long = sellers.unpivot(["seller_id", "category"], list(STANDINGS), "measure", "value")
    ranked = rows_below(long, ["category", "measure"], "value")
    standing = pct("below", F.col("valued") - 1)
    standings = ranked.groupBy("seller_id").agg(*[F.max(F.when(F.col("measure") == m, standing)).alias(name) for m, name in STANDINGS.items()])
    peers = sellers.groupBy("category").agg((F.count("*") - 1).alias("peers"))
    return sellers.join(peers, "category").join(standings, "seller_id").select(
        "seller_id", "category", "shows", "gmv_per_hour", "sell_through_pct", "quality_pct", "peers", *STANDINGS.values())


def gmv_per_hour_drivers(shows: DataFrame, lookup: DataFrame, weeks: Sequence[tuple[date, date]], dims: Sequence[str] = DIMS) -> DataFrame:
    """Per dimension and segment: GMV and hours of two weeks, and what the segment added to the change in GMV per hour.

    The change splits into selling better (``rate_effect``) and taking a larger
    part of the hours (``mix_effect``), each measured at the mean of both weeks, so
    that the effects of a dimension add up to the whole change.
    """
    def total(column, week):
        return F.coalesce(F.sum(F.when(F.col("event_dt").between(*map(F.lit, weeks[week])), F.col(column))), F.lit(0)).cast("double")

    measures = {f"gmv_{w}": total("gmv_during", w) for w in (0, 1)} | {f"hours_{w}": total("event_duration_mins", w) / 60 for w in (0, 1)}
    recent = shows.where(F.col("event_dt").between(F.lit(weeks[0][0]), F.lit(weeks[1][1])))
    sellers = recent.groupBy("seller_id").agg(*[c.alias(n) for n, c in measures.items()])
    tagged = with_dims(sellers, lookup, attrs=dims, unknown="Unknown").unpivot(["seller_id", *measures], list(dims), "dimension", "segment")
    segments = tagged.groupBy("dimension", "segment").agg(*[F.sum(n).alias(n) for n in measures])
    whole = sellers.agg(*[F.sum(n).alias(f"all_{n}") for n in measures])
    s = [F.try_divide(F.col(f"hours_{w}"), F.col(f"all_hours_{w}")) for w in (0, 1)]
    own = [F.try_divide(F.col(f"gmv_{w}"), F.col(f"hours_{w}")) for w in (0, 1)]
    r = [F.coalesce(own[0], own[1]), F.coalesce(own[1], own[0])]
    overall = sum(F.try_divide(F.col(f"all_gmv_{w}"), F.col(f"all_hours_{w}")) for w in (0, 1))
    # The sums over all sellers are a single row.
    return segments.crossJoin(F.broadcast(whole)).select(
        "dimension", "segment", *measures,
        ((s[0] + s[1]) * (r[1] - r[0]) / 2).alias("rate_effect"), ((s[1] - s[0]) * (r[0] + r[1] - overall) / 2).alias("mix_effect"))


def peer_report_job(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Coaching report over the shows from 32 to 2 days before ``as_of``."""
    t, cfg = context(spark, tables_dir, as_of)
    shows = trailing(t.show_metrics, "event_dt", cfg.as_of, back=32, lag=cfg.lag_days)
    return peer_report(shows, seller_lookup(t.seller_dim, ["category"], clean_text=True))


def gmv_per_hour_drivers_job(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Why GMV per hour moved between the last two complete retail weeks, as known two days before ``as_of``."""
    t, cfg = context(spark, tables_dir, as_of)
    week = period_bounds("week", cfg.as_of, lag=cfg.lag_days)
    before = tuple(d - timedelta(days=7) for d in week)
    return gmv_per_hour_drivers(t.show_metrics, seller_lookup(t.seller_dim, DIMS, clean_text=True), (before, week))
