"""Dashboard serving: the in-show KPI feed, its tiles, the trend feed and re-graining.

The feed holds additive components per seller-dimension combination for four
periods (all time, month to date, the latest retail week and the latest day),
so a dashboard can filter and sum rows and only then divide. Tool measures
arrive three to five days late and are NULL at the daily grain.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.config import DAILY, DIMS, MONTHLY, OVERALL, WEEKLY
from sellerlens.functions.ratios import pct, ratio
from sellerlens.operators.filters import in_period, period_bounds, period_condition, slice_by, trailing
from sellerlens.operators.grains import distinct_flag_counts
from sellerlens.operators.joins import seller_lookup, with_dims
from sellerlens.plans.common import context
from sellerlens.session import storage_root
from sellerlens.sources.calendar import retail_period
from sellerlens.sources.sinks import export_feed

# Additive components of the feed: output name and its per-row expression source.
FEED_SUMS = {
    "gmv": "gmv_during",
    "items_sold": "items_sold_during",
    "total_items": "total_items_listed",
    "auction_items": "total_auction_items",
    "bin_items": "total_bin_items",
    "pinned": "total_items_pinned",
    "auction_sold": "auction_items_sold",
    "pinned_sold": "pinned_items_sold_during",
    "total_viewers": "total_unique_viewers",
    "quality_viewers": "quality_viewers",
    "bounced_viewers": "bounced_viewers",
    "sum_instream": "add_listing_in_stream_count",
    "sum_resets": "auction_reset_count",
    "sum_muted": "users_muted_global",
    "total_bids": "total_bids",
    "bidders": "unique_bidders",
    "items_w_bids": "auction_items_with_bids",
}
# Components that arrive late and are masked at the daily grain.
LATE_COMPONENTS = ("s_chat", "s_chatpin", "s_notice", "s_anytool", "sum_instream", "sum_resets", "sum_muted")
FEED_COLUMNS = ("streams", "sellers", "gmv", "items_sold", "hrs", "total_items", "auction_items", "bin_items",
                "pinned", "auction_sold", "pinned_sold", "total_viewers", "quality_viewers", "bounced_viewers",
                "watch_vw", "s_chat", "s_chatpin", "s_notice", "s_anytool", "zero_sale", "sum_instream",
                "sum_resets", "sum_muted", "total_bids", "bidders", "items_w_bids", "streams_w_bids",
                "bid_real_w")


def feed_periods(as_of: date, lag: int = 2) -> dict[str, tuple[date | None, date, str]]:
    """The four feed periods: (first day or None, last day, label), ending at ``as_of - lag``.

    The week is the latest complete one, as in ``period_bounds``.
    """
    last = as_of - timedelta(days=lag)
    week = period_bounds("week", as_of, lag=lag)
    p = retail_period(week[0])
    return {
        OVERALL: (None, last, OVERALL),
        MONTHLY: (last.replace(day=1), last, last.strftime("%Y%m")),
        WEEKLY: (*week, f"{p['retail_year']}RW{p['retail_week']:02d}"),
        DAILY: (last, last, last.isoformat()),
    }


def _label_periods(shows: DataFrame, periods: dict) -> DataFrame:
    d = F.col("event_dt")
    entries = []
    for tf, (lo, hi, label) in periods.items():
        cond = d <= F.lit(hi) if lo is None else d.between(F.lit(lo), F.lit(hi))
        entries.append(F.when(cond, F.struct(F.lit(tf).alias("timeframe"), F.lit(label).alias("label"))))
    out = shows.withColumn("__p", F.explode(F.filter(F.array(*entries), lambda x: x.isNotNull())))
    return out.withColumn("timeframe", F.col("__p.timeframe")).withColumn("label", F.col("__p.label")).drop("__p")


def component_feed(shows: DataFrame, lookup: DataFrame, as_of: date, lag: int = 2,
                   dims: Sequence[str] = DIMS, timeframes: Sequence[str] | None = None) -> DataFrame:
    """Twenty-eight additive components per (timeframe, label, seller dimensions),
    for all four periods or only the ``timeframes`` given."""
    periods = {tf: p for tf, p in feed_periods(as_of, lag).items() if timeframes is None or tf in timeframes}
    s = shows.where(F.col("event_dt") <= F.lit(as_of - timedelta(days=lag)))
    base = _label_periods(with_dims(s, lookup, attrs=dims, unknown="Unknown"), periods)
    keys = ["timeframe", "label", *dims]
    sums = base.groupBy(*keys).agg(
        *[F.sum(c).alias(n) for n, c in FEED_SUMS.items()],
        (F.sum("event_duration_mins") / 60).alias("hrs"),
        F.sum(F.col("avg_watch_duration_secs") * F.col("total_unique_viewers")).alias("watch_vw"),
        F.sum(F.col("avg_bid_price_realization_pct") * F.col("auction_items_with_bids")).alias("bid_real_w"))
    shows_n = distinct_flag_counts(base, keys, "live_event_id", "streams", {
        "zero_sale": F.col("items_sold_during") == 0, "streams_w_bids": F.col("total_bids") > 0})
    sellers_n = distinct_flag_counts(base, keys, "seller_id", "sellers", {
        "s_chat": F.col("chats_sent_global") > 0, "s_chatpin": F.col("chats_pinned_global") > 0,
        "s_notice": F.col("notice_toggle_count") > 0,
        "s_anytool": (F.col("quiz_start_count") > 0) | (F.col("poll_start_count") > 0)
        | (F.col("notice_toggle_count") > 0)})
    out = sums.join(shows_n, keys, "left").join(sellers_n, keys, "left")
    masked = [F.when(F.col("timeframe") != DAILY, F.col(c)).alias(c) if c in LATE_COMPONENTS else F.col(c)
              for c in FEED_COLUMNS]
    return out.select(*keys, *masked)


def kpi_tiles(feed: DataFrame, timeframe: str = OVERALL, **dims) -> DataFrame:
    """Thirty-one dashboard KPIs from a filtered slice of the feed, one row per label."""
    s = slice_by(feed.where(F.col("timeframe") == timeframe), **dims)
    a = s.groupBy("timeframe", "label").agg(*[F.sum(c).alias(c) for c in FEED_COLUMNS])
    c = F.col
    tiles: dict[str, Column] = {
        # Volume
        "gmv_per_hr": ratio("gmv", "hrs", 2), "gmv": c("gmv").cast("double"), "streams": c("streams"),
        "sellers": c("sellers"), "items_sold": c("items_sold"), "hrs": c("hrs"),
        "avg_items": ratio("total_items", "streams", 2), "str_pct": pct("items_sold", "total_items", 2),
        # Inventory and auctions
        "avg_auction_items": ratio("auction_items", "streams", 2),
        "auction_mix_pct": pct("auction_items", "total_items", 2),
        "auction_str_pct": pct("auction_sold", "auction_items", 2),
        "avg_bin_items": ratio("bin_items", "streams", 2),
        "bin_str_pct": pct(c("items_sold") - c("auction_sold"), "bin_items", 2),
        "pct_streams_w_bids": pct("streams_w_bids", "streams", 2), "bidders": c("bidders"),
        "total_bids": c("total_bids"), "avg_bids_per_item": ratio("total_bids", "items_w_bids", 2),
        "avg_bids_per_bidding_stream": ratio("total_bids", "streams_w_bids", 2),
        "bid_realization_pct": ratio("bid_real_w", "items_w_bids", 2),
        # Engagement
        "avg_viewers": ratio("total_viewers", "streams", 2),
        "quality_viewer_pct": pct("quality_viewers", "total_viewers", 2),
        "bounce_pct": pct("bounced_viewers", "total_viewers", 2),
        "watch_secs": ratio("watch_vw", "total_viewers", 2),
        "pct_sellers_chat": pct("s_chat", "sellers", 2), "pct_sellers_chat_pin": pct("s_chatpin", "sellers", 2),
        "pct_sellers_notice": pct("s_notice", "sellers", 2), "pct_sellers_any_tool": pct("s_anytool", "sellers", 2),
        # Guardrails
        "zero_sale_pct": pct("zero_sale", "streams", 2),
        "avg_instream_listings": ratio("sum_instream", "streams", 2),
        "avg_resets": ratio("sum_resets", "streams", 2), "avg_muted": ratio("sum_muted", "streams", 2),
    }
    return a.select("timeframe", "label", *[v.alias(k) for k, v in tiles.items()])


def trend_feed(shows: DataFrame, as_of: date, lag: int = 2, back: int = 32) -> DataFrame:
    """Unfiltered daily series over ``as_of - back`` .. ``as_of - lag`` for the trend charts."""
    s = trailing(shows, "event_dt", as_of, back=back, lag=lag)
    watched = F.col("avg_watch_duration_secs").isNotNull()
    a = s.groupBy("event_dt").agg(
        F.count_distinct("live_event_id").alias("shows"), F.count_distinct("seller_id").alias("sellers"),
        F.sum("gmv_during").alias("gmv"), F.sum("event_duration_mins").alias("mins"),
        F.sum("items_sold_during").alias("sold"), F.sum("total_items_listed").alias("listed"),
        F.sum("total_unique_viewers").alias("viewers"), F.sum("quality_viewers").alias("qv"),
        F.sum(F.col("avg_watch_duration_secs") * F.col("total_unique_viewers")).alias("wv"),
        F.sum(F.when(watched, F.col("total_unique_viewers"))).alias("wn"))
    return a.select(
        "event_dt", F.date_format("event_dt", "MMM-dd").alias("day_label"), "shows", "sellers",
        F.col("gmv").cast("double").alias("gmv"), pct("gmv", "mins", 2, scale=60).alias("gmv_per_hour"),
        pct("sold", "listed", 2).alias("str_pct"), pct("viewers", "shows", 2, scale=1).alias("viewers_per_show"),
        pct("qv", "viewers", 2).alias("quality_pct"), pct("wv", "wn", 2, scale=1).alias("watch_secs"),
    ).orderBy("event_dt")


def daily_components(shows: DataFrame, lookup: DataFrame, dims: Sequence[str] = DIMS) -> DataFrame:
    """Additive show components per day and seller dimensions (the input of ``regrain``)."""
    base = with_dims(shows, lookup, attrs=dims, unknown="Unknown")
    return base.groupBy(F.col("event_dt").alias("dt"), *dims).agg(
        F.sum("gmv_during").alias("gmv"), F.sum("event_duration_mins").alias("mins"),
        F.sum("items_sold_during").alias("items_sold"), F.sum("total_items_listed").alias("total_items"),
        F.sum("quality_viewers").alias("quality_viewers"), F.sum("total_unique_viewers").alias("total_viewers"))


# Rates re-derived by ``regrain``: name, numerator, denominator and scale.
REGRAIN_RATES = (
    ("gmv_per_hour", "gmv", "mins", 60),
    ("str_pct", "items_sold", "total_items", 100),
    ("quality_viewer_pct", "quality_viewers", "total_viewers", 100),
)


def regrain(daily: DataFrame, grain: str, as_of: date, by: Sequence[str] = (), lag: int = 0,
            rates=REGRAIN_RATES) -> DataFrame:
    """Sum daily components over a period (``all``, ``day``, ``week``, ``mtd``), then divide."""
    f = in_period(daily, "dt", grain, as_of, lag=lag)
    parts = sorted({p for _, n, d, _ in rates for p in (n, d)})
    a = f.groupBy(*by).agg(*[F.sum(p).alias(p) for p in parts])
    return a.select(F.lit(grain).alias("grain"), *by, *parts,
                    *[pct(n, d, 2, scale=s).alias(name) for name, n, d, s in rates])


def regrain_periods(daily: DataFrame, grains: Sequence[str], as_of: date, by: Sequence[str] = (), lag: int = 0,
                    rates=REGRAIN_RATES) -> DataFrame:
    """``regrain`` for several periods in one pass.

    Each daily row is tagged with every period it falls in and one
    aggregation by (period, ``by``) sums the components, so the daily input is
    read and shuffled once whatever the number of periods; nothing is cached.
    """
    tags = [F.when(period_condition("dt", g, as_of, lag=lag), F.lit(g)) for g in grains]
    tagged = daily.withColumn("grain", F.explode(F.filter(F.array(*tags), lambda x: x.isNotNull())))
    parts = sorted({p for _, n, d, _ in rates for p in (n, d)})
    a = tagged.groupBy("grain", *by).agg(*[F.sum(p).alias(p) for p in parts])
    return a.select("grain", *by, *parts, *[pct(n, d, 2, scale=s).alias(name) for name, n, d, s in rates])


# Job forms --------------------------------------------------------------------

def component_feed_plan(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                        timeframes: Sequence[str] | None = None) -> DataFrame:
    t, cfg = context(spark, tables_dir, as_of)
    return component_feed(t.show_metrics, seller_lookup(t.seller_dim, DIMS), cfg.as_of, cfg.lag_days,
                          timeframes=timeframes)


def kpi_component_feed_job(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                           target: str | None = None) -> DataFrame:
    """Publish the component feed as JSON rows, one folder per grain; returns it read back."""
    target = target or f"{storage_root(spark)}/kpi_component_feed"
    return export_feed(component_feed_plan(spark, tables_dir, as_of), target)


def kpi_tiles_job(spark: SparkSession, tables_dir: str, as_of: date | None = None, timeframe: str = OVERALL,
                  **dims) -> DataFrame:
    """The KPI tiles of one timeframe; only that period of the feed is built."""
    return kpi_tiles(component_feed_plan(spark, tables_dir, as_of, timeframes=(timeframe,)), timeframe, **dims)


def kpi_trend_feed_job(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                       target: str | None = None) -> DataFrame:
    """Publish the 31-day trend as JSON rows; returns it read back in day order."""
    t, cfg = context(spark, tables_dir, as_of)
    target = target or f"{storage_root(spark)}/kpi_trend_feed"
    return export_feed(trend_feed(t.show_metrics, cfg.as_of, cfg.lag_days), target, None).orderBy("event_dt")


def regrain_components_job(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                           by: Sequence[str] = ("geography",)) -> DataFrame:
    """Daily components re-aggregated to all time, the latest day, the last complete retail
    week and month to date, with the rates recomputed at each grain."""
    t, cfg = context(spark, tables_dir, as_of)
    daily = daily_components(t.show_metrics, seller_lookup(t.seller_dim, DIMS))
    return regrain_periods(daily, ("all", "day", "week", "mtd"), cfg.as_of, by, lag=cfg.lag_days)
