"""Show-setup reports: who starts, publishes, lists and streams, by period and segment.

Most reports return raw components by day with the bounds of its retail week
and its month, and leave rates to the reader, so components can be summed to
any coarser period before dividing. Seller dimensions come from the seller
lookup and stay NULL when a seller is missing there.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens import config as C
from sellerlens.config import DIMS, DIMS4
from sellerlens.functions.dates import month_dash
from sellerlens.functions.ratios import count_where, distinct_actions, pct, quantile, round_half_up
from sellerlens.operators.joins import seller_lookup, with_dims, with_week
from sellerlens.operators.reshape import count_distribution
from sellerlens.plans import clicks as K
from sellerlens.plans.common import PERIOD_COLUMNS
from sellerlens.plans.store import Store
from sellerlens.sources.calendar import retail_period
from sellerlens.sources.snapshot import snapshot_latest


def periods(df: DataFrame, cal: DataFrame, date_col: str = "dt") -> DataFrame:
    """Add the retail week bounds (NULL outside the calendar) and the ``yyyy-MM`` month."""
    d = df if date_col == "dt" else df.withColumnRenamed(date_col, "dt")
    return with_week(d, "dt", cal).withColumn("month", month_dash("dt"))


def _by_period(df: DataFrame, cal: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Aggregate per (dt, keys), then attach the period columns to the small result."""
    a = df.groupBy("dt", *keys).agg(*aggs)
    out = periods(a, cal)
    return out.select(*PERIOD_COLUMNS, *keys, *[c for c in a.columns if c not in ("dt", *keys)])


def _actions() -> Column:
    return distinct_actions(*K.ACTION_KEY)


def _sellers() -> Column:
    return F.count_distinct("user_id")


def setup_success(event_clicks: DataFrame, published: DataFrame, lookup: DataFrame, cal: DataFrame,
                  dims: Sequence[str] = DIMS) -> DataFrame:
    """By day and seller dimensions: distinct sellers with a create click, and who published.

    Sellers are first reduced to one row per (day, seller) with two flags, so
    the dimension join sees each seller-day once and both counts are sums.
    """
    clickers = (K.select_labels(event_clicks, C.CREATE_CLICK_LABELS)
                .select(F.col("session_dt").alias("dt"), F.col("user_id").alias("seller_id"),
                        F.lit(1).alias("c"), F.lit(0).alias("p")))
    pubs = published.select(F.col("creation_dt").alias("dt"), "seller_id", F.lit(0).alias("c"), F.lit(1).alias("p"))
    both = clickers.unionByName(pubs).where(F.col("seller_id").isNotNull())
    per_seller = both.groupBy("dt", "seller_id").agg(F.max("c").alias("c"), F.max("p").alias("p"))
    d = with_dims(per_seller, lookup, attrs=dims)
    return _by_period(d, cal, dims, [F.sum("c").cast("long").alias("clickers"),
                                     F.sum("p").cast("long").alias("publishers")])


def setup_funnel(latest: DataFrame, publishing_days: DataFrame, adoption: DataFrame, first_show: DataFrame,
                 lookup: DataFrame, cal: DataFrame, dims: Sequence[str] = DIMS) -> DataFrame:
    """By activation day and seller dimensions: activated, published, with a listing,
    both (show-ready) and streamed within 14 days. Steps are not ordered in time."""
    base = (latest.where(F.col("studio_activated_ts").isNotNull())
            .select("seller_id", F.to_date("studio_activated_ts").alias("dt")).dropDuplicates(["seller_id"]))
    published = publishing_days.select("seller_id").distinct().withColumn("pub", F.lit(1))
    listed = adoption.select("seller_id").distinct().withColumn("lst", F.lit(1))
    streamed = first_show.where(F.col("streamed_14d") == 1).select("seller_id").distinct().withColumn("s14", F.lit(1))
    flagged = (base.join(published, "seller_id", "left").join(listed, "seller_id", "left")
               .join(streamed, "seller_id", "left").fillna(0, subset=["pub", "lst", "s14"]))
    d = with_dims(flagged, lookup, attrs=dims)
    return _by_period(d, cal, dims, [
        F.count("*").alias("activated"), F.sum("pub").cast("long").alias("published"),
        F.sum("lst").cast("long").alias("with_listing"),
        count_where((F.col("pub") == 1) & (F.col("lst") == 1)).alias("show_ready"),
        F.sum("s14").cast("long").alias("streamed_14d")])


def rate_components(rate_facts: DataFrame, cal: DataFrame, metric: str, num: str, den: str,
                    dims: Sequence[str] = DIMS) -> DataFrame:
    """Daily sums of one completion metric's numerator and denominator by seller dimensions."""
    f = rate_facts.where(F.col("metric_name") == metric)
    return _by_period(f, cal, dims, [F.sum("numerator").cast("long").alias(num),
                                     F.sum("denominator").cast("long").alias(den)])


def cta_entry_points(event_clicks: DataFrame, cal: DataFrame) -> DataFrame:
    """By day and create-show entry point: distinct actions and sellers."""
    c = K.select_labels(event_clicks, C.CREATE_CLICK_LABELS)
    return _by_period(c, cal, ["event_type"], [_actions().alias("actions"), _sellers().alias("sellers")])


def express_adoption(adoption: DataFrame, cal: DataFrame, dims: Sequence[str] = DIMS) -> DataFrame:
    """By day and seller dimensions: total, express and case-break listings."""
    return _by_period(adoption, cal, dims, [F.sum(c).cast("long").alias(c) for c in
                                            ("total_listings", "express_listings", "case_break_listings")])


def listings_per_event(adoption: DataFrame, cal: DataFrame, dims: Sequence[str] = DIMS) -> DataFrame:
    """By day and seller dimensions: distinct shows with listings, total and express listings."""
    return _by_period(adoption, cal, dims, [F.count_distinct("event_id").alias("shows"),
                                            F.sum("total_listings").cast("long").alias("total_listings"),
                                            F.sum("express_listings").cast("long").alias("express_listings")])


def import_paths(listing_clicks: DataFrame, cal: DataFrame, sids: Sequence[str] = C.IMPORT_SIDS) -> DataFrame:
    """By day and import action: distinct actions and sellers."""
    c = listing_clicks.where(F.col("sid").isin(*sids))
    return _by_period(c, cal, ["sid"], [_actions().alias("actions"), _sellers().alias("sellers")])


def action_counts(clicks: DataFrame, cal: DataFrame, counts: dict[str, str]) -> DataFrame:
    """By day present in the click table, raw row counts (repeats included) of the
    given action ids; a day without any of them has zeros."""
    return _by_period(clicks, cal, [], [count_where(F.col("sid") == s).alias(n) for n, s in counts.items()])


# Recommendation-dialog actions counted per day: output column and action id.
RECOMMENDATION_ACTIONS = {
    "impressions": "listing.module.view",
    "category_overrides": "listing.rec.category_override",
    "shipping_overrides": "listing.rec.shipping_override",
    "conversions": "listing.create.done",
    "dismissals": "listing.rec.dismiss",
    "edits": "listing.row.edit",
}

# Listing-row actions counted per day: output column and action id.
ROW_EDIT_ACTIONS = {
    "edits": "listing.row.edit",
    "menus": "listing.row.menu",
    "saves": "listing.row.save",
    "closes": "listing.row.close",
    "duplicates": "listing.row.duplicate",
}


def _has_error() -> Column:
    return F.col("error_code").isNotNull() & (F.col("error_code") != "")


def event_error_rate(event_clicks: DataFrame, lookup: DataFrame, cal: DataFrame,
                     dims: Sequence[str] = DIMS4) -> DataFrame:
    """By day and four seller dimensions: distinct show-form actions and those with an error."""
    d = with_dims(event_clicks, lookup, key="user_id", attrs=dims)
    key = [F.col(k) for k in K.ACTION_KEY]
    return _by_period(d, cal, dims, [
        _actions().alias("actions"),
        F.count_distinct(F.when(_has_error(), key[0]), *key[1:]).alias("error_actions")])


def error_codes(event_clicks: DataFrame) -> DataFrame:
    """By day and non-empty error code (case kept): distinct actions and sellers."""
    c = event_clicks.where(_has_error())
    return c.groupBy("dt", "error_code").agg(_actions().alias("actions"), _sellers().alias("sellers"))


def draft_to_publish(event_clicks: DataFrame, publishing_days: DataFrame, cal: DataFrame) -> DataFrame:
    """By day: distinct form saves, sellers who saved, and those of them who published
    that day (before or after the save)."""
    saves = K.select_labels(event_clicks, [C.FORM_SAVE])
    pubs = publishing_days.select("dt", F.col("seller_id").alias("user_id")).withColumn("pub", F.lit(True))
    marked = saves.join(pubs, ["dt", "user_id"], "left")
    return _by_period(marked, cal, [], [
        _actions().alias("saves"), _sellers().alias("savers"),
        F.count_distinct(F.when(F.col("pub"), F.col("user_id"))).alias("savers_published")])


def edits_before_publish(event_clicks: DataFrame, cal: DataFrame) -> DataFrame:
    """By day: sellers with secondary saves, and the mean, median and p90 of saves per seller-day."""
    c = K.select_labels(event_clicks, [C.FORM_SAVE_SECONDARY]).where(F.col("user_id").isNotNull())
    dist = count_distribution(c, ["user_id"], ["dt"], _actions(), {
        "sellers": F.count("*"), "mean_saves": round_half_up(F.avg("k"), 2),
        "p50_saves": quantile("k", 0.5).cast("long"), "p90_saves": quantile("k", 0.9).cast("long")})
    out = periods(dist, cal)
    return out.select(*PERIOD_COLUMNS, "sellers", "mean_saves", "p50_saves", "p90_saves")


def timing(time_facts: DataFrame, cal: DataFrame, metric: str, extra: Sequence[str] = (),
           dims: Sequence[str] = DIMS) -> DataFrame:
    """By day, metric, ``extra`` keys and dimensions, on non-negative gaps: row counts,
    p50/p75/p90 and the mean gap in minutes."""
    f = time_facts.where((F.col("metric_name") == metric) & (F.col("gap_minutes") >= 0))
    g = F.col("gap_minutes")
    return _by_period(f, cal, [*extra, *dims], [
        F.count("*").alias("total_rows"), F.count("*").alias("matched_rows"),
        quantile(g, 0.5).alias("p50"), quantile(g, 0.75).alias("p75"), quantile(g, 0.9).alias("p90"),
        round_half_up(F.avg(g), 2).alias("mean_minutes")])


def attribution_match_rate(time_facts: DataFrame, as_of: date, back: int = 30) -> DataFrame:
    """From ``as_of - back``, by metric and month: outcomes, outcomes matched to an
    earlier click, and the share."""
    f = time_facts.where(F.col("dt") >= F.lit(as_of - timedelta(days=back)))
    a = f.groupBy("metric_name", month_dash("dt").alias("month")).agg(
        F.count("*").alias("outcomes"), F.count("last_click_ts").alias("matched"))
    return a.select("metric_name", "month", "outcomes", "matched", pct("matched", "outcomes", 1).alias("match_pct"))


def same_day_conversion(nav_clicks: DataFrame, event_clicks: DataFrame, lookup: DataFrame, cal: DataFrame,
                        entry_label: str, count_name: str, dims: Sequence[str] = DIMS4) -> DataFrame:
    """By day and four seller dimensions: sellers with a navigation action, and those
    of them with a create click on the same day, in either order."""
    seen = (nav_clicks.where((F.col("event_type") == entry_label) & F.col("user_id").isNotNull())
            .select("dt", "user_id").distinct())
    created = (K.select_labels(event_clicks, C.CREATE_CLICK_LABELS).where(F.col("user_id").isNotNull())
               .select("dt", "user_id").distinct().withColumn("conv", F.lit(1)))
    marked = seen.join(created, ["dt", "user_id"], "left").fillna(0, subset=["conv"])
    d = with_dims(marked, lookup, key="user_id", attrs=dims)
    return _by_period(d, cal, dims, [F.count("*").alias(count_name), F.sum("conv").cast("long").alias("converted")])


def scorecard(latest: DataFrame, first_show: DataFrame, rate_facts: DataFrame, adoption: DataFrame,
              lookup: DataFrame, start: date, end: date, dims: Sequence[str] = DIMS) -> DataFrame:
    """For activations and activity between ``start`` and ``end``, by seller dimensions:
    eight setup rates and six counts.

    Only dimension combinations with an activated seller appear. The three
    parts are aggregated separately (different populations and dates) and then
    lined up on the dimensions; NULL dimensions read 'Unknown'.
    """
    def in_range(c: str) -> Column:
        return F.col(c).between(F.lit(start), F.lit(end))

    act = (latest.where((F.col("activated_studio") == 1) & F.col("studio_activated_ts").isNotNull())
           .withColumn("adt", F.to_date("studio_activated_ts")).where(in_range("adt"))
           .select("seller_id").distinct())
    fs = first_show.select("seller_id", F.lit(1).alias("evt"), "has_listing", "streamed_14d")
    funnel = with_dims(act.join(fs, "seller_id", "left"), lookup, attrs=dims, unknown="Unknown")
    funnel = funnel.groupBy(*dims).agg(
        F.count("*").alias("setup_started"), F.count("evt").alias("event_created"),
        count_where(F.col("has_listing") == 1).alias("listing_ready"),
        count_where(F.col("streamed_14d") == 1).alias("streamed_14d"))
    ec = (rate_facts.where((F.col("metric_name") == "event_completion") & in_range("dt")).fillna("Unknown", subset=list(dims))
          .groupBy(*dims).agg(F.sum("numerator").alias("published_events"), F.sum("denominator").alias("cta_clicks")))
    la = (adoption.where(in_range("dt")).fillna("Unknown", subset=list(dims))
          .groupBy(*dims).agg(F.sum("total_listings").alias("total_listings"),
                              F.sum("express_listings").alias("express_listings")))
    out = funnel.join(ec, list(dims), "left").join(la, list(dims), "left")
    s = "setup_started"
    return out.select(
        *dims, s, F.col("listing_ready").alias("first_show_ready"),
        pct("listing_ready", s, 1).alias("setup_success_rate_pct"),
        pct("event_created", s, 1).alias("event_creation_rate_pct"),
        pct("listing_ready", s, 1).alias("listing_readiness_rate_pct"),
        pct("listing_ready", s, 1).alias("first_show_ready_rate_pct"),
        pct("streamed_14d", s, 1).alias("fourteen_day_first_show_rate_pct"),
        pct("published_events", "cta_clicks", 1).alias("event_completion_rate_pct"),
        pct(F.col("cta_clicks") - F.col("published_events"), "cta_clicks", 1).alias("event_abandonment_rate_pct"),
        pct("express_listings", "total_listings", 1).alias("express_listing_adoption_pct"),
        F.col("total_listings").cast("long"), F.col("express_listings").cast("long"),
        F.col("cta_clicks").cast("long"), F.col("published_events").cast("long"),
    ).orderBy(*dims)


# Job forms --------------------------------------------------------------------

def _store(spark, tables_dir, as_of, stored):
    return Store(spark, tables_dir, as_of, stored=stored)


def setup_success_job(spark: SparkSession, tables_dir: str, as_of: date | None = None, stored: str | None = None) -> DataFrame:
    s = _store(spark, tables_dir, as_of, stored)
    return setup_success(s.clicks("event"), s.published, seller_lookup(s.t.seller_dim, DIMS), s.t.calendar_day)


def setup_funnel_job(spark, tables_dir, as_of=None, stored=None):
    s = _store(spark, tables_dir, as_of, stored)
    return setup_funnel(snapshot_latest(s.t.seller_snapshot), s.publishing_days(), s.adoption(), s.first_show(),
                        seller_lookup(s.t.seller_dim, DIMS), s.t.calendar_day)


def event_completion_daily_job(spark, tables_dir, as_of=None, stored=None):
    s = _store(spark, tables_dir, as_of, stored)
    return rate_components(s.rate_facts(), s.t.calendar_day, "event_completion", "events_published", "create_clicks")


def listing_completion_daily_job(spark, tables_dir, as_of=None, stored=None):
    s = _store(spark, tables_dir, as_of, stored)
    return rate_components(s.rate_facts(), s.t.calendar_day, "listing_completion", "listings_completed",
                           "listings_started")


def cta_entry_points_job(spark, tables_dir, as_of=None, stored=None):
    s = _store(spark, tables_dir, as_of, stored)
    return cta_entry_points(s.clicks("event"), s.t.calendar_day)


def express_adoption_daily_job(spark, tables_dir, as_of=None, stored=None):
    s = _store(spark, tables_dir, as_of, stored)
    return express_adoption(s.adoption(), s.t.calendar_day)


def listings_per_event_job(spark, tables_dir, as_of=None, stored=None):
    s = _store(spark, tables_dir, as_of, stored)
    return listings_per_event(s.adoption(), s.t.calendar_day)


def import_paths_job(spark, tables_dir, as_of=None, stored=None):
    s = _store(spark, tables_dir, as_of, stored)
    return import_paths(s.clicks("listing"), s.t.calendar_day)


def recommendation_quality_job(spark, tables_dir, as_of=None, stored=None):
    s = _store(spark, tables_dir, as_of, stored)
    return action_counts(s.clicks("listing"), s.t.calendar_day, RECOMMENDATION_ACTIONS)


def listing_row_edits_job(spark, tables_dir, as_of=None, stored=None):
    s = _store(spark, tables_dir, as_of, stored)
    return action_counts(s.clicks("listing"), s.t.calendar_day, ROW_EDIT_ACTIONS)


def event_error_rate_job(spark, tables_dir, as_of=None, stored=None):
    s = _store(spark, tables_dir, as_of, stored)
    return event_error_rate(s.clicks("event"), seller_lookup(s.t.seller_dim, DIMS4), s.t.calendar_day)


def error_codes_job(spark, tables_dir, as_of=None, stored=None):
    s = _store(spark, tables_dir, as_of, stored)
    return error_codes(s.clicks("event"))


def draft_to_publish_job(spark, tables_dir, as_of=None, stored=None):
    s = _store(spark, tables_dir, as_of, stored)
    return draft_to_publish(s.clicks("event"), s.publishing_days(), s.t.calendar_day)


def edits_before_publish_job(spark, tables_dir, as_of=None, stored=None):
    s = _store(spark, tables_dir, as_of, stored)
    return edits_before_publish(s.clicks("event"), s.t.calendar_day)


def event_time_daily_job(spark, tables_dir, as_of=None, stored=None):
    s = _store(spark, tables_dir, as_of, stored)
    return timing(s.time_facts(), s.t.calendar_day, "event_completion_time", ["metric_name"])


def listing_time_daily_job(spark, tables_dir, as_of=None, stored=None):
    s = _store(spark, tables_dir, as_of, stored)
    return timing(s.time_facts(), s.t.calendar_day, "listing_completion_time", ["is_express"])


def attribution_match_rate_job(spark, tables_dir, as_of=None, stored=None):
    s = _store(spark, tables_dir, as_of, stored)
    return attribution_match_rate(s.time_facts(), s.cfg.as_of)


def entry_to_cta_job(spark, tables_dir, as_of=None, stored=None):
    s = _store(spark, tables_dir, as_of, stored)
    return same_day_conversion(s.clicks("nav"), s.clicks("event"), seller_lookup(s.t.seller_dim, DIMS4),
                               s.t.calendar_day, C.STUDIO_ENTRY, "entrants")


def impression_to_cta_job(spark, tables_dir, as_of=None, stored=None):
    s = _store(spark, tables_dir, as_of, stored)
    return same_day_conversion(s.clicks("nav"), s.clicks("event"), seller_lookup(s.t.seller_dim, DIMS4),
                               s.t.calendar_day, C.SHOWS_PAGE_IMPRESSION, "viewers")


def setup_scorecard_job(spark, tables_dir, as_of=None, start: date | None = None, end: date | None = None, stored=None):
    """The scorecard for a date range; by default the last complete retail week."""
    s = _store(spark, tables_dir, as_of, stored)
    if start is None or end is None:
        ws = retail_period(s.cfg.as_of)["week_start"] - timedelta(days=7)
        start, end = ws, ws + timedelta(days=6)
    return scorecard(snapshot_latest(s.t.seller_snapshot), s.first_show(), s.rate_facts(), s.adoption(),
                     seller_lookup(s.t.seller_dim, DIMS), start, end)
