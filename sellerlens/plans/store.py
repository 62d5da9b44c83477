"""The setup metric store: published shows, completion counts and click-to-outcome timings.

Counts and timings cover the current and previous retail week of ``as_of``;
the first-show funnel looks back a year. The two long fact tables (rate facts
and time facts) carry twelve seller attributes and feed the setup reports,
the analyses and the multi-grain rollups.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens import config as C
from sellerlens.config import ATTRS, MetricConfig
from sellerlens.functions.columns import flag, primary_host, within_days
from sellerlens.functions.dates import elapsed, elapsed_seconds
from sellerlens.functions.ratios import distinct_actions
from sellerlens.operators.filters import in_week_ages
from sellerlens.operators.joins import align, last_before, seller_lookup, with_dims
from sellerlens.operators.reshape import stack_tagged
from sellerlens.plans import clicks as K
from sellerlens.plans.common import context
from sellerlens.session import storage_root
from sellerlens.sources.sinks import at_once, full_refresh
from sellerlens.sources.snapshot import snapshot_newest
from sellerlens.sources.tables import TableSet


def is_published() -> Column:
    """Whether a scheduled show is published, in production and not deleted; a NULL deletion flag is not false."""
    return (F.col("visibility") == "PUBLISHED") & (F.col("environment") == "PROD") & (F.col("is_deleted") == F.lit(False))


def published_events(live_events: DataFrame) -> DataFrame:
    """Published, production, non-deleted shows with creation time, date and seller."""
    return live_events.where(is_published()).select("event_id", primary_host("host_ids").alias("seller_id"), "creation_time",
                                                    F.to_date("creation_time").alias("creation_dt"))


def publishing_days(published: DataFrame, cfg: MetricConfig) -> DataFrame:
    """Each day of the recent weeks (``dt``) with each seller who published a show on it."""
    recent = in_week_ages(published, "creation_dt", cfg.as_of, cfg.week_ages)
    return (recent.where(F.col("event_id").isNotNull() & F.col("seller_id").isNotNull())
            .select(F.col("creation_dt").alias("dt"), "seller_id").distinct())


def event_completion_counts(published: DataFrame, event_clicks: DataFrame, cfg: MetricConfig) -> DataFrame:
    """Per day and seller: distinct shows published and distinct create clicks.

    Both sides are aggregated first, then fully aligned on (dt, seller) by
    plain equality, so NULL sellers stay on their own rows; a missing side is 0.
    """
    pub = (in_week_ages(published, "creation_dt", cfg.as_of, cfg.week_ages)
           .groupBy(F.col("creation_dt").alias("dt"), "seller_id")
           .agg(F.count_distinct("event_id").alias("events_published")))
    clk = (in_week_ages(K.select_labels(event_clicks, C.CREATE_CLICK_LABELS), "session_dt", cfg.as_of, cfg.week_ages)
           .groupBy(F.col("session_dt").alias("dt"), F.col("user_id").alias("seller_id"))
           .agg(distinct_actions(*K.ACTION_KEY).alias("create_clicks")))
    return align(pub, clk, ["dt", "seller_id"], "full", zero=["events_published", "create_clicks"]) \
        .select("dt", "seller_id", "events_published", "create_clicks")


def _gap_columns(start: str, end: str) -> dict:
    return {"gap_seconds": elapsed_seconds(start, end),
            "gap_minutes": elapsed(start, end, "minutes", 2)}


def event_completion_time(published: DataFrame, event_clicks: DataFrame, cfg: MetricConfig) -> DataFrame:
    """Per published show of the recent weeks: the seller's last create click strictly
    before its creation, and the gap in seconds and minutes (NULL without a click)."""
    shows = in_week_ages(published, "creation_dt", cfg.as_of, cfg.week_ages).dropDuplicates(["event_id"])
    creates = K.select_labels(event_clicks, C.CREATE_CLICK_LABELS).select(
        F.col("user_id").alias("seller_id"), "event_ts")
    m = last_before(shows, creates, "seller_id", "creation_time", "event_ts")
    return m.select("event_id", "seller_id", "creation_time", F.col("creation_dt").alias("dt"),
                    "last_click_ts", *[v.alias(k) for k, v in _gap_columns("last_click_ts", "creation_time").items()])


def listing_completion_counts(listing_clicks: DataFrame, cfg: MetricConfig) -> DataFrame:
    """Per day and seller with a listing start: distinct starts and completions.

    One aggregate with two conditional distinct counts; days with completions
    but no start, and NULL users, drop out.
    """
    c = in_week_ages(listing_clicks, "session_dt", cfg.as_of, cfg.week_ages).where(F.col("user_id").isNotNull())
    c = c.where(F.col("sid").isin(*C.LISTING_START_SIDS, *C.LISTING_DONE_SIDS))
    start = F.col("sid").isin(*C.LISTING_START_SIDS)
    done = F.col("sid").isin(*C.LISTING_DONE_SIDS)
    key = [F.col(k) for k in K.ACTION_KEY]
    a = c.groupBy(F.col("session_dt").alias("dt"), F.col("user_id").alias("seller_id")).agg(
        F.count_distinct(F.when(start, key[0]), *key[1:]).alias("listings_started"),
        F.count_distinct(F.when(done, key[0]), *key[1:]).alias("listings_completed"))
    return a.where(F.col("listings_started") > 0)


def recent_listed_items(published: DataFrame, event_listings: DataFrame, items: DataFrame,
                        cfg: MetricConfig) -> DataFrame:
    """Show-to-item links of published shows: non-deleted links, inner-joined to items
    that are recent (end date within a year) and created in the recent retail weeks."""
    recent_from = cfg.as_of - timedelta(days=cfg.recent_days)
    it = (items.where(F.col("end_dt") >= F.lit(recent_from))
          .withColumn("dt", F.to_date("created_ts")))
    it = in_week_ages(it, "dt", cfg.as_of, cfg.week_ages).select("item_id", "created_ts", "dt", "app_id")
    links = event_listings.where(F.col("is_deleted") == F.lit(False)).select("event_id", "item_id", "category_name")
    return (links.join(it, "item_id", "inner")
            .join(published.select("event_id", "seller_id"), "event_id", "inner"))


def listing_adoption(published: DataFrame, event_listings: DataFrame, items: DataFrame, lookup: DataFrame,
                     cfg: MetricConfig) -> DataFrame:
    """Per item creation day, show and seller: distinct recent items, express items
    and case-break items, with the twelve seller attributes.

    Links are first reduced to one row per item with its two flags, so each
    distinct count becomes a plain sum and repeated links count once.
    """
    linked = recent_listed_items(published, event_listings, items, cfg)
    per_item = linked.groupBy("dt", "event_id", "seller_id", "item_id").agg(
        F.max(flag(F.col("app_id").isin(*cfg.express_app_ids))).alias("x"),
        F.max(flag(F.lower(F.trim("category_name")) == cfg.case_break_category)).alias("cb"))
    a = per_item.groupBy("dt", "event_id", "seller_id").agg(
        F.count("*").alias("total_listings"), F.sum("x").cast("long").alias("express_listings"),
        F.sum("cb").cast("long").alias("case_break_listings"))
    return with_dims(a, lookup, attrs=ATTRS)


def listing_completion_time(published: DataFrame, event_listings: DataFrame, items: DataFrame,
                            listing_clicks: DataFrame, cfg: MetricConfig) -> DataFrame:
    """Per show, seller and recent item: the seller's last listing-start click strictly
    before the item's creation, the gap and the express flag."""
    linked = (recent_listed_items(published, event_listings, items, cfg)
              .select("event_id", "seller_id", "item_id", "dt", "created_ts", "app_id")
              .dropDuplicates(["event_id", "seller_id", "item_id"]))
    starts = listing_clicks.where(F.col("sid").isin(*C.LISTING_START_SIDS)).select(
        F.col("user_id").alias("seller_id"), "event_ts")
    m = last_before(linked, starts, "seller_id", "created_ts", "event_ts")
    return m.select("event_id", "seller_id", "item_id", "dt", "created_ts", "last_click_ts",
                    *[v.alias(k) for k, v in _gap_columns("last_click_ts", "created_ts").items()],
                    flag(F.col("app_id").isin(*cfg.express_app_ids)).alias("is_express"))


def completion_rate_facts(event_counts: DataFrame, listing_counts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Show and listing completion counts as long numerator/denominator rows with seller attributes."""
    ev = event_counts.select("dt", "seller_id", F.col("events_published").cast("double").alias("numerator"),
                             F.col("create_clicks").cast("double").alias("denominator"))
    ls = listing_counts.select("dt", "seller_id", F.col("listings_completed").cast("double").alias("numerator"),
                               F.col("listings_started").cast("double").alias("denominator"))
    stacked = stack_tagged("metric_name", {"event_completion": ev, "listing_completion": ls})
    return with_dims(stacked, lookup, attrs=ATTRS).select(
        "dt", "seller_id", "metric_name", "numerator", "denominator", *ATTRS)


TIME_FACT_COLUMNS = ("metric_name", "dt", "event_id", "seller_id", "item_id", "is_express", "last_click_ts",
                     "gap_seconds", "gap_minutes") + ATTRS


def completion_time_facts(event_time: DataFrame, listing_time: DataFrame, lookup: DataFrame) -> DataFrame:
    """Show and listing completion gaps stacked, unmatched rows kept, with seller attributes."""
    ev = event_time.select("dt", "event_id", "seller_id", F.lit(None).cast("long").alias("item_id"),
                           F.lit(None).cast("int").alias("is_express"), "last_click_ts", "gap_seconds", "gap_minutes")
    ls = listing_time.select("dt", "event_id", "seller_id", "item_id", "is_express", "last_click_ts",
                             "gap_seconds", "gap_minutes")
    stacked = stack_tagged("metric_name", {"event_completion_time": ev, "listing_completion_time": ls})
    return with_dims(stacked, lookup, attrs=ATTRS).select(*TIME_FACT_COLUMNS)


def first_show_funnel(published: DataFrame, event_listings: DataFrame, items: DataFrame,
                      show_activity: DataFrame, latest: DataFrame, cfg: MetricConfig) -> DataFrame:
    """Per seller who published in the last year: first publish, listing presence,
    first real broadcast and whether it came within 14 days of activation."""
    since = cfg.as_of - timedelta(days=cfg.recent_days)
    pub = published.where((F.col("creation_dt") >= F.lit(since)) & F.col("seller_id").isNotNull())
    first_pub = pub.groupBy("seller_id").agg(F.min("creation_time").alias("first_publish_ts"))
    links = (pub.select("event_id", "seller_id")
             .join(event_listings.where(F.col("is_deleted") == F.lit(False)).select("event_id", "item_id"), "event_id"))
    listed = (links.join(items.select("item_id", "created_ts"), "item_id", "left")
              .groupBy("seller_id").agg(F.lit(1).alias("has_listing"), F.min("created_ts").alias("first_listing_ts")))
    shows = (show_activity.where((F.col("is_deleted") == 0) & (F.col("duration_min") > 0))
             .groupBy("seller_id").agg(F.min("cal_dt").alias("first_show_dt")))
    act = latest.select("seller_id", F.col("studio_activated_ts").alias("activated_ts")).dropDuplicates(["seller_id"])
    out = (first_pub.join(listed, "seller_id", "left").join(shows, "seller_id", "left")
           .join(act, "seller_id", "left"))
    return out.select("seller_id", "first_publish_ts", F.coalesce("has_listing", F.lit(0)).alias("has_listing"),
                      "first_listing_ts", "first_show_dt", "activated_ts",
                      within_days("activated_ts", "first_show_dt", cfg.streamed_within_days).alias("streamed_14d"))


# Job forms --------------------------------------------------------------------

# Tables that the store keeps, and the folders they lie in.
CLICK_TABLES = {kind: f"{kind}_clicks" for kind in ("event", "listing", "nav")}
FACT_TABLES = ("published_events", "completion_rate_facts", "listing_adoption", "completion_time_facts")


class Store:
    """The metric store's inputs and intermediate tables for one run, built lazily."""

    def __init__(self, spark: SparkSession, tables_dir: str, as_of: date | None = None,
                 week_ages: Sequence[int] | None = None, stored: str | None = None, all_weeks: bool = False,
                 loaded_by: date | None = None):
        """``week_ages`` widens the window of retail weeks (default: this week and the last); ``all_weeks`` opens it.

        With ``stored``, the folder that the backfill or the daily update writes to,
        click and fact tables are read from there instead of built from raw clicks.
        With ``loaded_by``, raw clicks that arrived later are left out.
        """
        self.t, self.cfg = context(spark, tables_dir, as_of)
        if all_weeks or week_ages is not None:
            self.cfg = replace(self.cfg, week_ages=None if all_weeks else tuple(week_ages))
        self.spark = spark
        self.stored = stored
        self.loaded_by = loaded_by

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.stored}/{name}")

    def _stored_facts(self, name: str) -> DataFrame:
        """A stored fact table, limited to the weeks that the same facts built from raw clicks would cover."""
        return in_week_ages(self._read(name), "dt", self.cfg.as_of, self.cfg.week_ages)

    @property
    def published(self) -> DataFrame:
        return published_events(self.t.live_events)

    @cached_property
    def lookup(self) -> DataFrame:
        return seller_lookup(self.t.seller_dim, ATTRS)

    def write_lookup(self, target: str) -> None:
        """Clean the seller attributes once, for all fact tables that a run writes under ``target``."""
        self.lookup = full_refresh(seller_lookup(self.t.seller_dim, ATTRS), f"{target}/pending/seller_lookup")

    @property
    def raw_clicks(self) -> DataFrame:
        clicks = self.t.clickstream
        return clicks if self.loaded_by is None else clicks.where(F.col("load_dt") <= F.lit(self.loaded_by))

    def clicks(self, kind: str) -> DataFrame:
        if self.stored:
            # The same date under both names, so that a filter on either one skips other days' files.
            return self._read(CLICK_TABLES[kind]).withColumn("session_dt", F.col("dt"))
        return K.label_clicks(self.raw_clicks, self.t.sessions, kind, self.cfg.site_id)

    def publishing_days(self) -> DataFrame:
        return publishing_days(self.published, self.cfg)

    def event_counts(self) -> DataFrame:
        return event_completion_counts(self.published, self.clicks("event"), self.cfg)

    def event_time(self) -> DataFrame:
        return event_completion_time(self.published, self.clicks("event"), self.cfg)

    def listing_counts(self) -> DataFrame:
        return listing_completion_counts(self.clicks("listing"), self.cfg)

    def adoption(self) -> DataFrame:
        if self.stored:
            return self._stored_facts("listing_adoption")
        return listing_adoption(self.published, self.t.event_listings, self.t.listing_items, self.lookup, self.cfg)

    def listing_time(self) -> DataFrame:
        return listing_completion_time(self.published, self.t.event_listings, self.t.listing_items,
                                       self.clicks("listing"), self.cfg)

    def rate_facts(self) -> DataFrame:
        if self.stored:
            return self._stored_facts("completion_rate_facts")
        return completion_rate_facts(self.event_counts(), self.listing_counts(), self.lookup)

    def time_facts(self) -> DataFrame:
        if self.stored:
            return self._stored_facts("completion_time_facts")
        return completion_time_facts(self.event_time(), self.listing_time(), self.lookup)

    def first_show(self) -> DataFrame:
        return first_show_funnel(self.published, self.t.event_listings, self.t.listing_items,
                                 self.t.show_activity, snapshot_newest(self.t.seller_snapshot), self.cfg)

    def target(self, name: str) -> str:
        return f"{storage_root(self.spark)}/{name}"


def published_by_day(published: DataFrame) -> DataFrame:
    return published.withColumn("dt", F.col("creation_dt"))


def build_store(store: Store, target: str) -> dict[str, DataFrame]:
    """Write the store's seven tables by day, the facts from the stored clicks; returns them read back by name.

    ``store`` reads raw clicks when called and the tables under ``target`` afterwards.
    """
    def write(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return at_once(store.spark, {name: partial(full_refresh, rows, f"{target}/{name}", partition_by="dt")
                                     for name, rows in tables.items()})

    store.write_lookup(target)
    written = write({name: store.clicks(kind).where(F.col("dt") <= F.lit(store.cfg.load_day)).select(*K.TABLE_COLUMNS[kind])
                     for kind, name in CLICK_TABLES.items()})
    event, listing = written["event_clicks"], written["listing_clicks"]
    counts = event_completion_counts(store.published, event, store.cfg), listing_completion_counts(listing, store.cfg)
    times = (event_completion_time(store.published, event, store.cfg),
             listing_completion_time(store.published, store.t.event_listings, store.t.listing_items, listing, store.cfg))
    written |= write({
        "published_events": published_by_day(store.published),
        "completion_rate_facts": completion_rate_facts(*counts, store.lookup),
        "listing_adoption": store.adoption(),
        "completion_time_facts": completion_time_facts(*times, store.lookup),
    })
    store.stored = target
    return written


def backfill_store_job(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                       target: str | None = None) -> DataFrame:
    """Load all click history into the stored tables and build the setup facts from them.

    Writes the three click tables (up to ``as_of - 2``), the published
    shows and the three fact tables over all weeks into the folder ``target``,
    which ``Store`` and the reports take as ``stored``. Each table is replaced, so
    a second run leaves the same tables. Returns rows and distinct sellers per
    table and day.
    """
    tables = build_store(Store(spark, tables_dir, as_of, all_weeks=True), target or f"{storage_root(spark)}/setup_store")
    rows = {name: t.select("dt", F.col("user_id" if name.endswith("_clicks") else "seller_id").alias("seller")) for name, t in tables.items()}
    return stack_tagged("table_name", rows).groupBy("table_name", "dt").agg(
        F.count("*").alias("row_count"), F.count_distinct("seller").alias("sellers"))


def published_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published production shows that are not deleted."""
    return published_events(TableSet(spark, tables_dir).live_events)


def event_completion_counts_job(spark, tables_dir, as_of=None):
    """Per day and seller: shows published and create clicks, aligned."""
    return Store(spark, tables_dir, as_of).event_counts()


def event_completion_time_job(spark, tables_dir, as_of=None):
    """Per published show: last earlier create click and the gap."""
    return Store(spark, tables_dir, as_of).event_time()


def listing_completion_counts_job(spark, tables_dir, as_of=None):
    """Per day and seller: listing starts and completions."""
    return Store(spark, tables_dir, as_of).listing_counts()


def listing_adoption_job(spark, tables_dir, as_of=None):
    """Per item day, show and seller: total, express and case-break listings."""
    return Store(spark, tables_dir, as_of).adoption()


def listing_completion_time_job(spark, tables_dir, as_of=None):
    """Per show, seller and item: last earlier listing-start click and the gap."""
    return Store(spark, tables_dir, as_of).listing_time()


def completion_rate_facts_job(spark, tables_dir, as_of=None, target=None):
    """Full refresh of the rate-facts store table; returns it read back."""
    s = Store(spark, tables_dir, as_of)
    return full_refresh(s.rate_facts(), target or s.target("completion_rate_facts"))


def completion_time_facts_job(spark, tables_dir, as_of=None, target=None):
    """Full refresh of the time-facts store table; returns it read back."""
    s = Store(spark, tables_dir, as_of)
    return full_refresh(s.time_facts(), target or s.target("completion_time_facts"))


def seller_first_show_funnel_job(spark, tables_dir, as_of=None):
    """Per seller who published in the last year: first-show funnel milestones."""
    return Store(spark, tables_dir, as_of).first_show()
