"""Multi-grain setup tables: show setup, listing setup and the activation funnel.

Each table is keyed by (timeframe, label, six seller dimensions) with NULL
dimensions read as 'Unknown'. Components that come from different fact
tables are aggregated separately and lined up on the key afterwards, never
joined row to row. Percentiles are emitted at the Overall grain only.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.config import DIMS
from sellerlens.functions.ratios import count_where, ratio, round_half_up
from sellerlens.operators.filters import fill_dims, slice_by
from sellerlens.operators.grains import GRAINS, label_grains, overall_quantile
from sellerlens.operators.joins import align, seller_lookup, with_dims
from sellerlens.plans.store import Store
from sellerlens.session import storage_root
from sellerlens.sources.calendar import calendar
from sellerlens.sources.sinks import full_refresh
from sellerlens.sources.snapshot import snapshot_latest

KEYS = ("timeframe", "label", *DIMS)


def _prepare(df: DataFrame, date_col: str, cal: DataFrame, since: date | None, dims=DIMS,
             grains: Sequence[str] = GRAINS) -> DataFrame:
    f = df if since is None else df.where(F.col(date_col) >= F.lit(since))
    return label_grains(fill_dims(f, dims), date_col, cal, grains)


def _gap_stats(df: DataFrame, prefix: str, cond=None) -> list:
    g = F.col("gap_minutes") if cond is None else F.when(cond, F.col("gap_minutes"))
    return [round_half_up(F.avg(g), 2).alias(f"{prefix}_avg"),
            *[overall_quantile(g, q).alias(f"{prefix}_p{int(q * 100)}") for q in (0.5, 0.75, 0.9)]]


def event_counts_rollup(rate_facts: DataFrame, cal: DataFrame, since: date | None = None,
                        grains: Sequence[str] = GRAINS) -> DataFrame:
    """The count part of the show-setup table: shows published, create clicks, sellers who
    started and who succeeded, listings started and completed."""
    rf = _prepare(rate_facts, "dt", cal, since, grains=grains)
    ev = F.col("metric_name") == "event_completion"
    ls = F.col("metric_name") == "listing_completion"
    components = {
        "published_events": F.when(ev, F.col("numerator")).otherwise(0),
        "cta_clicks": F.when(ev, F.col("denominator")).otherwise(0),
        "listings_completed": F.when(ls, F.col("numerator")).otherwise(0),
        "listings_started": F.when(ls, F.col("denominator")).otherwise(0),
    }
    flags = {"seller_setup_started": ev & (F.col("denominator") > 0),
             "seller_setup_success": ev & (F.col("numerator") > 0)}
    # One pass over the facts: per (key, seller) partial sums and flags, then
    # per key the sums and the number of (non-NULL) sellers with each flag.
    per_seller = rf.groupBy(*KEYS, "seller_id").agg(
        *[F.sum(v).alias(k) for k, v in components.items()],
        *[F.max(F.coalesce(v, F.lit(False)).cast("int")).alias(k) for k, v in flags.items()])
    known = F.col("seller_id").isNotNull()
    return per_seller.groupBy(*KEYS).agg(
        *[F.sum(k).cast("long").alias(k) for k in components],
        *[F.coalesce(F.sum(F.when(known, F.col(k))), F.lit(0)).cast("long").alias(k) for k in flags])


def event_rollup(rate_facts: DataFrame, time_facts: DataFrame, cal: DataFrame, since: date | None = None,
                 grains: Sequence[str] = GRAINS) -> DataFrame:
    """Show-setup measures at four grains: the counts of ``event_counts_rollup`` (0 when
    absent), and from non-negative show gaps: row counts, mean and Overall p50/p75/p90."""
    rate = event_counts_rollup(rate_facts, cal, since, grains)
    tf = time_facts.where((F.col("metric_name") == "event_completion_time") & (F.col("gap_minutes") >= 0))
    times = _prepare(tf, "dt", cal, since, grains=grains).groupBy(*KEYS).agg(
        F.count("*").alias("event_time_total_rows"), F.count("gap_minutes").alias("event_time_matched_rows"),
        *_gap_stats(tf, "event_completion"))
    zero = ["published_events", "cta_clicks", "seller_setup_started", "seller_setup_success",
            "listings_completed", "listings_started"]
    return align(rate, times, list(KEYS), "full", zero=zero)


def listing_counts_rollup(adoption: DataFrame, cal: DataFrame, since: date | None = None,
                          grains: Sequence[str] = GRAINS) -> DataFrame:
    """The count part of the listing table: total, express and case-break listings and
    shows with listings."""
    ad = _prepare(adoption, "dt", cal, since, grains=grains)
    counts = ("total_listings", "express_listings", "case_break_listings")
    # One pass: per (key, show) partial sums, then per key the sums and the shows.
    per_show = ad.groupBy(*KEYS, "event_id").agg(*[F.sum(c).alias(c) for c in counts])
    return per_show.groupBy(*KEYS).agg(*[F.sum(c).cast("long").alias(c) for c in counts],
                                       F.count("event_id").alias("event_count"))


def listing_rollup(adoption: DataFrame, time_facts: DataFrame, cal: DataFrame, since: date | None = None,
                   grains: Sequence[str] = GRAINS) -> DataFrame:
    """Listing measures at four grains: the counts of ``listing_counts_rollup`` (0 when
    absent), and from non-negative listing gaps: row counts, and mean and Overall
    p50/p75/p90 for express and for standard listings."""
    left = listing_counts_rollup(adoption, cal, since, grains)
    tf = time_facts.where((F.col("metric_name") == "listing_completion_time") & (F.col("gap_minutes") >= 0))
    x = F.col("is_express") == 1
    times = _prepare(tf, "dt", cal, since, grains=grains).groupBy(*KEYS).agg(
        F.count("*").alias("listing_time_total_rows"), F.count("gap_minutes").alias("listing_time_matched_rows"),
        *_gap_stats(tf, "express_listing", x), *_gap_stats(tf, "standard_listing", ~x))
    zero = ["total_listings", "express_listings", "case_break_listings", "event_count"]
    return align(left, times, list(KEYS), "full", zero=zero)


def activation_rollup(latest: DataFrame, first_show: DataFrame, lookup: DataFrame, cal: DataFrame,
                      since: date | None = None, dims: Sequence[str] = DIMS,
                      grains: Sequence[str] = GRAINS) -> DataFrame:
    """By activation cohort grain and seller dimensions: sellers activated, published,
    with a listing, show-ready (the same test as listing) and streamed within 14 days.

    ``latest`` is the newest snapshot; each seller is one row, so distinct
    sellers are conditional row counts.
    """
    base = latest.where(F.col("studio_activated_ts").isNotNull()).select(
        "seller_id", F.to_date("studio_activated_ts").alias("activated_dt")).dropDuplicates(["seller_id"])
    if since is not None:
        base = base.where(F.col("activated_dt") >= F.lit(since))
    fs = first_show.select("seller_id", F.lit(1).alias("pub"), "has_listing", "streamed_14d")
    d = with_dims(base.join(fs, "seller_id", "left"), lookup, attrs=dims, unknown="Unknown")
    out = label_grains(d, "activated_dt", cal, grains).groupBy("timeframe", "label", *dims).agg(
        F.count("*").alias("activated"), F.count("pub").alias("published"),
        count_where(F.col("has_listing") == 1).alias("with_listing"),
        count_where(F.col("has_listing") == 1).alias("show_ready"),
        count_where(F.col("streamed_14d") == 1).alias("streamed_14d"))
    return out.where(F.col("activated") > 0)


def setup_rates(event_table: DataFrame, listing_table: DataFrame, activation_table: DataFrame,
                timeframe: str = "Overall", by: Sequence[str] = ("label",), **dims) -> DataFrame:
    """Completion rate, listings per show and step conversion, each from its own table.

    The three tables have different populations and dates, so each is sliced
    and summed on its own and the results are stacked as (source, metric) rows.
    Each table is aggregated once for all of its rates, so it is read (or
    computed) once.
    """
    def parts(df, metrics):
        cols = sorted({c for _, n, d in metrics for c in (n, d)})
        s = slice_by(df.where(F.col("timeframe") == timeframe), **dims)
        a = s.groupBy("timeframe", *by).agg(*[F.sum(c).cast("double").alias(c) for c in cols])
        rows = F.array(*[F.struct(F.lit(m).alias("metric_name"), F.col(n).alias("numerator"),
                                  F.col(d).alias("denominator")) for m, n, d in metrics])
        long = a.select("timeframe", *by, F.inline(rows))
        return long.withColumn("rate", ratio("numerator", "denominator"))

    out = parts(event_table, [("event_completion_rate", "published_events", "cta_clicks"),
                              ("listing_completion_rate", "listings_completed", "listings_started")])
    out = out.unionByName(parts(listing_table, [("listings_per_show", "total_listings", "event_count"),
                                                ("express_listing_share", "express_listings", "total_listings")]))
    return out.unionByName(parts(activation_table, [("activation_to_published", "published", "activated"),
                                                    ("activation_to_listing", "with_listing", "activated"),
                                                    ("activation_to_streamed_14d", "streamed_14d", "activated")]))


# Job forms --------------------------------------------------------------------

class _Rollups:
    def __init__(self, spark, tables_dir, as_of, since, grains: Sequence[str] = GRAINS, week_ages=None, stored=None):
        self.s = Store(spark, tables_dir, as_of, week_ages, stored)
        self.cal = calendar(self.s.t, self.s.cfg.as_of)
        self.since = since
        self.grains = grains

    def event(self):
        return event_rollup(self.s.rate_facts(), self.s.time_facts(), self.cal, self.since, self.grains)

    def listing(self):
        return listing_rollup(self.s.adoption(), self.s.time_facts(), self.cal, self.since, self.grains)

    def activation(self):
        return activation_rollup(snapshot_latest(self.s.t.seller_snapshot), self.s.first_show(),
                                 seller_lookup(self.s.t.seller_dim, DIMS), self.cal, self.since, grains=self.grains)


def _refresh(spark, df, name, target):
    return full_refresh(df, target or f"{storage_root(spark)}/{name}")


def event_metrics_rollup_job(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                             since: date | None = None, target: str | None = None,
                             week_ages: Sequence[int] | None = None, stored: str | None = None) -> DataFrame:
    """Full refresh of the show-setup rollup; returns it read back. See ``Store`` for the last two parameters."""
    return _refresh(spark, _Rollups(spark, tables_dir, as_of, since, week_ages=week_ages, stored=stored).event(), "event_metrics_rollup", target)


def listing_metrics_rollup_job(spark, tables_dir, as_of=None, since=None, target=None, week_ages=None, stored=None):
    """Full refresh of the listing rollup; returns it read back. See ``Store`` for the last two parameters."""
    return _refresh(spark, _Rollups(spark, tables_dir, as_of, since, week_ages=week_ages, stored=stored).listing(), "listing_metrics_rollup", target)


def activation_funnel_rollup_job(spark, tables_dir, as_of=None, since=None, target=None):
    """Full refresh of the activation funnel rollup; returns it read back."""
    return _refresh(spark, _Rollups(spark, tables_dir, as_of, since).activation(), "activation_funnel_rollup",
                    target)


def setup_rollup_rates_job(spark, tables_dir, as_of=None, since=None, timeframe: str = "Overall", **dims):
    """Setup rates of one grain, each from its own rollup.

    The rollups are built as plans for the requested grain only (a rate never
    needs the other grains), and each is aggregated once for all of its rates;
    nothing is written. The rates read only the count parts of the show-setup
    and listing tables: every key of their timing parts also has counts (both
    come from the same shows and items, the timings from a subset), so the
    timing facts and their as-of joins are not needed.
    """
    r = _Rollups(spark, tables_dir, as_of, since, grains=(timeframe,))
    event = event_counts_rollup(r.s.rate_facts(), r.cal, since, r.grains)
    listing = listing_counts_rollup(r.s.adoption(), r.cal, since, r.grains)
    return setup_rates(event, listing, r.activation(), timeframe, **dims)
