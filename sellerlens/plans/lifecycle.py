"""Where each seller stands: milestones from account to first shipment, weekly retention, and who is likely to start."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlens.functions.columns import within_days
from sellerlens.functions.dates import days_between
from sellerlens.functions.ratios import pct
from sellerlens.operators.filters import period_bounds
from sellerlens.operators.joins import seller_lookup
from sellerlens.plans.common import context
from sellerlens.plans.store import published_events
from sellerlens.session import storage_root
from sellerlens.sources.sinks import full_refresh
from sellerlens.sources.snapshot import snapshot_latest

# Milestones in order: the column that dates each, and the name of its stage.
MILESTONES = {"created_ts": "created", "submitted_ts": "submitted", "activated_ts": "activated", "published_ts": "published",
              "streamed_dt": "streamed", "sold_dt": "sold", "shipped_ts": "shipped"}

# What is known of a seller on the day of activation.
FORECAST_TRAITS = ("geography", "launch_phase", "category", "onboarding_method", "seller_background", "lead_source")
# The overall share counts as much as this many sellers of a segment.
PRIOR_SELLERS = 50


def real_broadcasts(show_activity: DataFrame) -> DataFrame:
    """Broadcasts that weren't deleted and lasted; a NULL duration doesn't count."""
    return show_activity.where((F.col("is_deleted") == 0) & (F.col("duration_min") > 0))


def seller_lifecycle(latest: DataFrame, published: DataFrame, show_activity: DataFrame, show_metrics: DataFrame, as_of: date) -> DataFrame:
    """One row per seller of the snapshot: when each milestone was reached, the last one in order, and the days since.

    All sources are reduced in one aggregation by seller, so repeated rows change
    nothing and a busy seller's rows are combined before they move. Milestones may
    be missing or out of order in time.
    """
    account = latest.select("seller_id", F.lit(True).alias("listed"), F.col("account_created_ts").alias("created_ts"),
                            F.col("streaming_app_submitted_ts").alias("submitted_ts"), F.col("studio_activated_ts").alias("activated_ts"),
                            F.col("first_show_first_fulfillment_ts").alias("shipped_ts"), "ok_to_email", "ok_to_call")
    sources = (published.select("seller_id", F.col("creation_time").alias("published_ts")),
               real_broadcasts(show_activity).select("seller_id", F.col("cal_dt").alias("streamed_dt")),
               show_metrics.where(F.col("items_sold_during") > 0).select("seller_id", F.col("event_dt").alias("sold_dt")))
    rows = account
    for source in sources:
        rows = rows.unionByName(source, allowMissingColumns=True)
    flags = ("ok_to_email", "ok_to_call")
    sellers = rows.groupBy("seller_id").agg(
        F.max("listed").alias("listed"), *[F.min(m).alias(m) for m in MILESTONES], *[F.max(f).alias(f) for f in flags]).where("listed")
    reached = [(F.col(m).isNotNull(), name, F.to_date(m)) for m, name in reversed(MILESTONES.items())]
    stage = F.coalesce(*[F.when(done, F.struct(F.lit(name).alias("stage"), day.alias("stage_dt"))) for done, name, day in reached])
    return sellers.withColumn("last", stage).select(
        "seller_id", *MILESTONES, "last.stage", "last.stage_dt", days_between("last.stage_dt", F.lit(as_of)).alias("days_in_stage"), *flags)


def streaming_retention(show_activity: DataFrame, last_week: date) -> DataFrame:
    """Per cohort of first broadcast and later week: how many of the cohort streamed.

    Weeks run from Sunday up to the one that starts on ``last_week``. Every later week has a
    row, also where nobody streamed.
    """
    shows = real_broadcasts(show_activity).where(F.col("cal_dt") < F.lit(last_week + timedelta(days=7)))
    weeks = shows.select("seller_id", F.date_sub("cal_dt", F.dayofweek("cal_dt") - 1).alias("week")).distinct()
    since = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("seller_id")))
    since = since.withColumn("weeks_since", F.expr("cast(datediff(week, cohort_week) div 7 as int)"))
    active = since.groupBy("cohort_week", "weeks_since").agg(F.count("*").alias("active"))
    cohorts = active.where("weeks_since = 0").select(
        "cohort_week", F.col("active").alias("cohort_size"),
        F.explode(F.sequence(F.lit(0), F.expr(f"cast(datediff(date'{last_week}', cohort_week) div 7 as int)"))).alias("weeks_since"))
    found = cohorts.join(active, ["cohort_week", "weeks_since"], "left").fillna(0, subset=["active"])
    return found.select("cohort_week", "weeks_since", "cohort_size", "active", pct("active", "cohort_size").alias("retained_pct"))


def first_show_forecast(latest: DataFrame, traits: DataFrame, names: tuple[str, ...] = FORECAST_TRAITS) -> DataFrame:
    """Each activated seller's chance to stream within 14 days of activation, from how similar sellers did.

    For every trait, the sellers who share it give a share, drawn towards the
    overall one where they are few; the score is the mean of these shares. The
    seller's own outcome is taken out of every count first. Only traits known on the day of
    activation count. ``streamed_14d`` is NULL while those 14 days aren't over.
    """
    activated = F.to_date("studio_activated_ts")
    known = days_between(activated, "report_dt") >= 14
    sellers = latest.where("studio_activated_ts is not null").select(
        "seller_id", activated.alias("activated_dt"),
        F.when(known, within_days(activated, "first_show_date", 14)).alias("streamed_14d")).dropDuplicates(["seller_id"])
    rows = sellers.join(traits, "seller_id", "left").fillna("Unknown", subset=list(names))
    rows = rows.unpivot(["seller_id", "activated_dt", "streamed_14d"], list(names), "trait", "value")
    counts = [F.count("streamed_14d").alias("n"), F.coalesce(F.sum("streamed_14d"), F.lit(0)).alias("x")]
    alike = rows.groupBy("trait", "value").agg(*counts)
    everyone = sellers.agg(*[c.alias(f"all_{n}") for n, c in zip("nx", counts)])

    def others(count: str, own: Column) -> Column:
        return F.col(count) - own

    own_n, own_x = F.col("streamed_14d").isNotNull().cast("int"), F.coalesce("streamed_14d", F.lit(0))
    # One more success and failure keep the chance above 0 and below 1.
    overall = (others("all_x", own_x) + 1) / (others("all_n", own_n) + 2)
    share = (others("x", own_x) + PRIOR_SELLERS * overall) / (others("n", own_n) + PRIOR_SELLERS)
    # The sums over all sellers are a single row.
    scored = rows.join(alike, ["trait", "value"]).crossJoin(F.broadcast(everyone)).withColumn("share", share)
    return scored.groupBy("seller_id", "activated_dt", "streamed_14d").agg(F.round(F.avg("share"), 9).alias("score"))


def seller_lifecycle_job(spark: SparkSession, tables_dir: str, as_of: date | None = None, target: str | None = None) -> DataFrame:
    """Full refresh of the lifecycle table; returns it read back."""
    t, cfg = context(spark, tables_dir, as_of)
    found = seller_lifecycle(snapshot_latest(t.seller_snapshot), published_events(t.live_events), t.show_activity, t.show_metrics, cfg.as_of)
    return full_refresh(found, target or f"{storage_root(spark)}/seller_lifecycle")


def streaming_retention_job(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Weekly streaming cohorts over the retail weeks that ended before ``as_of``."""
    t, cfg = context(spark, tables_dir, as_of)
    return streaming_retention(t.show_activity, period_bounds("week", cfg.as_of, lag=1)[0])


def first_show_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the activated sellers of the newest snapshot."""
    t, _ = context(spark, tables_dir)
    return first_show_forecast(snapshot_latest(t.seller_snapshot), seller_lookup(t.seller_dim, FORECAST_TRAITS, clean_text=True))
