"""Registration: funnel, approval timing, cohort trends and the multi-grain funnel table.

The point-in-time reports read the snapshot dated ``as_of``; the funnel
rollup fixes each seller's cohort by account-creation date and takes its
progress from the newest snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.config import DIMS
from sellerlens.functions.dates import period_start
from sellerlens.functions.ratios import count_where, pct, quantile, ratio
from sellerlens.operators.filters import slice_by
from sellerlens.operators.grains import GRAINS, grains_for, rollup_grains
from sellerlens.operators.joins import seller_lookup, with_dims
from sellerlens.plans.common import context
from sellerlens.session import storage_root
from sellerlens.sources.calendar import calendar
from sellerlens.sources.sinks import full_refresh
from sellerlens.sources.snapshot import snapshot_latest, snapshot_on
from sellerlens.sources.tables import TableSet


def _nn(c):
    return F.col(c).isNotNull()


def funnel(snap: DataFrame) -> DataFrame:
    """Entered, account created, application submitted, activated, and step rates."""
    a = snap.agg(F.count("*").alias("total_in_funnel"),
                 count_where(_nn("account_created_ts")).alias("n_acct_created"),
                 count_where(_nn("streaming_app_submitted_ts")).alias("n_app_submitted"),
                 count_where(F.col("activated_studio") == 1).alias("n_activated"))
    return a.select(
        "total_in_funnel", "n_acct_created",
        pct("n_acct_created", "total_in_funnel", 1).alias("acct_creation_rate_pct"),
        "n_app_submitted", pct("n_app_submitted", "n_acct_created", 1).alias("submit_rate_pct"),
        "n_activated", pct("n_activated", "n_app_submitted", 1).alias("activation_vs_submitted_pct"),
        pct("n_activated", "n_acct_created", 1).alias("activation_vs_created_pct"))


def approval_time(snap: DataFrame) -> DataFrame:
    """Approval time among submitted, approved sellers, and approvals after a denial."""
    s = snap.where(_nn("streaming_app_submitted_ts") & _nn("minutes_submitted_to_activated"))
    m = F.col("minutes_submitted_to_activated")
    a = s.agg(F.count("*").alias("n_approved"), quantile(m, 0.5).alias("p50"), quantile(m, 0.9).alias("p90"),
              count_where((F.col("was_initially_denied") == 1) & (F.col("activated_studio") == 1))
              .alias("n_denied_then_approved"))
    return a.select("n_approved", pct("p50", F.lit(1), 1, scale=1).alias("p50_minutes"),
                    pct("p90", F.lit(1), 1, scale=1).alias("p90_minutes"),
                    pct("p50", F.lit(60), 2, scale=1).alias("p50_hours"),
                    "n_denied_then_approved",
                    pct("n_denied_then_approved", "n_approved", 1).alias("reapproval_pct"))


# Registration phases: name, unit, and the snapshot column with its divisor.
PHASES = (
    ("entry_to_account", "minutes", "minutes_entry_to_account_created", 1),
    ("account_to_submitted", "hours", "minutes_account_created_to_submitted", 60),
    ("submitted_to_activated", "minutes", "minutes_submitted_to_activated", 1),
    ("activated_to_first_show", "days", "minutes_activated_to_first_show", 1440),
)


def phase_timing(snap: DataFrame) -> DataFrame:
    """Median and p90 of each registration phase, one row per phase, also when the snapshot is empty."""
    aggs = []
    for p, _, c, div in PHASES:
        v = F.col(c) / F.lit(div)
        aggs += [F.count(v).alias(f"{p}_n"), quantile(v, 0.5).alias(f"{p}_p50"), quantile(v, 0.9).alias(f"{p}_p90")]
    rows = F.array(*[F.struct(F.lit(p).alias("phase"), F.lit(u).alias("unit"),
                              *[F.col(f"{p}_{k}").alias(k) for k in ("n", "p50", "p90")]) for p, u, _, _ in PHASES])
    a = snap.agg(*aggs).select(F.inline(rows))
    return a.select("phase", "unit", "n", pct("p50", F.lit(1), 1, scale=1).alias("p50"),
                    pct("p90", F.lit(1), 1, scale=1).alias("p90"))


def manual_review_rate(applications: DataFrame, programs: Sequence[str] = ("LIVE_OPEN",)) -> DataFrame:
    """Applicants of each program who entered the manual review queue, over all its applicants.

    One pass: per seller, the set of programs applied to (a handful of values)
    and whether any queue entry was manual; then one small aggregate per program.
    """
    manual_row = (F.col("step") == "QUEUED") & (F.upper(F.trim(F.col("queue_type"))) == "MANUAL")
    per_seller = applications.groupBy("seller_id").agg(
        F.collect_set("program").alias("programs"), F.max(F.coalesce(manual_row, F.lit(False))).alias("manual"))
    wanted = F.array(*[F.lit(p) for p in programs])
    exploded = per_seller.select(F.explode(F.array_intersect("programs", wanted)).alias("program"), "manual")
    agg = exploded.groupBy("program").agg(F.count("*").alias("applicants"), count_where(F.col("manual")).alias("manual"))
    spark = applications.sparkSession
    asked = spark.createDataFrame([(p,) for p in programs], "program string")
    out = asked.join(agg, "program", "left").fillna(0, subset=["applicants", "manual"])
    return out.select("program", "applicants", "manual", pct("manual", "applicants", 1).alias("manual_review_pct"))


def cohort_trend(snap: DataFrame, grain: str = "day") -> DataFrame:
    """Per application-submission ``grain`` (day, week or month, dated by its first day):
    submitted, activated, rate and median timings."""
    s = snap.where(_nn("streaming_app_submitted_ts"))
    a = s.groupBy(period_start("streaming_app_submitted_ts", grain).alias("submit_dt")).agg(
        F.count("*").alias("submitted"), count_where(F.col("activated_studio") == 1).alias("activated"),
        quantile("minutes_submitted_to_activated", 0.5).alias("m1"),
        quantile(F.col("minutes_activated_to_first_show") / 1440, 0.5).alias("m2"))
    return a.select("submit_dt", "submitted", "activated", pct("activated", "submitted", 1).alias("activation_pct"),
                    pct("m1", F.lit(1), 1, scale=1).alias("med_approval_minutes"),
                    pct("m2", F.lit(1), 1, scale=1).alias("med_days_to_first_show"))


def seller_status(snap: DataFrame) -> DataFrame:
    """Per seller: milestones, approval minutes, contact permissions and onboarding status.

    A submitted seller whose activation flag is NULL falls through to
    'Account Not Created', as the status rules are written.
    """
    status = (F.when(F.col("activated_studio") == 1, "LPG Granted")
              .when(_nn("streaming_app_submitted_ts") & (F.col("activated_studio") == 0), "Pending Review")
              .when(_nn("account_created_ts") & F.col("streaming_app_submitted_ts").isNull(), "App Not Submitted")
              .otherwise("Account Not Created"))
    return snap.select(
        "seller_id", "seller_name", "seller_category_name", "account_created_ts", "streaming_app_submitted_ts",
        "activated_studio", "was_initially_denied",
        pct("minutes_submitted_to_activated", F.lit(1), 1, scale=1).alias("approval_time_min"),
        "ok_to_email", "ok_to_call", status.alias("onboarding_status"),
    ).orderBy(F.desc_nulls_last("streaming_app_submitted_ts"), "seller_id")


FUNNEL_STEPS = ("accounts", "activated", "first_event", "first_listing", "first_broadcast")


def funnel_rollup(latest: DataFrame, lookup: DataFrame, cal: DataFrame, dims: Sequence[str] = DIMS,
                  grains: Sequence[str] = GRAINS) -> DataFrame:
    """By account-creation cohort grain and seller dimensions: the registration funnel.

    ``latest`` is the newest snapshot, one row per seller. Steps after
    activation count activated sellers only; the shipping-policy and tutorial
    steps have no source and are 0.
    """
    base = with_dims(latest.select("seller_id", "account_created_ts", "activated_studio", "first_event_created_ts",
                                   "first_listing_created_ts", "n_first_show")
                     .withColumn("cohort_dt", F.to_date("account_created_ts")),
                     lookup, attrs=dims, unknown="Unknown")
    act = F.col("activated_studio") == 1
    # One row per seller, so distinct sellers are conditional row counts: no
    # distinct-aggregate expansion is needed.
    measures = [
        F.count("*").alias("accounts"),
        count_where(act).alias("activated"),
        count_where(act & _nn("first_event_created_ts")).alias("first_event"),
        count_where(act & _nn("first_listing_created_ts")).alias("first_listing"),
        count_where(act & (F.col("n_first_show") == 1)).alias("first_broadcast"),
    ]
    out = rollup_grains(base, "cohort_dt", cal, dims, measures, grains)
    return out.withColumns({"shipping_policy": F.lit(0).cast("long"), "tutorial": F.lit(0).cast("long")})


def rollup_rates(rollup: DataFrame, timeframe: str = "Overall", **dims) -> DataFrame:
    """Five funnel fractions per label over any slice of the funnel rollup (unrounded)."""
    s = slice_by(rollup.where(F.col("timeframe") == timeframe), **dims)
    a = s.groupBy("timeframe", "label").agg(*[F.sum(c).alias(c) for c in FUNNEL_STEPS])
    return a.select("timeframe", "label",
                    ratio("activated", "accounts").alias("activation_rate"),
                    ratio("first_event", "activated").alias("event_rate"),
                    ratio("first_listing", "activated").alias("listing_rate"),
                    ratio("first_broadcast", "activated").alias("broadcast_rate"),
                    ratio("first_broadcast", "accounts").alias("broadcast_of_accounts"))


# Funnel edges checked for monotonicity, in reporting order: (later, earlier).
FUNNEL_EDGES = (("activated", "accounts"), ("first_event", "activated"),
                ("first_listing", "activated"), ("first_broadcast", "activated"))


def monotonicity_check(rollup: DataFrame, dims: Sequence[str] = DIMS,
                       edges=FUNNEL_EDGES) -> DataFrame:
    """Rows where a funnel step exceeds the step it depends on, naming the first failing edge."""
    violation = None
    for later, earlier in edges:
        cond = F.col(later) > F.col(earlier)
        name = f"{later}>{earlier}"
        violation = F.when(cond, name) if violation is None else violation.when(cond, name)
    return (rollup.select("timeframe", "label", *dims, violation.alias("violation"))
            .where(F.col("violation").isNotNull()))


# Job forms --------------------------------------------------------------------

def _snap_job(fn):
    def job(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
        t, cfg = context(spark, tables_dir, as_of)
        return fn(snapshot_on(t.seller_snapshot, cfg.as_of))
    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = f"{fn.__doc__}\n\nJob form: reads the snapshot dated ``as_of`` from ``tables_dir``."
    return job


funnel_job = _snap_job(funnel)
approval_time_job = _snap_job(approval_time)
phase_timing_job = _snap_job(phase_timing)
cohort_trend_job = _snap_job(cohort_trend)
seller_status_job = _snap_job(seller_status)


def manual_review_rate_job(spark: SparkSession, tables_dir: str, programs: Sequence[str] = ("LIVE_OPEN",)) -> DataFrame:
    """Manual-review share of each program's applicants, from the application steps."""
    return manual_review_rate(TableSet(spark, tables_dir).seller_applications, programs)


def funnel_rollup_plan(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                       grains: Sequence[str] = GRAINS) -> DataFrame:
    """The funnel rollup as a lazy plan over the input tables (no write)."""
    t, cfg = context(spark, tables_dir, as_of)
    latest = snapshot_latest(t.seller_snapshot).dropDuplicates(["seller_id"])
    return funnel_rollup(latest, seller_lookup(t.seller_dim, DIMS), calendar(t, cfg.as_of), grains=grains)


def funnel_rollup_job(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                      target: str | None = None) -> DataFrame:
    """Full refresh of the registration funnel table; returns the table read back."""
    target = target or f"{storage_root(spark)}/registration_funnel_rollup"
    return full_refresh(funnel_rollup_plan(spark, tables_dir, as_of), target)


def rollup_rates_job(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                     timeframe: str = "Overall", **dims) -> DataFrame:
    """Funnel fractions of one timeframe; only that grain of the rollup is built."""
    return rollup_rates(funnel_rollup_plan(spark, tables_dir, as_of, grains_for(timeframe)), timeframe, **dims)


def monotonicity_check_job(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    return monotonicity_check(funnel_rollup_plan(spark, tables_dir, as_of))
