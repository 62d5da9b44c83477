"""Executive summary: seller outcome rates from the snapshot dated ``as_of``.

Each report is one global (or per-cohort) aggregate over the day's snapshot
partition; percentages have one decimal place and GMV per hour two.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.functions.dates import days_between, period_start
from sellerlens.functions.ratios import count_where, pct, quantile
from sellerlens.plans.common import context
from sellerlens.sources.snapshot import snapshot_on

OUTCOMES = {
    "first_show": "n_first_show",
    "sales": "n_show_w_sales",
    "fulfilled": "n_order_fulfilled",
    "all_fulfilled": "n_all_fulfilled",
}


def _is1(c: str):
    return F.col(c) == 1


def outcome_rates(snap: DataFrame) -> DataFrame:
    """Count and share of all sellers reaching each outcome (no maturity filter)."""
    counts = [F.count("*").alias("total_sellers")] + [
        count_where(_is1(c)).alias(f"{k}_sellers") for k, c in OUTCOMES.items()]
    agg = snap.agg(*counts)
    cols = [F.col("total_sellers")]
    for k in OUTCOMES:
        cols += [F.col(f"{k}_sellers"), pct(f"{k}_sellers", "total_sellers", 1).alias(f"{k}_pct")]
    return agg.select(*cols)


def gmv_per_hour(snap: DataFrame) -> DataFrame:
    """GMV, streaming hours and GMV per hour of sellers who have streamed."""
    s = snap.where(F.col("total_streaming_min") > 0)
    agg = s.agg(F.count("*").alias("streamers"), F.sum("total_gmv").alias("gmv"),
                F.sum("total_streaming_min").alias("mins"))
    return agg.select(
        "streamers",
        F.col("gmv").cast("double").alias("total_gmv"),
        (F.col("mins") / 60).alias("streaming_hours"),
        pct("gmv", "mins", 2, scale=60).alias("gmv_per_hour"))


def repeat_rate(snap: DataFrame, days: int = 14) -> DataFrame:
    """Sellers with a first show whose second show came within ``days``."""
    agg = snap.agg(count_where(_is1("n_first_show")).alias("base"),
                   count_where(_is1("n_first_show") & (F.col("days_to_second_show") <= days)).alias("repeaters"))
    return agg.select("base", "repeaters", pct("repeaters", "base", 1).alias("repeat_pct"))


def fulfillment_rate(snap: DataFrame) -> DataFrame:
    """Sellers with a fulfilled order over sellers with sales."""
    agg = snap.agg(count_where(_is1("n_show_w_sales")).alias("with_sales"),
                   count_where(_is1("n_order_fulfilled")).alias("fulfilled"))
    return agg.select("with_sales", "fulfilled", pct("fulfilled", "with_sales", 1).alias("fulfillment_pct"))


def retention(snap: DataFrame, lo: int = 8, hi: int = 21) -> DataFrame:
    """Sellers whose last show is ``lo``..``hi`` days after their first.

    Only the last show is tested, so a seller still streaming after ``hi``
    days does not count as retained.
    """
    gap = days_between("first_show_date", "last_show_date")
    agg = snap.agg(count_where(_is1("n_first_show")).alias("base"),
                   count_where(_is1("n_first_show") & gap.between(lo, hi)).alias("retained"))
    return agg.select("base", "retained", pct("retained", "base", 1).alias("retention_pct"))


def velocity(snap: DataFrame) -> DataFrame:
    """Sellers, median and p90 of days from account creation to first show."""
    s = snap.where(F.col("account_created_ts").isNotNull() & F.col("first_show_date").isNotNull())
    d = days_between(F.to_date("account_created_ts"), F.col("first_show_date"))
    return s.agg(F.count("*").alias("sellers"),
                 quantile(d, 0.5).cast("int").alias("p50_days"),
                 quantile(d, 0.9).cast("int").alias("p90_days"))


def support_contact_rate(snap: DataFrame) -> DataFrame:
    """Count and share of all sellers who contacted support."""
    agg = snap.agg(F.count("*").alias("total_sellers"),
                   count_where(_is1("contacted_support")).alias("contacted"))
    return agg.select("total_sellers", "contacted", pct("contacted", "total_sellers", 1).alias("contact_pct"))


def cohort_trend(snap: DataFrame, grain: str = "day") -> DataFrame:
    """Per account-creation ``grain`` (day, week or month, dated by its first day): cohort size, outcome rates, GMV per hour and repeat rate.

    GMV per hour here covers every cohort row, streamed or not.
    """
    g = snap.groupBy(period_start("account_created_ts", grain).alias("cohort_dt")).agg(
        F.count("*").alias("cohort_size"),
        *[count_where(_is1(c)).alias(k) for k, c in OUTCOMES.items()],
        F.sum("total_gmv").alias("gmv"), F.sum("total_streaming_min").alias("mins"),
        count_where(_is1("n_first_show") & (F.col("days_to_second_show") <= 14)).alias("repeaters"))
    return g.select(
        "cohort_dt", "cohort_size",
        *[pct(k, "cohort_size", 1).alias(f"{k}_pct") for k in OUTCOMES],
        pct("gmv", "mins", 2, scale=60).alias("gmv_per_hour"),
        pct("repeaters", "first_show", 1).alias("repeat_pct"),
    ).orderBy("cohort_dt")


def _job(fn):
    def job(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
        t, cfg = context(spark, tables_dir, as_of)
        return fn(snapshot_on(t.seller_snapshot, cfg.as_of))
    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = f"{fn.__doc__}\n\nJob form: reads the snapshot dated ``as_of`` from ``tables_dir``."
    return job


outcome_rates_job = _job(outcome_rates)
gmv_per_hour_job = _job(gmv_per_hour)
repeat_rate_job = _job(repeat_rate)
fulfillment_rate_job = _job(fulfillment_rate)
retention_job = _job(retention)
velocity_job = _job(velocity)
support_contact_rate_job = _job(support_contact_rate)
cohort_trend_job = _job(cohort_trend)
