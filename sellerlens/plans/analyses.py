"""Worked analyses over the metric store: completion rates, gap percentiles, adoption shares.

Rates are ratios of summed components with two decimal places; seller
dimensions keep their NULLs as groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.functions.dates import monday_week
from sellerlens.functions.ratios import pct, quantile, round_half_up
from sellerlens.plans.store import Store


def _since(df: DataFrame, as_of: date | None, back: int | None) -> DataFrame:
    if as_of is None or back is None:
        return df
    return df.where(F.col("dt") >= F.lit(as_of - timedelta(days=back)))


def rate_by(rate_facts: DataFrame, by: Sequence, as_of: date | None = None, back: int | None = None) -> DataFrame:
    """Completion components and rate (100 * numerator / denominator, 2 places) per group.

    Not clamped: a rate may exceed 100.
    """
    f = _since(rate_facts, as_of, back)
    a = f.groupBy(*by).agg(F.sum("numerator").alias("numerator"), F.sum("denominator").alias("denominator"))
    return a.withColumn("rate", pct("numerator", "denominator", 2))


def rate_by_day(rate_facts: DataFrame) -> DataFrame:
    return rate_by(rate_facts, ["dt", "metric_name"])


def rate_by_week(rate_facts: DataFrame) -> DataFrame:
    """Per Monday-start calendar week (not retail week) and metric."""
    return rate_by(rate_facts.withColumn("week_monday", monday_week("dt")), ["week_monday", "metric_name"])


def rate_by_segment(rate_facts: DataFrame, as_of: date, back: int = 30) -> DataFrame:
    return rate_by(rate_facts, ["metric_name", "geography", "gmv_tier"], as_of, back)


def rates_side_by_side(rate_facts: DataFrame, as_of: date, back: int = 30, by: str = "seller_tenure") -> DataFrame:
    """Show and listing completion rates as two columns per ``by`` (one pivot pass)."""
    f = _since(rate_facts, as_of, back)
    w = (f.groupBy(by).pivot("metric_name", ["event_completion", "listing_completion"])
         .agg(F.sum("numerator").alias("n"), F.sum("denominator").alias("d")))
    return w.select(by, pct("event_completion_n", "event_completion_d", 2).alias("event_rate"),
                    pct("listing_completion_n", "listing_completion_d", 2).alias("listing_rate"))


def time_by(time_facts: DataFrame, by: Sequence[str], qs=(0.5, 0.75, 0.9), metric: str | None = None,
            as_of: date | None = None, back: int | None = None, counts=("total_rows", "matched_rows"),
            mean: bool = True) -> DataFrame:
    """Matched completion gaps per group: row counts, percentiles and the mean (2 places).

    Negative gaps are kept.
    """
    f = _since(time_facts.where(F.col("gap_minutes").isNotNull()), as_of, back)
    if metric is not None:
        f = f.where(F.col("metric_name") == metric)
    g = F.col("gap_minutes")
    aggs = [F.count("*").alias(c) for c in counts]
    aggs += [round_half_up(quantile(g, q), 2).alias(f"p{int(q * 100)}") for q in qs]
    if mean:
        aggs.append(round_half_up(F.avg(g), 2).alias("mean_minutes"))
    return f.groupBy(*by).agg(*aggs)


def adoption_by_event(adoption: DataFrame) -> DataFrame:
    """Express and case-break shares of listings per day, show and seller."""
    return adoption.select("dt", "event_id", "seller_id", "total_listings",
                           pct("express_listings", "total_listings", 2).alias("express_pct"),
                           pct("case_break_listings", "total_listings", 2).alias("case_break_pct"))


def adoption_by_day(adoption: DataFrame) -> DataFrame:
    """Per day: listing totals and both shares."""
    a = adoption.groupBy("dt").agg(*[F.sum(c).cast("long").alias(c) for c in
                                     ("total_listings", "express_listings", "case_break_listings")])
    return a.withColumns({"express_pct": pct("express_listings", "total_listings", 2),
                          "case_break_pct": pct("case_break_listings", "total_listings", 2)})


# Job forms --------------------------------------------------------------------

def rate_by_day_job(spark: SparkSession, tables_dir: str, as_of: date | None = None, stored=None) -> DataFrame:
    return rate_by_day(Store(spark, tables_dir, as_of, stored=stored).rate_facts())


def rate_by_week_job(spark, tables_dir, as_of=None, stored=None):
    return rate_by_week(Store(spark, tables_dir, as_of, stored=stored).rate_facts())


def rate_by_segment_job(spark, tables_dir, as_of=None, stored=None):
    s = Store(spark, tables_dir, as_of, stored=stored)
    return rate_by_segment(s.rate_facts(), s.cfg.as_of)


def rates_side_by_side_job(spark, tables_dir, as_of=None, stored=None):
    s = Store(spark, tables_dir, as_of, stored=stored)
    return rates_side_by_side(s.rate_facts(), s.cfg.as_of)


def time_by_day_job(spark, tables_dir, as_of=None, stored=None):
    return time_by(Store(spark, tables_dir, as_of, stored=stored).time_facts(), ["dt", "metric_name"])


def time_by_express_job(spark, tables_dir, as_of=None, stored=None):
    return time_by(Store(spark, tables_dir, as_of, stored=stored).time_facts(), ["dt", "is_express"], qs=(0.5, 0.9),
                   metric="listing_completion_time", counts=("n",), mean=False)


def time_by_segment_job(spark, tables_dir, as_of=None, stored=None):
    s = Store(spark, tables_dir, as_of, stored=stored)
    return time_by(s.time_facts(), ["metric_name", "seller_tenure", "geography"], qs=(0.5, 0.9),
                   as_of=s.cfg.as_of, back=30, counts=("n",), mean=False)


def adoption_by_event_job(spark, tables_dir, as_of=None, stored=None):
    return adoption_by_event(Store(spark, tables_dir, as_of, stored=stored).adoption())


def adoption_by_day_job(spark, tables_dir, as_of=None, stored=None):
    return adoption_by_day(Store(spark, tables_dir, as_of, stored=stored).adoption())
