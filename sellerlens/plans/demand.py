"""The viewer demand funnel: weekly sums and per-week averages by audience segment.

From one row per retail week and audience segment, on complete weeks only,
four parts are stacked: weekly sums for this and last retail year, per-week
averages by retail quarter and by retail year, and per-week averages over a
trailing four weeks (ages -5 to -2) split by year age. Overall bidding views
are summed, never averaged. The quarter and year holding the last complete
week carry a ``TW`` / ``YTW`` suffix.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.functions.dates import quarter_label, week_label
from sellerlens.plans.common import context
from sellerlens.sources.calendar import calendar, retail_period, weeks

AUDIENCE = ("vertical", "category", "traffic_group", "traffic_source", "viewer_type", "buyer_type",
            "buyer_segment")
# Funnel measures: output name and the weekly column summed into it.
FUNNEL_MEASURES = {
    "views": "views",
    "quality_views": "quality_views",
    "bidding_views": "bidding_views",
    "buying_views": "buying_views",
    "items_bought": "items_bought",
    "gmv": "gmv",
}


def demand_rollup(demand: DataFrame, week_cal: DataFrame, as_of: date,
                  audience: Sequence[str] = AUDIENCE) -> DataFrame:
    """Weekly sums and per-week averages of the viewer funnel by audience segment.

    ``week_cal`` is one row per retail week with its ages (bounded by the
    calendar range, so it is broadcast). Each weekly row is labelled with
    every part it belongs to and one aggregation computes all parts.
    """
    last_week = retail_period(retail_period(as_of)["week_start"] - timedelta(days=7))
    cur = retail_period(as_of)
    last_q_age = (last_week["retail_year"] * 4 + last_week["retail_quarter"]) - (cur["retail_year"] * 4 + cur["retail_quarter"])
    last_y_age = last_week["retail_year"] - cur["retail_year"]
    wk = F.broadcast(week_cal.select("retail_year", "retail_week", "retail_quarter", "week_age", "quarter_age",
                                     "year_age"))
    base = demand.join(wk, ["retail_year", "retail_week"], "inner").where(F.col("week_age") <= -1)
    year_str = F.col("retail_year").cast("string")
    parts = [
        F.when(F.col("year_age").isin(0, -1),
               F.struct(week_label("retail_year", "retail_week").alias("label"),
                        F.lit("Retail Week").alias("timeframe"), F.lit(False).alias("avg"))),
        F.when(F.col("year_age").isin(0, -1),
               F.struct(F.concat(quarter_label("retail_year", "retail_quarter"),
                                 F.when(F.col("quarter_age") == last_q_age, "TW").otherwise("")).alias("label"),
                        F.lit("Retail Quarter").alias("timeframe"), F.lit(True).alias("avg"))),
        F.when(F.col("year_age") >= -1,
               F.struct(F.concat(year_str, F.when(F.col("year_age") == last_y_age, "YTW").otherwise("")).alias("label"),
                        F.lit("Retail Year").alias("timeframe"), F.lit(True).alias("avg"))),
        F.when(F.col("week_age").between(-5, -2),
               F.struct(F.lit("T4W").alias("label"), F.lit("Retail Week").alias("timeframe"),
                        F.lit(True).alias("avg"))),
    ]
    labelled = (base.withColumn("__p", F.explode(F.filter(F.array(*parts), lambda x: x.isNotNull())))
                .select("*", "__p.label", "__p.timeframe", F.col("__p.avg").alias("__avg")).drop("__p"))
    keys = ["label", "timeframe", *audience, "year_age", "site_id"]
    agg = labelled.groupBy(*keys, "__avg").agg(
        *[F.sum(c).alias(n) for n, c in FUNNEL_MEASURES.items()],
        F.sum("overall_bidding_views").alias("overall_bidding_views"),
        F.count_distinct("retail_week").alias("__weeks"))
    per_week = {n: F.when(F.col("__avg"), F.try_divide(F.col(n).cast("double"), F.col("__weeks")))
                .otherwise(F.col(n).cast("double")).alias(n) for n in FUNNEL_MEASURES}
    return agg.select(*keys, *per_week.values(), F.col("overall_bidding_views").cast("long"))


def demand_funnel_rollup_job(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """The demand funnel table from the weekly demand facts."""
    t, cfg = context(spark, tables_dir, as_of)
    return demand_rollup(t.demand_weekly, weeks(calendar(t, cfg.as_of)), cfg.as_of)
