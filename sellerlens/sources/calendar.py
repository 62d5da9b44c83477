"""The retail calendar.

Retail weeks run Sunday to Saturday and belong to the calendar year of their
Saturday; week 1 is the week holding the year's first Saturday. Quarters are
13 weeks, with a 53rd week falling in the fourth. Months are calendar months.
Ages count periods from the one containing ``as_of``: 0 is current, -1 the
last complete one.

The calendar is one row per day, so its size is bounded by the date range and
it is safe to broadcast into any join.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.functions.dates import week_label


def retail_period(d: date) -> dict:
    """Retail week bounds, year, week and quarter of one date (plain Python)."""
    week_end = d + timedelta(days=(5 - d.weekday()) % 7)  # Saturday on or after d
    week_start = week_end - timedelta(days=6)
    year = week_end.year
    week = (week_end.timetuple().tm_yday - 1) // 7 + 1
    quarter = min(4, (week - 1) // 13 + 1)
    return {"week_start": week_start, "week_end": week_end, "retail_year": year,
            "retail_week": week, "retail_quarter": quarter}


def with_ages(cal: DataFrame, as_of: date) -> DataFrame:
    """Replace the four age columns with ages measured from ``as_of``."""
    p = retail_period(as_of)
    return cal.withColumns({
        "day_age": F.datediff(F.col("cal_dt"), F.lit(as_of)),
        "week_age": (F.datediff(F.col("week_start"), F.lit(p["week_start"])) / 7).cast("int"),
        "quarter_age": ((F.col("retail_year") * 4 + F.col("retail_quarter"))
                        - (p["retail_year"] * 4 + p["retail_quarter"])).cast("int"),
        "year_age": (F.col("retail_year") - p["retail_year"]).cast("int"),
    })


def retail_calendar(spark: SparkSession, start: date, end: date, as_of: date) -> DataFrame:
    """One row per date from ``start`` to ``end`` with retail periods and ages."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("cal_dt"))
    week_end = F.next_day(F.date_sub(F.col("cal_dt"), 1), "Sat")
    cal = (days
           .withColumn("week_end", week_end)
           .withColumn("week_start", F.date_sub(F.col("week_end"), 6))
           .withColumn("retail_year", F.year("week_end"))
           .withColumn("retail_week", ((F.dayofyear("week_end") - 1) / 7).cast("int") + 1)
           .withColumn("retail_quarter", F.least(F.lit(4), ((F.col("retail_week") - 1) / 13).cast("int") + 1))
           .withColumn("month_id", (F.year("cal_dt") * 100 + F.month("cal_dt")).cast("int"))
           .withColumn("week_name", week_label("retail_year", "retail_week")))
    cal = with_ages(cal, as_of)
    return cal.select("cal_dt", F.col("retail_year").cast("int"), F.col("retail_quarter").cast("int"),
                      F.col("retail_week").cast("int"), "month_id", "week_start", "week_end",
                      "week_name", "day_age", "week_age", "quarter_age", "year_age")


def calendar(tables, as_of: date | None = None) -> DataFrame:
    """The deployment's day calendar, with ages re-measured from ``as_of`` if given."""
    cal = tables["calendar_day"]
    return cal if as_of is None else with_ages(cal, as_of)


def weeks(cal: DataFrame) -> DataFrame:
    """One row per retail week: bounds, name, year, week, quarter and ages."""
    return (cal.groupBy("week_start", "week_end", "week_name", "retail_year", "retail_week",
                        "retail_quarter", "week_age", "quarter_age", "year_age")
            .agg(F.count("*").alias("n_days")))


def current_weeks(cal: DataFrame, ages=(0, -1)) -> DataFrame:
    """Bounds, name and age of the current and the last complete retail week."""
    return (cal.where(F.col("week_age").isin(*ages))
            .select("week_start", "week_end", "week_name", "week_age").distinct())


def week_ages_bounds(as_of: date, ages=(0, -1)) -> tuple[date, date]:
    """First and last day of the retail weeks with the given ages (for pruning)."""
    start = retail_period(as_of)["week_start"]
    lo = start + timedelta(days=7 * min(ages))
    hi = start + timedelta(days=7 * max(ages) + 6)
    return lo, hi
