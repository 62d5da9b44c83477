"""Multi-grain tables: the same measures at Daily, Weekly, Monthly and Overall.

Each fact row is repeated once per grain it belongs to, with a ``timeframe``
and a ``label`` (``yyyy-MM-dd``, ``YYYYRWnn``, ``YYYYMM``, ``Overall``), and
then one aggregation groups by (timeframe, label, dimensions). That is a single
scan and a single shuffle for all four grains. Distinct counts are never added
across periods: they are made again for each, or an entity counts on its first
day in each. Weekly rows cover complete retail weeks only (week age below 0);
the other grains include the current week.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.config import DAILY, MONTHLY, OVERALL, WEEKLY
from sellerlens.functions.dates import day_label, week_label
from sellerlens.functions.ratios import quantile
from sellerlens.operators.joins import with_calendar

GRAINS = (DAILY, WEEKLY, MONTHLY, OVERALL)


def label_grains(df: DataFrame, date_col: str, cal: DataFrame,
                 grains: Sequence[str] = GRAINS, complete_weeks_only: bool = True) -> DataFrame:
    """Repeat each row once per grain with its ``timeframe``, ``label`` and ``period_start``, without aggregating.

    ``period_start`` is the first day of the period, NULL for Overall.
    Only the Weekly label needs the calendar, so a date outside it still has its
    day, month and overall copies. No Weekly copy is made for a row of an
    incomplete (current or future) week when ``complete_weeks_only``. Rows
    without a date drop out.
    """
    tagged = with_calendar(df.where(F.col(date_col).isNotNull()), cal, date_col,
                           ["retail_year", "retail_week", "week_age", "week_start"], how="left")
    weekly_ok = F.col("week_age") < 0 if complete_weeks_only else F.col("week_age").isNotNull()
    options = {
        DAILY: (F.lit(True), day_label(date_col), F.col(date_col)),
        WEEKLY: (weekly_ok, week_label("retail_year", "retail_week"), F.col("week_start")),
        MONTHLY: (F.lit(True), F.date_format(date_col, "yyyyMM"), F.trunc(date_col, "month")),
        OVERALL: (F.lit(True), F.lit(OVERALL), F.lit(None)),
    }
    entries = [F.when(options[g][0], F.struct(F.lit(g).alias("timeframe"), options[g][1].alias("label"),
                                              options[g][2].cast("date").alias("period_start")))
               for g in grains]
    out = tagged.withColumn("__grain", F.explode(F.filter(F.array(*entries), lambda x: x.isNotNull())))
    return out.select("*", "__grain.*").drop("__grain", "retail_year", "retail_week", "week_age", "week_start")


def rollup_grains(df: DataFrame, date_col: str, cal: DataFrame, dims: Sequence[str],
                  measures: Sequence[Column], grains: Sequence[str] = GRAINS) -> DataFrame:
    """Aggregate ``measures`` by (timeframe, label, dims) at every grain in one pass."""
    labelled = label_grains(df, date_col, cal, grains)
    return labelled.groupBy("timeframe", "label", *dims).agg(*measures)


def grains_for(timeframe: str) -> tuple[str, ...]:
    """The grains a report of one timeframe needs: that grain alone when it is one of
    the four (a rate of one grain never needs the others), else all of them."""
    return (timeframe,) if timeframe in GRAINS else tuple(GRAINS)


def overall_quantile(x: str | Column, q: float) -> Column:
    """A quantile at the Overall grain only (NULL elsewhere), because quantiles can't be merged across periods.

    Rows of other grains never enter a sketch.
    """
    return quantile(x, q, F.col("timeframe") == OVERALL)


def days_with_history(df: DataFrame, date_col: str, entity: str, flags: dict[str, Column],
                      measures: Sequence[Column] = ()) -> DataFrame:
    """One row per day and entity: each flag, the last earlier day on which the entity met it, and ``measures``.

    With that day at hand, ``count_new`` counts distinct entities of any period by adding up
    rows: an entity counts on its first day in the period. So the rows of an entity
    meet once, for all periods, and a window never holds more than one row per day.
    Rows without an entity are measured but meet no flag. In groups smaller than a period,
    an entity must always be in the same group.
    """
    days = df.groupBy(date_col, entity).agg(
        *measures, *[(F.max(F.coalesce(c, F.lit(False))) & F.col(entity).isNotNull()).alias(n) for n, c in flags.items()])
    before = Window.partitionBy(entity).orderBy(date_col).rowsBetween(Window.unboundedPreceding, -1)
    return days.select("*", *[F.max(F.when(F.col(n), F.col(date_col))).over(before).alias(f"{n}_before") for n in flags])


def count_new(flag: str) -> Column:
    """Distinct entities that meet ``flag`` in a period, from rows of ``days_with_history`` repeated per period."""
    last = F.col(f"{flag}_before")
    return F.count_if(F.col(flag) & F.coalesce(last < F.col("period_start"), last.isNull()))


def distinct_flag_counts(df: DataFrame, keys: Sequence[str], entity: str, total: str | None,
                         flags: dict[str, Column]) -> DataFrame:
    """Per group: distinct ``entity`` values, and how many of them meet each flag.

    The rows are reduced to one per (group, entity) with the flags OR-ed, then
    summed per group. That replaces many ``count(distinct case when ...)``
    columns, which Spark would evaluate by expanding every row once per
    distinct expression, with two linear aggregations; map-side partial
    aggregation also absorbs an entity that holds a large share of rows.
    """
    present = df.where(F.col(entity).isNotNull())
    if flags:
        per_entity = present.groupBy(*keys, entity).agg(
            *[F.max(F.coalesce(c, F.lit(False)).cast("int")).alias(n) for n, c in flags.items()])
    else:
        per_entity = present.select(*keys, entity).distinct()
    aggs = [F.sum(n).cast("long").alias(n) for n in flags]
    if total:
        aggs.insert(0, F.count("*").alias(total))
    return per_entity.groupBy(*keys).agg(*aggs)
