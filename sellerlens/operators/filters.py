"""Row filters: populations, trailing windows, calendar ages, periods and slices.

Date bounds are turned into literals from ``as_of`` wherever possible, so the
filter reaches the Parquet scan (and prunes partitions of day-partitioned
tables) instead of waiting for a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlens.sources.calendar import retail_period, week_ages_bounds


def keep(df: DataFrame, *conditions: Column, any_of: Sequence[Column] = ()) -> DataFrame:
    """Rows where all ``conditions`` and at least one of ``any_of`` are true.

    SQL three-valued logic applies: a NULL comparison does not keep the row.
    """
    out = df
    for c in conditions:
        out = out.where(c)
    if any_of:
        cond = None
        for c in any_of:
            cond = c if cond is None else cond | c
        out = out.where(cond)
    return out


def trailing(df: DataFrame, date_col: str, as_of: date, back: int | None, lag: int = 0) -> DataFrame:
    """Rows whose date lies from ``as_of - back`` to ``as_of - lag``, both inclusive.

    ``back=None`` leaves the lower end open; ``back == lag`` selects one day.
    """
    hi = as_of - timedelta(days=lag)
    cond = F.col(date_col) <= F.lit(hi)
    if back is not None:
        cond = cond & (F.col(date_col) >= F.lit(as_of - timedelta(days=back)))
    return df.where(cond)


def on_day(df: DataFrame, date_col: str, day: date) -> DataFrame:
    return df.where(F.col(date_col) == F.lit(day))


def in_week_ages(df: DataFrame, date_col: str, as_of: date, ages: Sequence[int] | None = (0, -1)) -> DataFrame:
    """Rows dated in the retail weeks with the given ages relative to ``as_of``; ``None`` stands for all weeks up to this one."""
    if ages is None:
        return df.where(F.col(date_col) <= F.lit(week_ages_bounds(as_of, (0,))[1]))
    ages = sorted(set(ages))
    if ages != list(range(ages[0], ages[-1] + 1)):
        raise ValueError("week ages must be contiguous")
    lo, hi = week_ages_bounds(as_of, ages)
    return df.where(F.col(date_col).between(F.lit(lo), F.lit(hi)))


def period_bounds(grain: str, as_of: date, start: date | None = None, end: date | None = None,
                  lag: int = 0) -> tuple[date | None, date]:
    """First day (None when open) and last day of a period choice: ``all``, ``day``
    (as_of - lag), ``week`` (the latest retail week whose Saturday is not after as_of - lag), ``mtd`` (month to date up
    to as_of - lag) or ``range`` (start..end)."""
    last = as_of - timedelta(days=lag)
    if grain == "all":
        return None, last
    if grain == "day":
        return last, last
    if grain == "week":
        ws = retail_period(last - timedelta(days=6))["week_start"]
        return ws, ws + timedelta(days=6)
    if grain == "mtd":
        return last.replace(day=1), last
    if grain == "range":
        return start, end
    raise ValueError(f"unknown period {grain!r}")


def period_condition(date_col: str, grain: str, as_of: date, start: date | None = None,
                     end: date | None = None, lag: int = 0) -> Column:
    """The date test of a period choice, with literal bounds (see ``period_bounds``)."""
    lo, hi = period_bounds(grain, as_of, start, end, lag)
    d = F.col(date_col)
    return d <= F.lit(hi) if lo is None else d.between(F.lit(lo), F.lit(hi))


def in_period(df: DataFrame, date_col: str, grain: str, as_of: date,
              start: date | None = None, end: date | None = None, lag: int = 0) -> DataFrame:
    """Apply a period choice (see ``period_bounds``)."""
    return df.where(period_condition(date_col, grain, as_of, start, end, lag))


def slice_by(df: DataFrame, **values) -> DataFrame:
    """Equality filter on any columns; an omitted column means all its values.

    ``None`` selects rows where the column is NULL. ``Unknown`` is an ordinary
    value, not a wildcard.
    """
    out = df
    for col, v in values.items():
        out = out.where(F.col(col).isNull() if v is None else F.col(col) == F.lit(v))
    return out


def fill_dims(df: DataFrame, dims: Sequence[str], label: str = "Unknown") -> DataFrame:
    """Replace NULL dimension values with ``label`` before grouping."""
    return df.fillna(label, subset=list(dims))
