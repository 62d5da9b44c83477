"""Date and period Column builders: labels, buckets, offsets and elapsed time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def day_label(d) -> Column:
    """``yyyy-MM-dd``."""
    return F.date_format(_c(d), "yyyy-MM-dd")


def month_dash(d) -> Column:
    """``yyyy-MM``."""
    return F.date_format(_c(d), "yyyy-MM")


def week_label(retail_year, retail_week) -> Column:
    """``YYYYRWnn``: retail year, ``RW`` and the zero-padded retail week."""
    return F.concat(_c(retail_year).cast("string"), F.lit("RW"),
                    F.lpad(_c(retail_week).cast("string"), 2, "0"))


def quarter_label(retail_year, retail_quarter) -> Column:
    """``YYYYQn``."""
    return F.concat(_c(retail_year).cast("string"), F.lit("Q"), _c(retail_quarter).cast("string"))


def monday_week(d) -> Column:
    """The Monday on or before ``d`` (calendar week, not retail week)."""
    return F.date_trunc("week", _c(d)).cast("date")


def days_between(a, b) -> Column:
    """Calendar days from ``a`` to ``b`` (``b - a``); NULL if either is NULL."""
    return F.datediff(_c(b), _c(a))


def elapsed_seconds(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``: the difference of epoch seconds.

    Each side is truncated to its second first, as epoch-second arithmetic does.
    """
    return F.unix_timestamp(_c(end).cast("timestamp")) - F.unix_timestamp(_c(start).cast("timestamp"))


def elapsed(start, end, unit: str = "seconds", digits: int | None = 2) -> Column:
    """Elapsed time in seconds, minutes, hours or days (the latter rounded)."""
    secs = elapsed_seconds(start, end)
    div = {"seconds": 1, "minutes": 60, "hours": 3600, "days": 86400}[unit]
    if div == 1:
        return secs
    value = F.try_divide(secs.cast("decimal(38,6)"), F.lit(div))
    if digits is not None:
        value = F.round(value, digits)
    return value.cast("double")


def period_start(ts, grain: str) -> Column:
    """First day of the ``day``, retail ``week`` (from Sunday) or ``month`` that holds a timestamp."""
    day = F.to_date(ts)
    if grain == "day":
        return day
    if grain == "week":
        return F.date_sub(day, F.dayofweek(day) - 1)
    if grain == "month":
        return F.trunc(day, "month")
    raise ValueError(f"unknown grain {grain!r}")
