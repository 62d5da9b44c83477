"""Row-level Column builders: safe casts, rule labels and milestone flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellerlens.functions.dates import days_between


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def as_long(x) -> Column:
    """Whole-number text or number as a long; anything else gives NULL.

    Surrounding blanks and leading zeros are ignored (``" 0123"`` is 123).
    """
    return F.trim(_c(x).cast("string")).try_cast("long")


def as_int(x) -> Column:
    return F.trim(_c(x).cast("string")).try_cast("int")


def primary_host(hosts) -> Column:
    """The seller of a show: the first host id as a long, NULL if absent or not numeric."""
    return as_long(F.get(_c(hosts), 0))


def within_days(start, end, hi: int, lo: int | None = None) -> Column:
    """1 when the day gap ``end - start`` is within ``[lo, hi]``, else 0 (also for NULLs)."""
    gap = days_between(F.to_date(_c(start)), F.to_date(_c(end)))
    cond = gap <= hi
    if lo is not None:
        cond = cond & (gap >= lo)
    return F.when(cond, 1).otherwise(0)


def flag(cond: Column) -> Column:
    """0/1 integer from a predicate; NULL counts as 0."""
    return F.when(cond, 1).otherwise(0)


def normalized_text(x) -> Column:
    """Trimmed text with empty values as NULL; case is kept."""
    t = F.trim(_c(x))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)
