"""Aggregate Column builders for rates, means, distinct counts and percentiles.

A rate is always a ratio of sums, recomputed at the grain it is reported at,
and a zero denominator gives NULL. Percentages of integer counts are computed
in decimal arithmetic so that half-up rounding is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellerlens.config import PERCENTILE_ACCURACY


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def exact(x) -> Column:
    """An integer count as an exact decimal, so divisions round exactly."""
    return _c(x).cast("decimal(38,0)")


def pct(num, den, digits: int | None = 1, scale: int = 100) -> Column:
    """``scale * num / den`` rounded half-up, NULL when ``den`` is 0 or NULL.

    A decimal quotient is itself rounded, and rounding it again can end a step
    too high. So both sides become whole numbers of 10^-12, as fine as doubles of
    everyday size are exact, and half-up rounding is one whole-number division:
    (2 * num * steps + den) div (2 * den).
    """
    if digits is None:
        return F.try_divide(_c(num).cast("decimal(38,6)") * F.lit(scale), _c(den).cast("decimal(38,6)")).cast("double")
    n, d = ((_c(x).cast("decimal(30,12)") * F.lit(10**12).cast("decimal(13,0)")).cast("decimal(38,0)") for x in (num, den))
    steps = F.lit(2 * scale * 10**digits).cast("decimal(10,0)")
    top, bottom = (F.abs(n) * steps + F.abs(d)).cast("decimal(38,0)"), F.nullif(F.abs(d) * 2, F.lit(0))
    sign = F.when((n < 0) == (d < 0), 1).otherwise(-1)
    return sign * F.call_function("div", top, bottom).cast("double") / F.lit(float(10**digits))


def ratio(num, den, digits: int | None = None) -> Column:
    """``num / den`` as a double, NULL on a zero or NULL denominator.

    Unrounded ratios divide in double precision; rounded ones as ``pct``.
    """
    if digits is None:
        return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))
    return pct(num, den, digits, scale=1)


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def distinct_where(entity, cond: Column | None = None) -> Column:
    """Exact number of distinct non-null ``entity`` values, optionally filtered."""
    e = _c(entity)
    return F.count_distinct(e if cond is None else F.when(cond, e))


def distinct_actions(*key) -> Column:
    """Distinct tracked actions by their key columns, each compared separately.

    Counting over the columns (not a concatenated string) keeps (1, 23) and
    (12, 3) apart.
    """
    return F.count_distinct(*[_c(k) for k in key])


def quantile(x, q: float, cond: Column | None = None) -> Column:
    """An observed value of ``x`` at rank ``ceil(q * n)``, within ``n / 10000`` ranks.

    Uses the mergeable quantile sketch so that memory stays bounded per group
    and partial aggregates combine across partitions.
    """
    v = _c(x) if cond is None else F.when(cond, _c(x))
    return F.percentile_approx(v, q, PERCENTILE_ACCURACY)


def round_half_up(x, digits: int) -> Column:
    """Half-up rounding of a double, done in decimal to avoid binary artefacts."""
    return F.round(_c(x).cast("decimal(38,12)"), digits).cast("double")
