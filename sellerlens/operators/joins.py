"""Joins: calendar and seller lookups, user recovery, as-of attribution, alignment.

Join strategy is left to Spark's planner with adaptive execution, except for
the calendar, which is one row per day (bounded by its date range) and is
always broadcast. Seller lookups grow with the seller base, so they are joined
without a hint and Spark broadcasts them only when their measured size allows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.config import ATTRS
from sellerlens.functions.columns import as_long, normalized_text


def with_calendar(df: DataFrame, cal: DataFrame, on: str | Column, cal_cols: Sequence[str],
                  how: str = "inner", cal_key: str = "cal_dt") -> DataFrame:
    """Attach retail periods of a date column; with ``inner``, dates outside the calendar drop."""
    key = F.col(on) if isinstance(on, str) else on
    c = F.broadcast(cal.select(F.col(cal_key).alias("__cal_dt"), *cal_cols))
    return df.join(c, key == F.col("__cal_dt"), how).drop("__cal_dt")


def seller_lookup(seller_dim: DataFrame, attrs: Sequence[str] = ATTRS,
                  clean_text: bool = False) -> DataFrame:
    """Seller attributes keyed by a long ``seller_id``, one row per seller.

    Text keys are converted to long (blanks and leading zeros ignored); keys
    that are not whole numbers are dropped. When two keys map to the same
    seller, the one written without leading zeros wins, so joining the lookup
    never multiplies facts. With ``clean_text`` attribute text is trimmed and
    empty text becomes NULL.
    """
    raw_key = F.trim(F.col("seller_id"))
    priority = F.struct(raw_key.startswith("0").alias("padded"), raw_key.alias("raw"))
    values = [(normalized_text(a) if clean_text and dict(seller_dim.dtypes)[a] == "string"
               else F.col(a)).alias(a) for a in attrs]
    keyed = seller_dim.select(as_long("seller_id").alias("seller_id"), priority.alias("__p"),
                              F.struct(*values).alias("__v")).where(F.col("seller_id").isNotNull())
    # Grouped by the key's text: a join then shuffles the finished lookup by its long key, on its own, and only such
    # a join lets Spark split the rows of a seller who has very many.
    best = keyed.groupBy(F.col("seller_id").cast("string").alias("__text")).agg(F.min_by("__v", "__p").alias("__v"))
    return best.select(F.col("__text").cast("long").alias("seller_id"), *[F.col("__v")[a].alias(a) for a in attrs])


def with_dims(df: DataFrame, lookup: DataFrame, key: str = "seller_id",
              attrs: Sequence[str] = ATTRS, unknown: str | None = None) -> DataFrame:
    """Left lookup of seller attributes; with ``unknown``, NULL values get that label."""
    right = lookup.select(F.col("seller_id").alias("__sid"), *attrs)
    out = df.join(right, F.col(key) == F.col("__sid"), "left").drop("__sid")
    if unknown is not None:
        out = out.fillna(unknown, subset=[a for a in attrs if dict(lookup.dtypes)[a] == "string"])
    return out


def with_week(df: DataFrame, date_col: str, cal: DataFrame) -> DataFrame:
    """Bounds of the retail week containing a date (NULL bounds outside the calendar).

    The range condition ``week_start <= d <= week_end`` is answered by the
    day calendar, so it becomes a broadcast equi-join on the date instead of a
    nested-loop range join.
    """
    return with_calendar(df, cal, date_col, ["week_start", "week_end"], how="left")


def resolve_user(clicks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Recover the acting user of each click from its session.

    The user is the click's own user id, else the session's signed-in user,
    else its mapped user. Only non-excluded sessions are consulted, and a click
    without such a session is kept. Sessions are de-duplicated on their key
    first, on the same columns as the join, so no click is multiplied and no
    extra shuffle is added.
    """
    keys = ["device_id", "session_id", "session_dt", "site_id"]
    s = (sessions.where(F.col("excluded") == 0)
         .select(*keys, "signed_in_user_id", "mapped_user_id")
         .dropDuplicates(keys))
    out = clicks.join(s, keys, "left")
    return (out.withColumn("user_id", F.coalesce("user_id", "signed_in_user_id", "mapped_user_id"))
            .drop("signed_in_user_id", "mapped_user_id"))


def last_before(outcomes: DataFrame, clicks: DataFrame, by: str, ts: str, click_ts: str,
                out: str = "last_click_ts", bucket: str = "minute") -> DataFrame:
    """For each outcome, the latest click of the same ``by`` strictly before ``ts``.

    An as-of join done in two bounded steps instead of a quadratic
    ``join ... ON c.ts < o.ts`` + ``max``:

    1. Within each (key, time bucket), outcomes and clicks are sorted together
       (outcomes first on equal times, so the match is strict) and a running
       maximum gives the last earlier click in the same bucket.
    2. For earlier buckets, the per-bucket maximum click time is carried
       forward over the key's buckets. That window holds one row per active
       bucket, not per click, so a seller with a third of all clicks still
       spreads its rows over many (key, bucket) partitions in step 1.

    Minute buckets keep step 1's sorts small even for such a seller, while
    step 2 holds at most one row per minute of the covered time span.

    Outcomes travel through step 1 with all their columns, and both steps need
    every column of its window. Spark therefore shuffles outcomes and clicks once
    and reads that shuffle for both. The answer is the later of the two. NULL
    keys never match; one click may serve many outcomes. Returns ``outcomes``
    with ``out`` added.
    """
    unit = {"minute": "minute", "hour": "hour", "day": "day"}[bucket]
    # Keys are never NULL here: Spark would otherwise filter NULLs for one of the two steps only and shuffle twice.
    key = ["__k", "__none"]
    zero = F.lit(0).cast(outcomes.schema[by].dataType)
    o = outcomes.select(F.coalesce(by, zero).alias("__k"), F.isnull(by).alias("__none"), F.col(ts).alias("__t"),
                        F.struct(*outcomes.columns).alias("__o"))
    c = clicks.where(F.col(by).isNotNull() & F.col(click_ts).isNotNull()).select(
        F.coalesce(by, zero).alias("__k"), F.lit(False).alias("__none"), F.col(click_ts).alias("__t"),
        F.col(click_ts).alias("__cts"))
    stacked = o.unionByName(c, allowMissingColumns=True).withColumn("__b", F.date_trunc(unit, "__t"))
    # Step 1: same bucket.
    is_outcome = F.col("__o").isNotNull()
    w = (Window.partitionBy(*key, "__b").orderBy("__t", F.col("__cts").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = stacked.withColumn("__same", F.max("__cts").over(w))
    # Step 2: earlier buckets, one row per (key, bucket); a bucket's own clicks
    # are excluded by the frame ending at the previous bucket.
    buckets = marked.groupBy(*key, "__b").agg(F.max("__same").alias("__bmax"), F.max(is_outcome).alias("__has_outcome"))
    wb = Window.partitionBy(*key).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    prior = (buckets.withColumn("__prior", F.max("__bmax").over(wb))
             .where(F.col("__has_outcome")).select(*key, "__b", "__prior"))
    return (marked.where(is_outcome).join(prior, [*key, "__b"], "left")
            .select("__o.*", F.greatest("__same", "__prior").alias(out)))


def align(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "full",
          zero: Iterable[str] = ()) -> DataFrame:
    """Line up two aggregates on ``keys`` by plain equality (NULL keys never match).

    ``full`` keeps keys from either side, ``left`` only the left's. Measures
    named in ``zero`` default to 0, the rest stay NULL.
    """
    lk = {k: f"__l_{k}" for k in keys}
    rk = {k: f"__r_{k}" for k in keys}
    l2 = left.select(*[F.col(k).alias(lk[k]) for k in keys], *[c for c in left.columns if c not in keys])
    r2 = right.select(*[F.col(k).alias(rk[k]) for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        e = F.col(lk[k]) == F.col(rk[k])
        cond = e if cond is None else cond & e
    joined = l2.join(r2, cond, how)
    out = joined.select(*[F.coalesce(F.col(lk[k]), F.col(rk[k])).alias(k) if how == "full"
                          else F.col(lk[k]).alias(k) for k in keys],
                        *[c for c in joined.columns if not c.startswith("__l_") and not c.startswith("__r_")])
    zero = list(zero)
    return out.fillna(0, subset=zero) if zero else out
