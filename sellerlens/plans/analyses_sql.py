"""Reference SQL (DuckDB) for the analyses over the metric store.

Each constant states what an analysis returns, built on the store tables'
own reference statements.
"""

from __future__ import annotations

from sellerlens.plans.clicks_sql import AS_OF
from sellerlens.plans.store_sql import COMPLETION_RATE_FACTS, COMPLETION_TIME_FACTS, LISTING_ADOPTION

SINCE_30 = f"({AS_OF} - INTERVAL 30 DAY)::DATE"


def _pct(num: str, den: str, places: int = 2) -> str:
    return f"CASE WHEN {den} = 0 OR {den} IS NULL THEN NULL ELSE round(100.0 * {num} / {den}, {places}) END"


def _rate(by: str, where: str = "TRUE") -> str:
    return f"""
WITH f AS ({COMPLETION_RATE_FACTS})
SELECT {by}, sum(numerator) AS numerator, sum(denominator) AS denominator,
       {_pct('sum(numerator)', 'sum(denominator)')} AS rate
FROM f WHERE {where} GROUP BY {by}"""


RATE_BY_DAY = _rate("dt, metric_name")

RATE_BY_WEEK = f"""
WITH f AS ({COMPLETION_RATE_FACTS})
SELECT date_trunc('week', dt)::DATE AS week_monday, metric_name, sum(numerator) AS numerator,
       sum(denominator) AS denominator, {_pct('sum(numerator)', 'sum(denominator)')} AS rate
FROM f GROUP BY ALL"""

RATE_BY_SEGMENT = _rate("metric_name, geography, gmv_tier", f"dt >= {SINCE_30}")

RATES_SIDE_BY_SIDE = f"""
WITH f AS ({COMPLETION_RATE_FACTS})
SELECT seller_tenure,
       {_pct("sum(numerator) FILTER (WHERE metric_name = 'event_completion')",
             "sum(denominator) FILTER (WHERE metric_name = 'event_completion')")} AS event_rate,
       {_pct("sum(numerator) FILTER (WHERE metric_name = 'listing_completion')",
             "sum(denominator) FILTER (WHERE metric_name = 'listing_completion')")} AS listing_rate
FROM f WHERE dt >= {SINCE_30} GROUP BY seller_tenure"""


def _q(q: float) -> str:
    return f"round(quantile_disc(gap_minutes, {q}), 2)"


TIME_BY_DAY = f"""
WITH f AS ({COMPLETION_TIME_FACTS})
SELECT dt, metric_name, count(*) AS total_rows, count(*) AS matched_rows,
       {_q(0.5)} AS p50, {_q(0.75)} AS p75, {_q(0.9)} AS p90, round(avg(gap_minutes)::DECIMAL(38,12), 2)::DOUBLE AS mean_minutes
FROM f WHERE gap_minutes IS NOT NULL GROUP BY ALL"""

TIME_BY_EXPRESS = f"""
WITH f AS ({COMPLETION_TIME_FACTS})
SELECT dt, is_express, count(*) AS n, {_q(0.5)} AS p50, {_q(0.9)} AS p90
FROM f WHERE gap_minutes IS NOT NULL AND metric_name = 'listing_completion_time' GROUP BY ALL"""

TIME_BY_SEGMENT = f"""
WITH f AS ({COMPLETION_TIME_FACTS})
SELECT metric_name, seller_tenure, geography, count(*) AS n, {_q(0.5)} AS p50, {_q(0.9)} AS p90
FROM f WHERE gap_minutes IS NOT NULL AND dt >= {SINCE_30} GROUP BY ALL"""

ADOPTION_BY_EVENT = f"""
WITH a AS ({LISTING_ADOPTION})
SELECT dt, event_id, seller_id, total_listings, {_pct('express_listings', 'total_listings')} AS express_pct,
       {_pct('case_break_listings', 'total_listings')} AS case_break_pct
FROM a"""

ADOPTION_BY_DAY = f"""
WITH a AS ({LISTING_ADOPTION})
SELECT dt, sum(total_listings) AS total_listings, sum(express_listings) AS express_listings,
       sum(case_break_listings) AS case_break_listings,
       {_pct('sum(express_listings)', 'sum(total_listings)')} AS express_pct,
       {_pct('sum(case_break_listings)', 'sum(total_listings)')} AS case_break_pct
FROM a GROUP BY dt"""
