"""Reference SQL (DuckDB) for the setup tables: show setup, listings and the activation funnel."""

from __future__ import annotations

from sellerlens.plans.registration_sql import DIM_LIST, SELLER_LOOKUP, dims_unknown, grains
from sellerlens.plans.store_sql import (
    COMPLETION_RATE_FACTS,
    COMPLETION_TIME_FACTS,
    LISTING_ADOPTION,
    SELLER_FIRST_SHOW_FUNNEL,
)

_BASE = f"""(
    SELECT s.seller_id, s.studio_activated_ts::DATE AS activated_dt, {dims_unknown()},
           f.seller_id IS NOT NULL AS published, COALESCE(f.has_listing, 0) = 1 AS listed,
           COALESCE(f.streamed_14d, 0) = 1 AS streamed
    FROM (SELECT DISTINCT seller_id, studio_activated_ts FROM seller_snapshot
          WHERE report_dt = (SELECT max(report_dt) FROM seller_snapshot) AND is_test_user = 0
            AND studio_activated_ts IS NOT NULL) s
    LEFT JOIN {SELLER_LOOKUP} d ON d.sid = s.seller_id
    LEFT JOIN ({SELLER_FIRST_SHOW_FUNNEL}) f ON f.seller_id = s.seller_id
)"""

ACTIVATION_FUNNEL_ROLLUP = f"""
SELECT timeframe, label, {DIM_LIST},
       count(DISTINCT seller_id) AS activated,
       count(DISTINCT seller_id) FILTER (WHERE published) AS published,
       count(DISTINCT seller_id) FILTER (WHERE listed) AS with_listing,
       count(DISTINCT seller_id) FILTER (WHERE listed) AS show_ready,
       count(DISTINCT seller_id) FILTER (WHERE streamed) AS streamed_14d
FROM {grains(_BASE, 'activated_dt')}
GROUP BY ALL"""


def _filled(relation: str) -> str:
    """``relation`` with NULL seller dimensions read as 'Unknown'."""
    fills = ", ".join(f"COALESCE({d}, 'Unknown') AS {d}" for d in DIM_LIST.split(", "))
    return f"(SELECT * REPLACE ({fills}) FROM ({relation}))"


_KEYS = f"timeframe, label, {DIM_LIST}"
_ON = " AND ".join(f"r.{k} = t.{k}" for k in _KEYS.split(", "))
_COALESCED = ", ".join(f"COALESCE(r.{k}, t.{k}) AS {k}" for k in _KEYS.split(", "))


def _gap_stats(prefix: str, cond: str = "TRUE") -> str:
    g = f"CASE WHEN {cond} THEN gap_minutes END"
    overall = [f"CASE WHEN timeframe = 'Overall' THEN quantile_disc({g}, {q}) END AS {prefix}_p{int(q * 100)}"
               for q in (0.5, 0.75, 0.9)]
    return ", ".join([f"round(avg({g})::DECIMAL(38,12), 2)::DOUBLE AS {prefix}_avg", *overall])


# The show-setup table stated per grain: completion counts from the rate facts
# and non-negative show gaps from the time facts, each grouped on its own and
# lined up with a full outer join.
EVENT_METRICS_ROLLUP = f"""
WITH r AS (
    SELECT {_KEYS},
           sum(CASE WHEN metric_name = 'event_completion' THEN numerator ELSE 0 END)::BIGINT AS published_events,
           sum(CASE WHEN metric_name = 'event_completion' THEN denominator ELSE 0 END)::BIGINT AS cta_clicks,
           count(DISTINCT seller_id) FILTER (WHERE metric_name = 'event_completion' AND denominator > 0)
               AS seller_setup_started,
           count(DISTINCT seller_id) FILTER (WHERE metric_name = 'event_completion' AND numerator > 0)
               AS seller_setup_success,
           sum(CASE WHEN metric_name = 'listing_completion' THEN numerator ELSE 0 END)::BIGINT AS listings_completed,
           sum(CASE WHEN metric_name = 'listing_completion' THEN denominator ELSE 0 END)::BIGINT AS listings_started
    FROM {grains(_filled(COMPLETION_RATE_FACTS), 'dt')}
    GROUP BY {_KEYS}
),
t AS (
    SELECT {_KEYS}, count(*) AS event_time_total_rows, count(gap_minutes) AS event_time_matched_rows,
           {_gap_stats('event_completion')}
    FROM {grains(_filled(f"SELECT * FROM ({COMPLETION_TIME_FACTS}) WHERE metric_name = 'event_completion_time' AND gap_minutes >= 0"), 'dt')}
    GROUP BY {_KEYS}
)
SELECT {_COALESCED},
       COALESCE(r.published_events, 0) AS published_events, COALESCE(r.cta_clicks, 0) AS cta_clicks,
       COALESCE(r.seller_setup_started, 0) AS seller_setup_started,
       COALESCE(r.seller_setup_success, 0) AS seller_setup_success,
       COALESCE(r.listings_completed, 0) AS listings_completed,
       COALESCE(r.listings_started, 0) AS listings_started,
       t.* EXCLUDE ({_KEYS})
FROM r FULL OUTER JOIN t ON {_ON}"""

# The listing table stated per grain: listings and shows with listings from the
# adoption facts, and non-negative listing gaps split into express and standard.
LISTING_METRICS_ROLLUP = f"""
WITH r AS (
    SELECT {_KEYS}, sum(total_listings)::BIGINT AS total_listings,
           sum(express_listings)::BIGINT AS express_listings,
           sum(case_break_listings)::BIGINT AS case_break_listings,
           count(DISTINCT event_id) AS event_count
    FROM {grains(_filled(LISTING_ADOPTION), 'dt')}
    GROUP BY {_KEYS}
),
t AS (
    SELECT {_KEYS}, count(*) AS listing_time_total_rows, count(gap_minutes) AS listing_time_matched_rows,
           {_gap_stats('express_listing', 'is_express = 1')}, {_gap_stats('standard_listing', 'is_express <> 1')}
    FROM {grains(_filled(f"SELECT * FROM ({COMPLETION_TIME_FACTS}) WHERE metric_name = 'listing_completion_time' AND gap_minutes >= 0"), 'dt')}
    GROUP BY {_KEYS}
)
SELECT {_COALESCED},
       COALESCE(r.total_listings, 0) AS total_listings, COALESCE(r.express_listings, 0) AS express_listings,
       COALESCE(r.case_break_listings, 0) AS case_break_listings, COALESCE(r.event_count, 0) AS event_count,
       t.* EXCLUDE ({_KEYS})
FROM r FULL OUTER JOIN t ON {_ON}"""


def _rate_part(table: str, metric: str, num: str, den: str) -> str:
    return f"""
SELECT timeframe, label, '{metric}' AS metric_name, sum({num})::DOUBLE AS numerator, sum({den})::DOUBLE AS denominator,
       CASE WHEN sum({den}) = 0 THEN NULL ELSE sum({num})::DOUBLE / sum({den}) END AS rate
FROM ({table}) WHERE timeframe = 'Overall' GROUP BY timeframe, label"""


# Setup rates of the Overall grain, each from its own table.
SETUP_ROLLUP_RATES = " UNION ALL ".join([
    _rate_part(EVENT_METRICS_ROLLUP, "event_completion_rate", "published_events", "cta_clicks"),
    _rate_part(EVENT_METRICS_ROLLUP, "listing_completion_rate", "listings_completed", "listings_started"),
    _rate_part(LISTING_METRICS_ROLLUP, "listings_per_show", "total_listings", "event_count"),
    _rate_part(LISTING_METRICS_ROLLUP, "express_listing_share", "express_listings", "total_listings"),
    _rate_part(ACTIVATION_FUNNEL_ROLLUP, "activation_to_published", "published", "activated"),
    _rate_part(ACTIVATION_FUNNEL_ROLLUP, "activation_to_listing", "with_listing", "activated"),
    _rate_part(ACTIVATION_FUNNEL_ROLLUP, "activation_to_streamed_14d", "streamed_14d", "activated"),
])
