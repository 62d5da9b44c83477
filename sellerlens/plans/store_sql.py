"""Reference SQL (DuckDB) for the setup metric store tables.

Each constant states what a store table holds over the input tables
registered as views under their own names. Recent days are those of the
current and previous retail week of the calendar's current day.
"""

from __future__ import annotations

from sellerlens.plans.clicks_sql import AS_OF, CLICK_CTES
from sellerlens.plans.registration_sql import SELLER_LOOKUP

RECENT_DAYS = "(SELECT cal_dt FROM calendar_day WHERE week_age IN (0, -1))"

ATTRS = ("geography", "launch_phase", "category", "gmv_tier", "onboarding_method", "seller_background",
         "expected_gmv_tier", "seller_tenure", "lead_source", "seller_support_type", "onboarded_flag",
         "first_event_flag")
ATTR_LIST = ", ".join(f"d.{a}" for a in ATTRS)

PUBLISHED = """(
    SELECT event_id,
           CASE WHEN regexp_matches(trim(host_ids[1]), '^[0-9]+$') THEN trim(host_ids[1])::BIGINT END AS seller_id,
           creation_time, creation_time::DATE AS creation_dt
    FROM live_events
    WHERE visibility = 'PUBLISHED' AND environment = 'PROD' AND is_deleted = false
)"""


def gap_seconds(start: str, end: str) -> str:
    return f"(floor(epoch({end})) - floor(epoch({start})))::BIGINT"


def gap_minutes(start: str, end: str) -> str:
    return f"round({gap_seconds(start, end)} / 60.0, 2)"


PUBLISHED_EVENTS = f"SELECT * FROM {PUBLISHED}"

# Store CTEs: the click tables, published shows and the recent listed items.
STORE_CTES = f"""{CLICK_CTES},
published AS (SELECT * FROM {PUBLISHED}),
lookup AS (SELECT * FROM {SELLER_LOOKUP}),
create_clicks AS (
    SELECT * FROM event_clicks
    WHERE event_type IN ('Create Event - CTA Click', 'Create First Event - CTA Click')
),
linked AS (
    SELECT i.created_ts::DATE AS dt, p.event_id, p.seller_id, i.item_id, i.created_ts, i.app_id, l.category_name
    FROM event_listings l
    JOIN listing_items i ON i.item_id = l.item_id
    JOIN published p ON p.event_id = l.event_id
    WHERE l.is_deleted = false
      AND i.end_dt >= ({AS_OF} - INTERVAL 365 DAY)::DATE
      AND i.created_ts::DATE IN {RECENT_DAYS}
),
event_counts AS (
    SELECT COALESCE(p.dt, c.dt) AS dt, COALESCE(p.seller_id, c.seller_id) AS seller_id,
           COALESCE(p.n, 0) AS events_published, COALESCE(c.n, 0) AS create_clicks
    FROM (SELECT creation_dt AS dt, seller_id, count(DISTINCT event_id) AS n FROM published
          WHERE creation_dt IN {RECENT_DAYS} GROUP BY ALL) p
    FULL JOIN (SELECT session_dt AS dt, user_id AS seller_id,
                      count(DISTINCT (session_dt, device_id, session_id, seq)) AS n
               FROM create_clicks WHERE session_dt IN {RECENT_DAYS} GROUP BY ALL) c
      ON p.dt = c.dt AND p.seller_id = c.seller_id
),
listing_counts AS (
    SELECT session_dt AS dt, user_id AS seller_id,
           count(DISTINCT (session_dt, device_id, session_id, seq))
               FILTER (WHERE sid IN ('listing.create.start', 'listing.import.start')) AS listings_started,
           count(DISTINCT (session_dt, device_id, session_id, seq))
               FILTER (WHERE sid IN ('listing.create.done', 'listing.import.done')) AS listings_completed
    FROM listing_clicks
    WHERE session_dt IN {RECENT_DAYS} AND user_id IS NOT NULL
    GROUP BY ALL
    HAVING listings_started > 0
),
event_time AS (
    SELECT s.event_id, s.seller_id, s.creation_time, s.creation_dt AS dt, max(c.event_ts) AS last_click_ts
    FROM (SELECT DISTINCT * FROM published WHERE creation_dt IN {RECENT_DAYS}) s
    LEFT JOIN create_clicks c ON c.user_id = s.seller_id AND c.event_ts < s.creation_time
    GROUP BY ALL
),
listing_time AS (
    SELECT s.event_id, s.seller_id, s.item_id, s.dt, s.created_ts, max(c.event_ts) AS last_click_ts,
           CASE WHEN s.app_id IN (41, 42) THEN 1 ELSE 0 END AS is_express
    FROM (SELECT DISTINCT event_id, seller_id, item_id, dt, created_ts, app_id FROM linked) s
    LEFT JOIN (SELECT * FROM listing_clicks WHERE sid IN ('listing.create.start', 'listing.import.start')) c
      ON c.user_id = s.seller_id AND c.event_ts < s.created_ts
    GROUP BY ALL
)"""

EVENT_COMPLETION_COUNTS = f"WITH {STORE_CTES} SELECT * FROM event_counts"

LISTING_COMPLETION_COUNTS = f"WITH {STORE_CTES} SELECT * FROM listing_counts"

EVENT_COMPLETION_TIME = f"""WITH {STORE_CTES}
SELECT event_id, seller_id, creation_time, dt, last_click_ts,
       {gap_seconds('last_click_ts', 'creation_time')} AS gap_seconds,
       {gap_minutes('last_click_ts', 'creation_time')} AS gap_minutes
FROM event_time"""

LISTING_COMPLETION_TIME = f"""WITH {STORE_CTES}
SELECT event_id, seller_id, item_id, dt, created_ts, last_click_ts,
       {gap_seconds('last_click_ts', 'created_ts')} AS gap_seconds,
       {gap_minutes('last_click_ts', 'created_ts')} AS gap_minutes, is_express
FROM listing_time"""

LISTING_ADOPTION = f"""WITH {STORE_CTES}
SELECT a.*, {ATTR_LIST}
FROM (
    SELECT dt, event_id, seller_id, count(DISTINCT item_id) AS total_listings,
           count(DISTINCT item_id) FILTER (WHERE app_id IN (41, 42)) AS express_listings,
           count(DISTINCT item_id) FILTER (WHERE lower(trim(category_name)) = 'case break') AS case_break_listings
    FROM linked GROUP BY ALL
) a
LEFT JOIN lookup d ON d.sid = a.seller_id"""

COMPLETION_RATE_FACTS = f"""WITH {STORE_CTES}
SELECT f.dt, f.seller_id, f.metric_name, f.numerator, f.denominator, {ATTR_LIST}
FROM (
    SELECT dt, seller_id, 'event_completion' AS metric_name, events_published::DOUBLE AS numerator,
           create_clicks::DOUBLE AS denominator
    FROM event_counts
    UNION ALL
    SELECT dt, seller_id, 'listing_completion', listings_completed::DOUBLE, listings_started::DOUBLE
    FROM listing_counts
) f
LEFT JOIN lookup d ON d.sid = f.seller_id"""

COMPLETION_TIME_FACTS = f"""WITH {STORE_CTES}
SELECT f.*, {ATTR_LIST}
FROM (
    SELECT 'event_completion_time' AS metric_name, dt, event_id, seller_id, NULL::BIGINT AS item_id,
           NULL::INT AS is_express, last_click_ts,
           {gap_seconds('last_click_ts', 'creation_time')} AS gap_seconds,
           {gap_minutes('last_click_ts', 'creation_time')} AS gap_minutes
    FROM event_time
    UNION ALL
    SELECT 'listing_completion_time', dt, event_id, seller_id, item_id, is_express, last_click_ts,
           {gap_seconds('last_click_ts', 'created_ts')}, {gap_minutes('last_click_ts', 'created_ts')}
    FROM listing_time
) f
LEFT JOIN lookup d ON d.sid = f.seller_id"""

SELLER_FIRST_SHOW_FUNNEL = f"""
WITH pub AS (
    SELECT * FROM {PUBLISHED}
    WHERE creation_dt >= ({AS_OF} - INTERVAL 365 DAY)::DATE AND seller_id IS NOT NULL
),
sellers AS (SELECT seller_id, min(creation_time) AS first_publish_ts FROM pub GROUP BY 1),
listed AS (
    SELECT p.seller_id, min(i.created_ts) AS first_listing_ts
    FROM pub p JOIN event_listings l ON l.event_id = p.event_id AND l.is_deleted = false
    LEFT JOIN listing_items i ON i.item_id = l.item_id
    GROUP BY 1
),
shows AS (
    SELECT seller_id, min(cal_dt) AS first_show_dt FROM show_activity
    WHERE is_deleted = 0 AND duration_min > 0 GROUP BY 1
),
act AS (
    SELECT DISTINCT seller_id, studio_activated_ts AS activated_ts FROM seller_snapshot
    WHERE report_dt = (SELECT max(report_dt) FROM seller_snapshot)
)
SELECT s.seller_id, s.first_publish_ts, CASE WHEN l.seller_id IS NULL THEN 0 ELSE 1 END AS has_listing,
       l.first_listing_ts, sh.first_show_dt, a.activated_ts,
       CASE WHEN sh.first_show_dt - a.activated_ts::DATE <= 14 THEN 1 ELSE 0 END AS streamed_14d
FROM sellers s
LEFT JOIN listed l ON l.seller_id = s.seller_id
LEFT JOIN shows sh ON sh.seller_id = s.seller_id
LEFT JOIN act a ON a.seller_id = s.seller_id"""
