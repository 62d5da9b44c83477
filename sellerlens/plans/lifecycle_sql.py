"""Reference SQL (DuckDB) for the seller lifecycle, retention, peers, drivers, click paths and show reconciliation."""

from __future__ import annotations

from sellerlens.config import DIMS
from sellerlens.plans.clicks_sql import AS_OF, CLICK_CTES
from sellerlens.plans.executive_sql import SNAPSHOT_LATEST
from sellerlens.plans.registration_sql import SELLER_LOOKUP
from sellerlens.plans.shows_sql import _pct
from sellerlens.plans.store_sql import PUBLISHED

REAL_BROADCASTS = "(SELECT * FROM show_activity WHERE is_deleted = 0 AND duration_min > 0)"

SELLER_LIFECYCLE = f"""
WITH m AS (
    SELECT DISTINCT s.seller_id, s.account_created_ts AS created_ts, s.streaming_app_submitted_ts AS submitted_ts,
           s.studio_activated_ts AS activated_ts,
           (SELECT min(p.creation_time) FROM {PUBLISHED} p WHERE p.seller_id = s.seller_id) AS published_ts,
           (SELECT min(a.cal_dt) FROM {REAL_BROADCASTS} a WHERE a.seller_id = s.seller_id) AS streamed_dt,
           (SELECT min(x.event_dt) FROM show_metrics x WHERE x.seller_id = s.seller_id AND x.items_sold_during > 0) AS sold_dt,
           s.first_show_first_fulfillment_ts AS shipped_ts, s.ok_to_email, s.ok_to_call
    FROM ({SNAPSHOT_LATEST}) s
), l AS (
    SELECT *, CASE WHEN shipped_ts IS NOT NULL THEN 'shipped' WHEN sold_dt IS NOT NULL THEN 'sold'
                   WHEN streamed_dt IS NOT NULL THEN 'streamed' WHEN published_ts IS NOT NULL THEN 'published'
                   WHEN activated_ts IS NOT NULL THEN 'activated' WHEN submitted_ts IS NOT NULL THEN 'submitted'
                   ELSE 'created' END AS stage,
           COALESCE(shipped_ts::DATE, sold_dt, streamed_dt, published_ts::DATE, activated_ts::DATE, submitted_ts::DATE,
                    created_ts::DATE) AS stage_dt
    FROM m
)
SELECT *, date_diff('day', stage_dt, {AS_OF}) AS days_in_stage FROM l"""

STREAMING_RETENTION = f"""
WITH w AS (
    SELECT DISTINCT a.seller_id, c.week_start
    FROM {REAL_BROADCASTS} a JOIN calendar_day c ON c.cal_dt = a.cal_dt WHERE c.week_end < {AS_OF}
), first AS (SELECT seller_id, min(week_start) AS cohort_week FROM w GROUP BY ALL),
cohorts AS (SELECT cohort_week, count(*) AS cohort_size FROM first GROUP BY ALL),
grid AS (
    SELECT c.*, d.week_start, date_diff('day', cohort_week, d.week_start) // 7 AS weeks_since
    FROM cohorts c JOIN (SELECT DISTINCT week_start FROM calendar_day WHERE week_end < {AS_OF}) d ON d.week_start >= c.cohort_week
), n AS (
    SELECT g.cohort_week, g.weeks_since, g.cohort_size,
           (SELECT count(*) FROM w JOIN first f USING (seller_id)
            WHERE f.cohort_week = g.cohort_week AND w.week_start = g.week_start) AS active
    FROM grid g
)
SELECT *, {_pct('active', 'cohort_size')} AS retained_pct FROM n"""

SETUP_CLICK_PATHS = f"""
WITH {CLICK_CTES},
a AS (
    SELECT session_dt, device_id, session_id, seq, min(event_ts) AS event_ts, min(event_type) AS event_type
    FROM (SELECT session_dt, device_id, session_id, seq, event_ts, event_type FROM event_clicks
          UNION ALL SELECT session_dt, device_id, session_id, seq, event_ts, event_type FROM listing_clicks
          UNION ALL SELECT session_dt, device_id, session_id, seq, event_ts, event_type FROM nav_clicks)
    GROUP BY ALL
), n AS (
    SELECT *, row_number() OVER (PARTITION BY session_dt, device_id, session_id ORDER BY event_ts, seq) AS i,
           count(*) OVER (PARTITION BY session_dt, device_id, session_id) AS steps
    FROM a
), moves AS (
    SELECT '(start)' AS from_action, event_type AS to_action, session_dt, device_id, session_id FROM n WHERE i = 1
    UNION ALL SELECT event_type, '(exit)', session_dt, device_id, session_id FROM n WHERE i = steps
    UNION ALL SELECT x.event_type, y.event_type, x.session_dt, x.device_id, x.session_id
    FROM n x JOIN n y ON (x.session_dt, x.device_id, x.session_id, x.i + 1) = (y.session_dt, y.device_id, y.session_id, y.i)
), c AS (
    SELECT from_action, to_action, count(*) AS moves, count(DISTINCT (session_dt, device_id, session_id)) AS sessions
    FROM moves GROUP BY ALL
)
SELECT c.*, {_pct('moves', '(SELECT sum(o.moves) FROM c o WHERE o.from_action = c.from_action)')} AS share_pct FROM c"""

SELLER_CATEGORY = f"(SELECT sid, CASE WHEN trim(category) <> '' THEN trim(category) END AS category FROM {SELLER_LOOKUP})"


def _standing(value: str) -> str:
    peers = f"FROM s p WHERE p.category = s.category AND p.seller_id <> s.seller_id AND p.{value} IS NOT NULL"
    return f"CASE WHEN {value} IS NOT NULL THEN {_pct(f'(SELECT count(*) {peers} AND p.{value} < s.{value})', f'(SELECT count(*) {peers})')} END"


SELLER_PEER_REPORT = f"""
WITH s AS (
    SELECT m.seller_id, COALESCE(any_value(d.category), 'Unknown') AS category, count(DISTINCT live_event_id) AS shows,
           {_pct('sum(gmv_during)', 'sum(event_duration_mins)', 2, '60.0')} AS gmv_per_hour,
           {_pct('sum(items_sold_during)', 'sum(total_items_listed)')} AS sell_through_pct,
           {_pct('sum(quality_viewers)', 'sum(total_unique_viewers)')} AS quality_pct
    FROM show_metrics m LEFT JOIN {SELLER_CATEGORY} d ON d.sid = m.seller_id
    WHERE event_dt BETWEEN ({AS_OF} - INTERVAL 32 DAY)::DATE AND ({AS_OF} - INTERVAL 2 DAY)::DATE
    GROUP BY m.seller_id
)
SELECT *, (SELECT count(*) - 1 FROM s p WHERE p.category = s.category) AS peers,
       {_standing('gmv_per_hour')} AS gmv_per_hour_standing, {_standing('sell_through_pct')} AS sell_through_standing,
       {_standing('quality_pct')} AS quality_standing
FROM s"""


def _drivers(dim: str) -> str:
    return f"""
SELECT '{dim}' AS dimension, COALESCE(CASE WHEN trim(d.{dim}) <> '' THEN trim(d.{dim}) END, 'Unknown') AS segment, r.*
FROM rows r LEFT JOIN {SELLER_LOOKUP} d ON d.sid = r.seller_id"""


GMV_PER_HOUR_DRIVERS = f"""
WITH week AS (SELECT max(week_start) AS w1 FROM calendar_day WHERE week_end <= ({AS_OF} - INTERVAL 2 DAY)::DATE),
rows AS (
    SELECT m.seller_id, COALESCE(gmv_during, 0)::DOUBLE AS gmv, event_duration_mins / 60 AS hours, c.week_start = w1 AS later
    FROM show_metrics m JOIN calendar_day c ON c.cal_dt = m.event_dt, week WHERE c.week_start IN (w1, (w1 - INTERVAL 7 DAY)::DATE)
), total AS (
    SELECT sum(hours) FILTER (WHERE NOT later) AS h0, sum(hours) FILTER (WHERE later) AS h1,
           sum(gmv) FILTER (WHERE NOT later) / nullif(h0, 0) AS r0, sum(gmv) FILTER (WHERE later) / nullif(h1, 0) AS r1 FROM rows
), seg AS (
    SELECT dimension, segment,
           COALESCE(sum(gmv) FILTER (WHERE NOT later), 0) AS gmv_0, COALESCE(sum(gmv) FILTER (WHERE later), 0) AS gmv_1,
           COALESCE(sum(hours) FILTER (WHERE NOT later), 0) AS hours_0, COALESCE(sum(hours) FILTER (WHERE later), 0) AS hours_1
    FROM ({' UNION ALL '.join(map(_drivers, DIMS))}) GROUP BY ALL
), r AS (
    SELECT *, COALESCE(gmv_0 / nullif(hours_0, 0), gmv_1 / nullif(hours_1, 0)) AS s0,
           COALESCE(gmv_1 / nullif(hours_1, 0), gmv_0 / nullif(hours_0, 0)) AS s1 FROM seg
)
SELECT dimension, segment, gmv_0, gmv_1, hours_0, hours_1,
       (hours_0 / nullif(h0, 0) + hours_1 / nullif(h1, 0)) * (s1 - s0) / 2 AS rate_effect,
       (hours_1 / nullif(h1, 0) - hours_0 / nullif(h0, 0)) * (s0 + s1 - r0 - r1) / 2 AS mix_effect
FROM r, total"""

SHOW_RECONCILIATION = f"""
WITH b AS (SELECT DISTINCT * FROM {REAL_BROADCASTS}),
ids AS (SELECT event_id AS show_id FROM {PUBLISHED} UNION SELECT live_event_id FROM b UNION SELECT live_event_id FROM show_metrics)
SELECT show_id, (show_id IN (SELECT event_id FROM {PUBLISHED}))::INT AS scheduled,
       (show_id IN (SELECT live_event_id FROM b))::INT AS broadcast,
       (show_id IN (SELECT live_event_id FROM show_metrics))::INT AS measured,
       (SELECT min(e.scheduled_start_ts) FROM live_events e JOIN {PUBLISHED} p USING (event_id)
        WHERE e.event_id = show_id) AS scheduled_start_ts,
       (SELECT sum(duration_min) FROM b WHERE live_event_id = show_id) AS broadcast_mins,
       (SELECT sum(event_duration_mins) FROM show_metrics m WHERE m.live_event_id = show_id) AS measured_mins,
       (SELECT count(DISTINCT seller_id) FROM (
            SELECT seller_id FROM {PUBLISHED} p WHERE p.event_id = show_id UNION ALL
            SELECT seller_id FROM b WHERE live_event_id = show_id UNION ALL
            SELECT seller_id FROM show_metrics m WHERE m.live_event_id = show_id)) AS sellers
FROM ids"""
