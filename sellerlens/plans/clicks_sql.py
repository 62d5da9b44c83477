"""Reference SQL (DuckDB) for the click jobs, written in the plain shape.

Each constant states what a click query returns over the input tables
registered as views under their own names; the tests run it and compare it
with the Spark plan. ``AS_OF`` is the calendar's current date.
"""

from __future__ import annotations

AS_OF = "(SELECT cal_dt FROM calendar_day WHERE day_age = 0)"


def _kv(key: str) -> str:
    return (f"CASE WHEN regexp_matches(payload, '(^|&){key}=') "
            f"THEN regexp_extract(payload, '(?:^|&){key}=([^&]*)', 1) END")


def _json(key: str) -> str:
    tok = f"""regexp_extract(payload, '"{key}"\\s*:\\s*("(?:[^"\\\\]|\\\\.)*"|[^,}}\\s]*)', 1)"""
    return (f"""CASE WHEN NOT regexp_matches(payload, '"{key}"\\s*:') THEN NULL """
            f"""WHEN {tok} = 'null' THEN NULL """
            f"""WHEN starts_with({tok}, '"') THEN substr({tok}, 2, length({tok}) - 2) ELSE {tok} END""")


def payload_key(key: str) -> str:
    """SQL for the first occurrence of ``key`` in a ``k=v&...`` or flat JSON payload."""
    return f"(CASE WHEN starts_with(ltrim(payload), '{{') THEN {_json(key)} ELSE {_kv(key)} END)"


PARSED_FIELDS = f"""
    TRY_CAST(trim(COALESCE({payload_key('callingPage')}, {payload_key('cp')})) AS INTEGER) AS calling_page_id,
    {payload_key('fam')} AS event_family,
    {payload_key('act')} AS event_action,
    {payload_key('sid')} AS sid,
    {payload_key('mod')} AS module_id,
    {payload_key('flow')} AS onboarding_flow,
    {payload_key('tags')} AS tags,
    {payload_key('err')} AS error_code,
    TRY_CAST(trim({payload_key('show')}) AS BIGINT) AS show_id,
    {payload_key('flt')} AS filter_name"""

# Raw clicks of site 0 with the payload parsed and the acting user recovered
# from non-excluded sessions (a click without such a session stays).
CLICK_CTES = f"""
parsed AS (
    SELECT c.event_ts, c.session_dt, c.device_id, c.session_id, c.seq, c.site_id, c.page_id,
           c.user_id AS click_user, c.payload, {PARSED_FIELDS}
    FROM clickstream c
    WHERE c.site_id = 0
),
sess AS (
    SELECT DISTINCT device_id, session_id, session_dt, site_id, signed_in_user_id, mapped_user_id
    FROM sessions WHERE excluded = 0
),
resolved AS (
    SELECT p.*, COALESCE(p.click_user, s.signed_in_user_id, s.mapped_user_id) AS user_id
    FROM parsed p
    LEFT JOIN sess s
      ON s.device_id = p.device_id AND s.session_id = p.session_id
     AND s.session_dt = p.session_dt AND s.site_id = p.site_id
),
event_clicks AS (
    SELECT event_ts, session_dt, device_id, session_id, seq, site_id, page_id, calling_page_id, user_id,
           event_family, event_action, sid, module_id, onboarding_flow, tags, error_code, show_id, payload,
           CASE sid WHEN 'show.create.cta' THEN 'Create Event - CTA Click'
                    WHEN 'show.create_first.cta' THEN 'Create First Event - CTA Click'
                    WHEN 'show.form.save' THEN 'Event Form - Save as draft or Publish'
                    WHEN 'show.form.save2' THEN 'Event Form - Save or Publish (secondary)' END AS event_type,
           session_dt AS dt
    FROM resolved
    WHERE event_action = 'CLICK'
      AND sid IN ('show.create.cta', 'show.create_first.cta', 'show.form.save', 'show.form.save2')
),
listing_clicks AS (
    SELECT event_ts, session_dt, device_id, session_id, seq, site_id, page_id, calling_page_id, user_id,
           event_family, event_action, sid, module_id,
           CAST(NULL AS VARCHAR) AS onboarding_flow, CAST(NULL AS VARCHAR) AS tags,
           CAST(NULL AS VARCHAR) AS error_code, CAST(NULL AS BIGINT) AS show_id,
           filter_name, payload, sid AS event_type, session_dt AS dt
    FROM resolved
    WHERE starts_with(sid, 'listing.')
      AND (event_action = 'CLICK' OR (sid = 'listing.module.view' AND event_action = 'VIEW'))
),
nav_clicks AS (
    SELECT event_ts, session_dt, device_id, session_id, seq, site_id, page_id, calling_page_id, user_id,
           sid, module_id,
           CASE WHEN sid = 'nav.shows_page.view' THEN 'Shows Page Impression'
                WHEN sid = 'nav.studio.enter' THEN 'Studio Entry' ELSE sid END AS event_type,
           session_dt AS dt
    FROM resolved
    WHERE (sid = 'nav.shows_page.view' AND event_action = 'VIEW')
       OR (sid = 'nav.studio.enter' AND event_action = 'CLICK')
       OR (starts_with(sid, 'nav.menu.') AND event_action = 'CLICK')
)"""

LOAD_DAY = f"({AS_OF} - INTERVAL 2 DAY)::DATE"

INGEST_EVENT_CLICKS = f"""WITH {CLICK_CTES}
SELECT * FROM event_clicks WHERE dt = {LOAD_DAY}"""

INGEST_LISTING_CLICKS = f"""WITH {CLICK_CTES}
SELECT * FROM listing_clicks WHERE dt = {LOAD_DAY}"""

INGEST_NAV_CLICKS = f"""WITH {CLICK_CTES}
SELECT * FROM nav_clicks WHERE dt = {LOAD_DAY}"""

PAYLOAD_EXTRACT = f"""
SELECT session_id, seq, {PARSED_FIELDS}
FROM clickstream"""

CLICK_PROFILE = f"""WITH {CLICK_CTES},
keyed AS (SELECT *, (session_dt, device_id, session_id, seq) AS action FROM event_clicks)
SELECT event_type, page_id, calling_page_id, sid, module_id, onboarding_flow,
       count(*) AS n_rows, count(DISTINCT device_id) AS n_devices, count(DISTINCT action) AS n_actions
FROM keyed
GROUP BY ALL"""

DAILY_ACTION_COUNTS = f"""WITH {CLICK_CTES},
all_clicks AS (
    SELECT 'event' AS source, dt, event_type, session_dt, device_id, session_id, seq, user_id FROM event_clicks
    UNION ALL
    SELECT 'listing', dt, event_type, session_dt, device_id, session_id, seq, user_id FROM listing_clicks
    UNION ALL
    SELECT 'nav', dt, event_type, session_dt, device_id, session_id, seq, user_id FROM nav_clicks
)
SELECT dt, source, event_type, count(*) AS rows,
       count(DISTINCT (session_dt, device_id, session_id, seq)) AS actions,
       count(DISTINCT device_id) AS devices, count(DISTINCT user_id) AS sellers
FROM all_clicks
GROUP BY ALL"""
