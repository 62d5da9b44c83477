"""Reference SQL (DuckDB) for the show-setup reports.

Each constant states what a report returns over the input tables registered
as views under their own names, reusing the store's reference statements.
Period columns of a day: the day, its retail week bounds (NULL outside the
calendar) and its ``yyyy-MM`` month.
"""

from __future__ import annotations

from sellerlens.plans.clicks_sql import AS_OF
from sellerlens.plans.store_sql import (
    COMPLETION_RATE_FACTS,
    COMPLETION_TIME_FACTS,
    LISTING_ADOPTION,
    SELLER_FIRST_SHOW_FUNNEL,
    STORE_CTES,
)

DIMS = "geography, launch_phase, category, gmv_tier, onboarding_method, seller_background"
DIMS4 = "geography, launch_phase, category, gmv_tier"
D_DIMS = ", ".join(f"d.{c.strip()}" for c in DIMS.split(","))
D_DIMS4 = ", ".join(f"d.{c.strip()}" for c in DIMS4.split(","))
CREATE_LABELS = "('Create Event - CTA Click', 'Create First Event - CTA Click')"


def by_period(inner: str, keys: str, measures: str) -> str:
    """``inner`` (a relation with ``dt``) aggregated per (dt, keys) with the period columns."""
    key_list = f", {keys}" if keys else ""
    return f"""
SELECT a.dt, c.week_start, c.week_end, strftime(a.dt, '%Y-%m') AS month{', ' + ', '.join('a.' + k.strip() for k in keys.split(',')) if keys else ''},
       a.* EXCLUDE (dt{key_list})
FROM (SELECT dt{key_list}, {measures} FROM {inner} GROUP BY ALL) a
LEFT JOIN calendar_day c ON c.cal_dt = a.dt"""


def _q(col: str, q: float) -> str:
    return f"quantile_disc({col}, {q})"


ACTIONS = "count(DISTINCT (session_dt, device_id, session_id, seq))"

SETUP_SUCCESS = f"""WITH {STORE_CTES},
per_seller AS (
    SELECT dt, seller_id, max(c) AS c, max(p) AS p FROM (
        SELECT session_dt AS dt, user_id AS seller_id, 1 AS c, 0 AS p FROM create_clicks
        UNION ALL
        SELECT creation_dt, seller_id, 0, 1 FROM published
    ) WHERE seller_id IS NOT NULL GROUP BY ALL
),
x AS (SELECT s.*, {D_DIMS} FROM per_seller s LEFT JOIN lookup d ON d.sid = s.seller_id)
{by_period('x', DIMS, 'sum(c)::BIGINT AS clickers, sum(p)::BIGINT AS publishers')}"""

SETUP_FUNNEL = f"""WITH {STORE_CTES},
base AS (
    SELECT DISTINCT seller_id, studio_activated_ts::DATE AS dt FROM seller_snapshot
    WHERE report_dt = (SELECT max(report_dt) FROM seller_snapshot) AND is_test_user = 0
      AND studio_activated_ts IS NOT NULL
),
rf AS (SELECT * FROM ({COMPLETION_RATE_FACTS})),
ad AS (SELECT * FROM ({LISTING_ADOPTION})),
fs AS (SELECT * FROM ({SELLER_FIRST_SHOW_FUNNEL})),
flags AS (
    SELECT b.seller_id, b.dt,
           b.seller_id IN (SELECT seller_id FROM rf WHERE metric_name = 'event_completion' AND numerator > 0) AS p,
           b.seller_id IN (SELECT seller_id FROM ad) AS l,
           b.seller_id IN (SELECT seller_id FROM fs WHERE streamed_14d = 1) AS s
    FROM base b
),
x AS (SELECT f.*, {D_DIMS} FROM flags f LEFT JOIN lookup d ON d.sid = f.seller_id)
{by_period('x', DIMS, '''count(DISTINCT seller_id) AS activated,
    count(DISTINCT seller_id) FILTER (WHERE p) AS published,
    count(DISTINCT seller_id) FILTER (WHERE l) AS with_listing,
    count(DISTINCT seller_id) FILTER (WHERE p AND l) AS show_ready,
    count(DISTINCT seller_id) FILTER (WHERE s) AS streamed_14d''')}"""

EVENT_COMPLETION_DAILY = f"""WITH x AS (SELECT * FROM ({COMPLETION_RATE_FACTS}) WHERE metric_name = 'event_completion')
{by_period('x', DIMS, 'sum(numerator)::BIGINT AS events_published, sum(denominator)::BIGINT AS create_clicks')}"""

LISTING_COMPLETION_DAILY = f"""WITH x AS (SELECT * FROM ({COMPLETION_RATE_FACTS}) WHERE metric_name = 'listing_completion')
{by_period('x', DIMS, 'sum(numerator)::BIGINT AS listings_completed, sum(denominator)::BIGINT AS listings_started')}"""

CTA_ENTRY_POINTS = f"""WITH {STORE_CTES},
x AS (SELECT session_dt AS dt, * FROM create_clicks)
{by_period('x', 'event_type', f'{ACTIONS} AS actions, count(DISTINCT user_id) AS sellers')}"""

EXPRESS_ADOPTION_DAILY = f"""WITH x AS ({LISTING_ADOPTION})
{by_period('x', DIMS, '''sum(total_listings)::BIGINT AS total_listings,
    sum(express_listings)::BIGINT AS express_listings, sum(case_break_listings)::BIGINT AS case_break_listings''')}"""

LISTINGS_PER_EVENT = f"""WITH x AS ({LISTING_ADOPTION})
{by_period('x', DIMS, '''count(DISTINCT event_id) AS shows, sum(total_listings)::BIGINT AS total_listings,
    sum(express_listings)::BIGINT AS express_listings''')}"""

IMPORT_PATHS = f"""WITH {STORE_CTES},
x AS (SELECT session_dt AS dt, * EXCLUDE (dt) FROM listing_clicks
      WHERE sid IN ('listing.import.start', 'listing.import.csv', 'listing.import.sheet',
                    'listing.import.prior', 'listing.import.bulk', 'listing.import.other'))
{by_period('x', 'sid', f'{ACTIONS} AS actions, count(DISTINCT user_id) AS sellers')}"""


def _row_counts(counts: dict[str, str]) -> str:
    return ", ".join(f"count(*) FILTER (WHERE sid = '{sid}') AS {name}" for name, sid in counts.items())


RECOMMENDATION_QUALITY = f"""WITH {STORE_CTES},
x AS (SELECT * FROM listing_clicks)
{by_period('x', '', _row_counts({
    'impressions': 'listing.module.view', 'category_overrides': 'listing.rec.category_override',
    'shipping_overrides': 'listing.rec.shipping_override', 'conversions': 'listing.create.done',
    'dismissals': 'listing.rec.dismiss', 'edits': 'listing.row.edit'}))}"""

LISTING_ROW_EDITS = f"""WITH {STORE_CTES},
x AS (SELECT * FROM listing_clicks)
{by_period('x', '', _row_counts({
    'edits': 'listing.row.edit', 'menus': 'listing.row.menu', 'saves': 'listing.row.save',
    'closes': 'listing.row.close', 'duplicates': 'listing.row.duplicate'}))}"""

EVENT_ERROR_RATE = f"""WITH {STORE_CTES},
x AS (SELECT e.*, {D_DIMS4} FROM event_clicks e LEFT JOIN lookup d ON d.sid = e.user_id)
{by_period('x', DIMS4, f'''{ACTIONS} AS actions,
    count(DISTINCT (session_dt, device_id, session_id, seq)) FILTER (WHERE error_code <> '') AS error_actions''')}"""

ERROR_CODES = f"""WITH {STORE_CTES}
SELECT dt, error_code, {ACTIONS} AS actions, count(DISTINCT user_id) AS sellers
FROM event_clicks WHERE error_code <> '' GROUP BY ALL"""

DRAFT_TO_PUBLISH = f"""WITH {STORE_CTES},
pubs AS (SELECT DISTINCT dt, seller_id FROM event_counts WHERE events_published > 0),
x AS (
    SELECT e.*, p.seller_id IS NOT NULL AS pub
    FROM event_clicks e LEFT JOIN pubs p ON p.dt = e.dt AND p.seller_id = e.user_id
    WHERE e.event_type = 'Event Form - Save as draft or Publish'
)
{by_period('x', '', f'''{ACTIONS} AS saves, count(DISTINCT user_id) AS savers,
    count(DISTINCT user_id) FILTER (WHERE pub) AS savers_published''')}"""

EDITS_BEFORE_PUBLISH = f"""WITH {STORE_CTES},
x AS (
    SELECT dt, user_id, {ACTIONS} AS k FROM event_clicks
    WHERE event_type = 'Event Form - Save or Publish (secondary)' AND user_id IS NOT NULL
    GROUP BY ALL
)
{by_period('x', '', f'''count(*) AS sellers, round(avg(k)::DECIMAL(38,12), 2)::DOUBLE AS mean_saves,
    {_q('k', 0.5)}::BIGINT AS p50_saves, {_q('k', 0.9)}::BIGINT AS p90_saves''')}"""

_TIMING = f"""count(*) AS total_rows, count(*) AS matched_rows, {_q('gap_minutes', 0.5)} AS p50,
    {_q('gap_minutes', 0.75)} AS p75, {_q('gap_minutes', 0.9)} AS p90, round(avg(gap_minutes)::DECIMAL(38,12), 2)::DOUBLE AS mean_minutes"""

EVENT_TIME_DAILY = f"""WITH x AS (SELECT * FROM ({COMPLETION_TIME_FACTS})
                   WHERE metric_name = 'event_completion_time' AND gap_minutes >= 0)
{by_period('x', 'metric_name, ' + DIMS, _TIMING)}"""

LISTING_TIME_DAILY = f"""WITH x AS (SELECT * FROM ({COMPLETION_TIME_FACTS})
                   WHERE metric_name = 'listing_completion_time' AND gap_minutes >= 0)
{by_period('x', 'is_express, ' + DIMS, _TIMING)}"""

ATTRIBUTION_MATCH_RATE = f"""
WITH f AS (SELECT * FROM ({COMPLETION_TIME_FACTS}) WHERE dt >= ({AS_OF} - INTERVAL 30 DAY)::DATE),
a AS (SELECT metric_name, strftime(dt, '%Y-%m') AS month, count(*) AS outcomes,
             count(last_click_ts) AS matched FROM f GROUP BY ALL)
SELECT *, CASE WHEN outcomes = 0 THEN NULL ELSE round(100.0 * matched / outcomes, 1) END AS match_pct FROM a"""


def _same_day(nav_label: str, count_name: str) -> str:
    return f"""WITH {STORE_CTES},
seen AS (SELECT DISTINCT dt, user_id FROM nav_clicks WHERE event_type = '{nav_label}' AND user_id IS NOT NULL),
created AS (SELECT DISTINCT session_dt AS dt, user_id FROM create_clicks WHERE user_id IS NOT NULL),
x AS (
    SELECT s.dt, s.user_id, c.user_id IS NOT NULL AS conv, {D_DIMS4}
    FROM seen s
    LEFT JOIN created c ON c.dt = s.dt AND c.user_id = s.user_id
    LEFT JOIN lookup d ON d.sid = s.user_id
)
{by_period('x', DIMS4, f'count(DISTINCT user_id) AS {count_name}, count(DISTINCT user_id) FILTER (WHERE conv) AS converted')}"""


ENTRY_TO_CTA = _same_day("Studio Entry", "entrants")

IMPRESSION_TO_CTA = _same_day("Shows Page Impression", "viewers")


def _pct(num: str, den: str, places: int = 1) -> str:
    return (f"CASE WHEN ({den}) = 0 OR ({den}) IS NULL THEN NULL "
            f"ELSE round((100.0 * ({num}) / ({den}))::DECIMAL(38,12), {places})::DOUBLE END")


def _unknown(alias: str) -> str:
    return ", ".join(f"COALESCE({alias}.{c.strip()}, 'Unknown') AS {c.strip()}" for c in DIMS.split(","))


_LAST_WEEK = "(SELECT week_start - 7 FROM calendar_day WHERE day_age = 0)"
_IN_LAST_WEEK = f"BETWEEN {_LAST_WEEK} AND {_LAST_WEEK} + 6"

# The scorecard of the last complete retail week: the activation funnel of
# sellers activated that week, and show and listing completion of that week,
# grouped separately by the seller dimensions and lined up on them.
SETUP_SCORECARD = f"""
WITH act AS (
    SELECT DISTINCT seller_id FROM seller_snapshot
    WHERE report_dt = (SELECT max(report_dt) FROM seller_snapshot) AND is_test_user = 0
      AND activated_studio = 1 AND studio_activated_ts IS NOT NULL
      AND studio_activated_ts::DATE {_IN_LAST_WEEK}
),
lookup AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, TRY_CAST(trim(seller_id) AS BIGINT) AS sid,
               row_number() OVER (PARTITION BY TRY_CAST(trim(seller_id) AS BIGINT)
                                  ORDER BY starts_with(trim(seller_id), '0'), trim(seller_id)) AS rn
        FROM seller_dim WHERE regexp_matches(trim(seller_id), '^[0-9]+$')
    ) WHERE rn = 1
),
funnel AS (
    SELECT {DIMS}, count(*) AS setup_started, count(f.seller_id) AS event_created,
           count(*) FILTER (WHERE f.has_listing = 1) AS listing_ready,
           count(*) FILTER (WHERE f.streamed_14d = 1) AS streamed_14d
    FROM (SELECT a.seller_id, {_unknown('d')} FROM act a LEFT JOIN lookup d ON d.sid = a.seller_id) s
    LEFT JOIN ({SELLER_FIRST_SHOW_FUNNEL}) f ON f.seller_id = s.seller_id
    GROUP BY {DIMS}
),
ec AS (
    SELECT {_unknown('r')}, sum(numerator) AS published_events, sum(denominator) AS cta_clicks
    FROM ({COMPLETION_RATE_FACTS}) r
    WHERE metric_name = 'event_completion' AND dt {_IN_LAST_WEEK}
    GROUP BY ALL
),
la AS (
    SELECT {_unknown('x')}, sum(total_listings) AS total_listings, sum(express_listings) AS express_listings
    FROM ({LISTING_ADOPTION}) x
    WHERE dt {_IN_LAST_WEEK}
    GROUP BY ALL
)
SELECT {', '.join('f.' + c.strip() for c in DIMS.split(','))}, f.setup_started, f.listing_ready AS first_show_ready,
       {_pct('f.listing_ready', 'f.setup_started')} AS setup_success_rate_pct,
       {_pct('f.event_created', 'f.setup_started')} AS event_creation_rate_pct,
       {_pct('f.listing_ready', 'f.setup_started')} AS listing_readiness_rate_pct,
       {_pct('f.listing_ready', 'f.setup_started')} AS first_show_ready_rate_pct,
       {_pct('f.streamed_14d', 'f.setup_started')} AS fourteen_day_first_show_rate_pct,
       {_pct('ec.published_events', 'ec.cta_clicks')} AS event_completion_rate_pct,
       {_pct('ec.cta_clicks - ec.published_events', 'ec.cta_clicks')} AS event_abandonment_rate_pct,
       {_pct('la.express_listings', 'la.total_listings')} AS express_listing_adoption_pct,
       la.total_listings::BIGINT AS total_listings, la.express_listings::BIGINT AS express_listings,
       ec.cta_clicks::BIGINT AS cta_clicks, ec.published_events::BIGINT AS published_events
FROM funnel f
LEFT JOIN ec USING ({DIMS})
LEFT JOIN la USING ({DIMS})"""
