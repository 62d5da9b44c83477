"""Reference SQL (DuckDB) for the registration reports and the registration funnel table.

Each constant states what a report returns over the input tables registered as
views under their own names.
"""

from __future__ import annotations

from sellerlens.plans.executive_sql import AS_OF, SNAPSHOT

DIMS = ("geography", "launch_phase", "category", "gmv_tier", "onboarding_method", "seller_background")


def _pct(num: str, den: str, places: int = 1) -> str:
    return f"CASE WHEN {den} = 0 THEN NULL ELSE round(100.0 * {num} / {den}, {places}) END"


def _ratio(num: str, den: str) -> str:
    return f"CASE WHEN {den} = 0 OR {den} IS NULL THEN NULL ELSE {num}::DOUBLE / {den} END"


# The seller lookup keyed by long id: one row per seller, the unpadded key wins.
SELLER_LOOKUP = """(
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, TRY_CAST(trim(seller_id) AS BIGINT) AS sid,
               row_number() OVER (PARTITION BY TRY_CAST(trim(seller_id) AS BIGINT)
                                  ORDER BY starts_with(trim(seller_id), '0'), trim(seller_id)) AS rn
        FROM seller_dim
        WHERE regexp_matches(trim(seller_id), '^[0-9]+$')
    ) WHERE rn = 1
)"""


def dims_unknown(alias: str = "d") -> str:
    return ", ".join(f"COALESCE({alias}.{c}, 'Unknown') AS {c}" for c in DIMS)


def grains(source: str, date_col: str) -> str:
    """Rows of ``source`` once per grain they belong to, with timeframe and label.

    Weekly copies only for complete retail weeks (week age below 0).
    """
    return f"""(
    SELECT 'Daily' AS timeframe, strftime(s.{date_col}, '%Y-%m-%d') AS label, s.*
    FROM {source} s WHERE s.{date_col} IS NOT NULL
    UNION ALL
    SELECT 'Weekly', c.week_name, s.*
    FROM {source} s JOIN calendar_day c ON c.cal_dt = s.{date_col} WHERE c.week_age < 0
    UNION ALL
    SELECT 'Monthly', strftime(s.{date_col}, '%Y%m'), s.*
    FROM {source} s WHERE s.{date_col} IS NOT NULL
    UNION ALL
    SELECT 'Overall', 'Overall', s.*
    FROM {source} s WHERE s.{date_col} IS NOT NULL
)"""


DIM_LIST = ", ".join(DIMS)

REG_FUNNEL = f"""
WITH c AS (
    SELECT count(*) AS total_in_funnel,
           count(account_created_ts) AS n_acct_created,
           count(streaming_app_submitted_ts) AS n_app_submitted,
           count(*) FILTER (WHERE activated_studio = 1) AS n_activated
    FROM {SNAPSHOT}
)
SELECT total_in_funnel, n_acct_created, {_pct('n_acct_created', 'total_in_funnel')} AS acct_creation_rate_pct,
       n_app_submitted, {_pct('n_app_submitted', 'n_acct_created')} AS submit_rate_pct,
       n_activated, {_pct('n_activated', 'n_app_submitted')} AS activation_vs_submitted_pct,
       {_pct('n_activated', 'n_acct_created')} AS activation_vs_created_pct
FROM c"""

REG_APPROVAL_TIME = f"""
WITH c AS (
    SELECT count(*) AS n_approved,
           quantile_disc(minutes_submitted_to_activated, 0.5) AS p50,
           quantile_disc(minutes_submitted_to_activated, 0.9) AS p90,
           count(*) FILTER (WHERE was_initially_denied = 1 AND activated_studio = 1) AS n_denied_then_approved
    FROM {SNAPSHOT}
    WHERE streaming_app_submitted_ts IS NOT NULL AND minutes_submitted_to_activated IS NOT NULL
)
SELECT n_approved, round(p50, 1) AS p50_minutes, round(p90, 1) AS p90_minutes, round(p50 / 60, 2) AS p50_hours,
       n_denied_then_approved, {_pct('n_denied_then_approved', 'n_approved')} AS reapproval_pct
FROM c"""

REG_PHASE_TIMING = f"""
WITH long AS (
    SELECT 'entry_to_account' AS phase, 'minutes' AS unit, minutes_entry_to_account_created AS v FROM {SNAPSHOT}
    UNION ALL
    SELECT 'account_to_submitted', 'hours', minutes_account_created_to_submitted / 60 FROM {SNAPSHOT}
    UNION ALL
    SELECT 'submitted_to_activated', 'minutes', minutes_submitted_to_activated FROM {SNAPSHOT}
    UNION ALL
    SELECT 'activated_to_first_show', 'days', minutes_activated_to_first_show / 1440 FROM {SNAPSHOT}
)
SELECT phase, unit, count(v) AS n, round(quantile_disc(v, 0.5), 1) AS p50, round(quantile_disc(v, 0.9), 1) AS p90
FROM long GROUP BY phase, unit"""

REG_MANUAL_REVIEW_RATE = f"""
WITH p AS (SELECT 'LIVE_OPEN' AS program),
app AS (
    SELECT p.program, count(DISTINCT a.seller_id) AS applicants,
           count(DISTINCT m.seller_id) AS manual
    FROM p
    LEFT JOIN (SELECT DISTINCT program, seller_id FROM seller_applications) a ON a.program = p.program
    LEFT JOIN (SELECT DISTINCT seller_id FROM seller_applications
               WHERE step = 'QUEUED' AND upper(trim(queue_type)) = 'MANUAL') m ON m.seller_id = a.seller_id
    GROUP BY p.program
)
SELECT program, applicants, manual, {_pct('manual', 'applicants')} AS manual_review_pct FROM app"""

REG_COHORT_TREND = f"""
WITH c AS (
    SELECT streaming_app_submitted_ts::DATE AS submit_dt, count(*) AS submitted,
           count(*) FILTER (WHERE activated_studio = 1) AS activated,
           quantile_disc(minutes_submitted_to_activated, 0.5) AS m1,
           quantile_disc(minutes_activated_to_first_show / 1440, 0.5) AS m2
    FROM {SNAPSHOT}
    WHERE streaming_app_submitted_ts IS NOT NULL
    GROUP BY 1
)
SELECT submit_dt, submitted, activated, {_pct('activated', 'submitted')} AS activation_pct,
       round(m1, 1) AS med_approval_minutes, round(m2, 1) AS med_days_to_first_show
FROM c"""

REG_SELLER_STATUS = f"""
SELECT seller_id, seller_name, seller_category_name, account_created_ts, streaming_app_submitted_ts,
       activated_studio, was_initially_denied, round(minutes_submitted_to_activated, 1) AS approval_time_min,
       ok_to_email, ok_to_call,
       CASE WHEN activated_studio = 1 THEN 'LPG Granted'
            WHEN streaming_app_submitted_ts IS NOT NULL AND activated_studio = 0 THEN 'Pending Review'
            WHEN account_created_ts IS NOT NULL AND streaming_app_submitted_ts IS NULL THEN 'App Not Submitted'
            ELSE 'Account Not Created' END AS onboarding_status
FROM {SNAPSHOT}"""

# The newest snapshot, one row per seller, with cohort date and dimensions.
_FUNNEL_BASE = f"""(
    SELECT s.*, s.account_created_ts::DATE AS cohort_dt, {dims_unknown()}
    FROM (SELECT DISTINCT ON (seller_id) * FROM seller_snapshot
          WHERE report_dt = (SELECT max(report_dt) FROM seller_snapshot) AND is_test_user = 0) s
    LEFT JOIN {SELLER_LOOKUP} d ON d.sid = s.seller_id
)"""

REGISTRATION_FUNNEL_ROLLUP = f"""
SELECT timeframe, label, {DIM_LIST},
       count(DISTINCT seller_id) AS accounts,
       count(DISTINCT seller_id) FILTER (WHERE activated_studio = 1) AS activated,
       count(DISTINCT seller_id) FILTER (WHERE activated_studio = 1 AND first_event_created_ts IS NOT NULL)
           AS first_event,
       count(DISTINCT seller_id) FILTER (WHERE activated_studio = 1 AND first_listing_created_ts IS NOT NULL)
           AS first_listing,
       count(DISTINCT seller_id) FILTER (WHERE activated_studio = 1 AND n_first_show = 1) AS first_broadcast,
       0::BIGINT AS shipping_policy, 0::BIGINT AS tutorial
FROM {grains(_FUNNEL_BASE, 'cohort_dt')}
GROUP BY ALL"""

REGISTRATION_ROLLUP_RATES = f"""
WITH r AS ({REGISTRATION_FUNNEL_ROLLUP}),
s AS (
    SELECT timeframe, label, sum(accounts) AS accounts, sum(activated) AS activated,
           sum(first_event) AS first_event, sum(first_listing) AS first_listing,
           sum(first_broadcast) AS first_broadcast
    FROM r WHERE timeframe = 'Overall' GROUP BY ALL
)
SELECT timeframe, label, {_ratio('activated', 'accounts')} AS activation_rate,
       {_ratio('first_event', 'activated')} AS event_rate, {_ratio('first_listing', 'activated')} AS listing_rate,
       {_ratio('first_broadcast', 'activated')} AS broadcast_rate,
       {_ratio('first_broadcast', 'accounts')} AS broadcast_of_accounts
FROM s"""

FUNNEL_MONOTONICITY_CHECK = f"""
WITH r AS ({REGISTRATION_FUNNEL_ROLLUP})
SELECT * FROM (
    SELECT timeframe, label, {DIM_LIST},
           CASE WHEN activated > accounts THEN 'activated>accounts'
                WHEN first_event > activated THEN 'first_event>activated'
                WHEN first_listing > activated THEN 'first_listing>activated'
                WHEN first_broadcast > activated THEN 'first_broadcast>activated' END AS violation
    FROM r
) WHERE violation IS NOT NULL"""
