"""Reference SQL (DuckDB) for the executive summary and the snapshot readers.

Each constant states what a report returns over the input tables registered as
views under their own names. ``SNAPSHOT`` is the non-test snapshot dated the
calendar's current day.
"""

from __future__ import annotations

AS_OF = "(SELECT cal_dt FROM calendar_day WHERE day_age = 0)"

SNAPSHOT = f"(SELECT * FROM seller_snapshot WHERE report_dt = {AS_OF} AND is_test_user = 0)"


def _pct(num: str, den: str, places: int = 1) -> str:
    return f"CASE WHEN {den} = 0 THEN NULL ELSE round(100.0 * {num} / {den}, {places}) END"


SNAPSHOT_ON_DATE = f"SELECT * FROM {SNAPSHOT}"

SNAPSHOT_LATEST = """
SELECT * FROM seller_snapshot
WHERE report_dt = (SELECT max(report_dt) FROM seller_snapshot) AND is_test_user = 0"""

EXEC_OUTCOME_RATES = f"""
WITH c AS (
    SELECT count(*) AS total_sellers,
           count(*) FILTER (WHERE n_first_show = 1) AS first_show_sellers,
           count(*) FILTER (WHERE n_show_w_sales = 1) AS sales_sellers,
           count(*) FILTER (WHERE n_order_fulfilled = 1) AS fulfilled_sellers,
           count(*) FILTER (WHERE n_all_fulfilled = 1) AS all_fulfilled_sellers
    FROM {SNAPSHOT}
)
SELECT total_sellers,
       first_show_sellers, {_pct('first_show_sellers', 'total_sellers')} AS first_show_pct,
       sales_sellers, {_pct('sales_sellers', 'total_sellers')} AS sales_pct,
       fulfilled_sellers, {_pct('fulfilled_sellers', 'total_sellers')} AS fulfilled_pct,
       all_fulfilled_sellers, {_pct('all_fulfilled_sellers', 'total_sellers')} AS all_fulfilled_pct
FROM c"""

EXEC_GMV_PER_HOUR = f"""
WITH s AS (
    SELECT count(*) AS streamers, sum(total_gmv)::DOUBLE AS total_gmv,
           sum(total_streaming_min) / 60.0 AS streaming_hours
    FROM {SNAPSHOT} WHERE total_streaming_min > 0
)
SELECT streamers, total_gmv, streaming_hours,
       CASE WHEN streaming_hours = 0 THEN NULL ELSE round(total_gmv / streaming_hours, 2) END AS gmv_per_hour
FROM s"""

EXEC_REPEAT_RATE = f"""
WITH c AS (
    SELECT count(*) FILTER (WHERE n_first_show = 1) AS base,
           count(*) FILTER (WHERE n_first_show = 1 AND days_to_second_show <= 14) AS repeaters
    FROM {SNAPSHOT}
)
SELECT base, repeaters, {_pct('repeaters', 'base')} AS repeat_pct FROM c"""

EXEC_FULFILLMENT_RATE = f"""
WITH c AS (
    SELECT count(*) FILTER (WHERE n_show_w_sales = 1) AS with_sales,
           count(*) FILTER (WHERE n_order_fulfilled = 1) AS fulfilled
    FROM {SNAPSHOT}
)
SELECT with_sales, fulfilled, {_pct('fulfilled', 'with_sales')} AS fulfillment_pct FROM c"""

EXEC_RETENTION = f"""
WITH c AS (
    SELECT count(*) FILTER (WHERE n_first_show = 1) AS base,
           count(*) FILTER (WHERE n_first_show = 1
                            AND last_show_date - first_show_date BETWEEN 8 AND 21) AS retained
    FROM {SNAPSHOT}
)
SELECT base, retained, {_pct('retained', 'base')} AS retention_pct FROM c"""

EXEC_VELOCITY = f"""
WITH d AS (
    SELECT first_show_date - account_created_ts::DATE AS d
    FROM {SNAPSHOT}
    WHERE account_created_ts IS NOT NULL AND first_show_date IS NOT NULL
)
SELECT count(*) AS sellers, quantile_disc(d, 0.5)::INT AS p50_days, quantile_disc(d, 0.9)::INT AS p90_days
FROM d"""

EXEC_SUPPORT_CONTACT_RATE = f"""
WITH c AS (
    SELECT count(*) AS total_sellers, count(*) FILTER (WHERE contacted_support = 1) AS contacted
    FROM {SNAPSHOT}
)
SELECT total_sellers, contacted, {_pct('contacted', 'total_sellers')} AS contact_pct FROM c"""

EXEC_COHORT_TREND = f"""
WITH c AS (
    SELECT account_created_ts::DATE AS cohort_dt, count(*) AS cohort_size,
           count(*) FILTER (WHERE n_first_show = 1) AS first_show,
           count(*) FILTER (WHERE n_show_w_sales = 1) AS sales,
           count(*) FILTER (WHERE n_order_fulfilled = 1) AS fulfilled,
           count(*) FILTER (WHERE n_all_fulfilled = 1) AS all_fulfilled,
           sum(total_gmv)::DOUBLE AS gmv, sum(total_streaming_min) AS mins,
           count(*) FILTER (WHERE n_first_show = 1 AND days_to_second_show <= 14) AS repeaters
    FROM {SNAPSHOT}
    GROUP BY 1
)
SELECT cohort_dt, cohort_size,
       {_pct('first_show', 'cohort_size')} AS first_show_pct,
       {_pct('sales', 'cohort_size')} AS sales_pct,
       {_pct('fulfilled', 'cohort_size')} AS fulfilled_pct,
       {_pct('all_fulfilled', 'cohort_size')} AS all_fulfilled_pct,
       CASE WHEN mins = 0 OR mins IS NULL THEN NULL ELSE round(gmv / (mins / 60.0), 2) END AS gmv_per_hour,
       {_pct('repeaters', 'first_show')} AS repeat_pct
FROM c
ORDER BY cohort_dt"""

SELLER_DIM_CLEAN = """
WITH k AS (
    SELECT *, TRY_CAST(trim(seller_id) AS BIGINT) AS sid,
           starts_with(trim(seller_id), '0') AS padded
    FROM seller_dim
    WHERE regexp_matches(trim(seller_id), '^[0-9]+$')
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sid ORDER BY padded, seller_id) AS rn FROM k
)
SELECT sid AS seller_id,
       nullif(trim(geography), '') AS geography, nullif(trim(launch_phase), '') AS launch_phase,
       nullif(trim(category), '') AS category, nullif(trim(gmv_tier), '') AS gmv_tier,
       nullif(trim(onboarding_method), '') AS onboarding_method,
       nullif(trim(seller_background), '') AS seller_background,
       nullif(trim(expected_gmv_tier), '') AS expected_gmv_tier,
       nullif(trim(seller_tenure), '') AS seller_tenure, nullif(trim(lead_source), '') AS lead_source,
       nullif(trim(seller_support_type), '') AS seller_support_type,
       onboarded_flag, first_event_flag
FROM ranked WHERE rn = 1"""
