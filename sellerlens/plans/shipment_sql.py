"""Reference SQL (DuckDB) for the first-show shipment table and its rates."""

from __future__ import annotations

from sellerlens.plans.registration_sql import DIM_LIST, SELLER_LOOKUP, dims_unknown, grains

# Metric name, numerator column, denominator column.
METRICS = (
    ("any_shipped", "n_order_fulfilled", "n_show_w_sales"),
    ("all_shipped", "n_all_fulfilled", "n_show_w_sales"),
    ("shipped_gmv", "first_show_shipped_gmv", "first_show_gmv"),
    ("shipped_orders", "first_show_shipped_order_count", "first_show_paid_order_count"),
    ("platform_label", "first_show_platform_label_cnt", "first_show_shipped_order_count"),
    ("own_carrier", "first_show_off_platform_cnt", "first_show_shipped_order_count"),
    ("untracked", "first_show_untracked_cnt", "first_show_shipped_order_count"),
)

_BASE = f"""(
    SELECT s.*, s.account_created_ts::DATE AS cohort_dt, {dims_unknown()}
    FROM (SELECT DISTINCT ON (seller_id) * FROM seller_snapshot
          WHERE report_dt = (SELECT max(report_dt) FROM seller_snapshot) AND is_test_user = 0) s
    LEFT JOIN {SELLER_LOOKUP} d ON d.sid = s.seller_id
)"""

_LONG = " UNION ALL ".join(
    f"SELECT seller_id, timeframe, label, '{m}' AS metric_name, {n}::DOUBLE AS numerator, "
    f"{d}::DOUBLE AS denominator, {DIM_LIST} FROM g" for m, n, d in METRICS)

SHIPMENT_METRICS_LONG = f"WITH g AS (SELECT * FROM {grains(_BASE, 'cohort_dt')}) {_LONG}"

SHIPMENT_RATES = f"""
WITH l AS ({SHIPMENT_METRICS_LONG})
SELECT label, metric_name, sum(numerator) AS numerator, sum(denominator) AS denominator,
       CASE WHEN sum(denominator) = 0 OR sum(denominator) IS NULL THEN NULL
            ELSE sum(numerator) / sum(denominator) END AS rate
FROM l WHERE timeframe = 'Overall' GROUP BY ALL"""
