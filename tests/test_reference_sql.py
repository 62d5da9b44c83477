"""Each job against its plain-SQL statement, run by DuckDB over the same tables.

Both sides read the sample tables and the small odd copy; results must hold the
same rows (order ignored unless the job orders them), numbers within 1e-6.
"""

from __future__ import annotations

import pytest
from compare import assert_same_rows

from sellerlens.plans import (
    analyses,
    analyses_sql,
    clicks,
    clicks_sql,
    demand,
    demand_sql,
    executive,
    executive_sql,
    lifecycle,
    lifecycle_sql,
    peers,
    reconciliation,
    registration,
    registration_sql,
    rollups,
    rollups_sql,
    sellers,
    sellers_sql,
    serving,
    setup,
    setup_sql,
    shipment,
    shipment_sql,
    shows,
    shows_sql,
    store,
    store_sql,
)

CASES = {
    "ingest_event_clicks": (clicks.ingest_event_clicks_job, clicks_sql.INGEST_EVENT_CLICKS),
    "ingest_listing_clicks": (clicks.ingest_listing_clicks_job, clicks_sql.INGEST_LISTING_CLICKS),
    "ingest_nav_clicks": (clicks.ingest_nav_clicks_job, clicks_sql.INGEST_NAV_CLICKS),
    "payload_extract": (clicks.payload_extract_job, clicks_sql.PAYLOAD_EXTRACT),
    "click_profile": (clicks.click_profile_job, clicks_sql.CLICK_PROFILE),
    "daily_action_counts": (clicks.daily_action_counts_job, clicks_sql.DAILY_ACTION_COUNTS),
    "snapshot_on_date": (sellers.snapshot_on_date_job, executive_sql.SNAPSHOT_ON_DATE),
    "snapshot_latest": (sellers.snapshot_latest_job, executive_sql.SNAPSHOT_LATEST),
    "seller_dim_clean": (sellers.seller_dim_clean_job, executive_sql.SELLER_DIM_CLEAN),
    "exec_outcome_rates": (executive.outcome_rates_job, executive_sql.EXEC_OUTCOME_RATES),
    "exec_gmv_per_hour": (executive.gmv_per_hour_job, executive_sql.EXEC_GMV_PER_HOUR),
    "exec_repeat_rate": (executive.repeat_rate_job, executive_sql.EXEC_REPEAT_RATE),
    "exec_fulfillment_rate": (executive.fulfillment_rate_job, executive_sql.EXEC_FULFILLMENT_RATE),
    "exec_retention": (executive.retention_job, executive_sql.EXEC_RETENTION),
    "exec_velocity": (executive.velocity_job, executive_sql.EXEC_VELOCITY),
    "exec_support_contact_rate": (executive.support_contact_rate_job, executive_sql.EXEC_SUPPORT_CONTACT_RATE),
    "exec_cohort_trend": (executive.cohort_trend_job, executive_sql.EXEC_COHORT_TREND),
    "reg_funnel": (registration.funnel_job, registration_sql.REG_FUNNEL),
    "reg_approval_time": (registration.approval_time_job, registration_sql.REG_APPROVAL_TIME),
    "reg_phase_timing": (registration.phase_timing_job, registration_sql.REG_PHASE_TIMING),
    "reg_manual_review_rate": (registration.manual_review_rate_job, registration_sql.REG_MANUAL_REVIEW_RATE),
    "reg_cohort_trend": (registration.cohort_trend_job, registration_sql.REG_COHORT_TREND),
    "reg_seller_status": (registration.seller_status_job, registration_sql.REG_SELLER_STATUS),
    "registration_funnel_rollup": (registration.funnel_rollup_plan, registration_sql.REGISTRATION_FUNNEL_ROLLUP),
    "registration_rollup_rates": (registration.rollup_rates_job, registration_sql.REGISTRATION_ROLLUP_RATES),
    "funnel_monotonicity_check": (registration.monotonicity_check_job, registration_sql.FUNNEL_MONOTONICITY_CHECK),
    "published_events": (store.published_events_job, store_sql.PUBLISHED_EVENTS),
    "event_completion_counts": (store.event_completion_counts_job, store_sql.EVENT_COMPLETION_COUNTS),
    "event_completion_time": (store.event_completion_time_job, store_sql.EVENT_COMPLETION_TIME),
    "listing_completion_counts": (store.listing_completion_counts_job, store_sql.LISTING_COMPLETION_COUNTS),
    "listing_adoption": (store.listing_adoption_job, store_sql.LISTING_ADOPTION),
    "listing_completion_time": (store.listing_completion_time_job, store_sql.LISTING_COMPLETION_TIME),
    "completion_rate_facts": (store.completion_rate_facts_job, store_sql.COMPLETION_RATE_FACTS),
    "completion_time_facts": (store.completion_time_facts_job, store_sql.COMPLETION_TIME_FACTS),
    "seller_first_show_funnel": (store.seller_first_show_funnel_job, store_sql.SELLER_FIRST_SHOW_FUNNEL),
    "rate_by_day": (analyses.rate_by_day_job, analyses_sql.RATE_BY_DAY),
    "rate_by_week": (analyses.rate_by_week_job, analyses_sql.RATE_BY_WEEK),
    "rate_by_segment": (analyses.rate_by_segment_job, analyses_sql.RATE_BY_SEGMENT),
    "rates_side_by_side": (analyses.rates_side_by_side_job, analyses_sql.RATES_SIDE_BY_SIDE),
    "time_by_day": (analyses.time_by_day_job, analyses_sql.TIME_BY_DAY),
    "time_by_express": (analyses.time_by_express_job, analyses_sql.TIME_BY_EXPRESS),
    "time_by_segment": (analyses.time_by_segment_job, analyses_sql.TIME_BY_SEGMENT),
    "adoption_by_event": (analyses.adoption_by_event_job, analyses_sql.ADOPTION_BY_EVENT),
    "adoption_by_day": (analyses.adoption_by_day_job, analyses_sql.ADOPTION_BY_DAY),
    "setup_success": (setup.setup_success_job, setup_sql.SETUP_SUCCESS),
    "setup_funnel": (setup.setup_funnel_job, setup_sql.SETUP_FUNNEL),
    "event_completion_daily": (setup.event_completion_daily_job, setup_sql.EVENT_COMPLETION_DAILY),
    "cta_entry_points": (setup.cta_entry_points_job, setup_sql.CTA_ENTRY_POINTS),
    "listing_completion_daily": (setup.listing_completion_daily_job, setup_sql.LISTING_COMPLETION_DAILY),
    "express_adoption_daily": (setup.express_adoption_daily_job, setup_sql.EXPRESS_ADOPTION_DAILY),
    "listings_per_event": (setup.listings_per_event_job, setup_sql.LISTINGS_PER_EVENT),
    "import_paths": (setup.import_paths_job, setup_sql.IMPORT_PATHS),
    "recommendation_quality": (setup.recommendation_quality_job, setup_sql.RECOMMENDATION_QUALITY),
    "event_error_rate": (setup.event_error_rate_job, setup_sql.EVENT_ERROR_RATE),
    "error_codes": (setup.error_codes_job, setup_sql.ERROR_CODES),
    "draft_to_publish": (setup.draft_to_publish_job, setup_sql.DRAFT_TO_PUBLISH),
    "edits_before_publish": (setup.edits_before_publish_job, setup_sql.EDITS_BEFORE_PUBLISH),
    "listing_row_edits": (setup.listing_row_edits_job, setup_sql.LISTING_ROW_EDITS),
    "event_time_daily": (setup.event_time_daily_job, setup_sql.EVENT_TIME_DAILY),
    "listing_time_daily": (setup.listing_time_daily_job, setup_sql.LISTING_TIME_DAILY),
    "attribution_match_rate": (setup.attribution_match_rate_job, setup_sql.ATTRIBUTION_MATCH_RATE),
    "setup_scorecard": (setup.setup_scorecard_job, setup_sql.SETUP_SCORECARD),
    "entry_to_cta": (setup.entry_to_cta_job, setup_sql.ENTRY_TO_CTA),
    "impression_to_cta": (setup.impression_to_cta_job, setup_sql.IMPRESSION_TO_CTA),
    "show_gmv_per_hour": (shows.gmv_per_hour_job, shows_sql.SHOW_GMV_PER_HOUR),
    "show_viewers": (shows.viewers_job, shows_sql.SHOW_VIEWERS),
    "show_chat_adoption": (shows.chat_adoption_job, shows_sql.SHOW_CHAT_ADOPTION),
    "show_tool_adoption": (shows.tool_adoption_job, shows_sql.SHOW_TOOL_ADOPTION),
    "show_inventory": (shows.inventory_job, shows_sql.SHOW_INVENTORY),
    "show_featured_split": (shows.featured_split_job, shows_sql.SHOW_FEATURED_SPLIT),
    "show_bidding": (shows.bidding_job, shows_sql.SHOW_BIDDING),
    "show_guardrails": (shows.guardrails_job, shows_sql.SHOW_GUARDRAILS),
    "show_detail": (shows.detail_job, shows_sql.SHOW_DETAIL),
    "show_daily_trend": (shows.daily_trend_job, shows_sql.SHOW_DAILY_TREND),
    "show_metrics_rollup": (shows.show_rollup_plan, shows_sql.SHOW_METRICS_ROLLUP),
    "show_rollup_rates": (shows.rollup_rates_job, shows_sql.SHOW_ROLLUP_RATES),
    "kpi_component_feed": (serving.kpi_component_feed_job, shows_sql.KPI_COMPONENT_FEED),
    "kpi_tiles": (serving.kpi_tiles_job, shows_sql.KPI_TILES),
    "demand_funnel_rollup": (demand.demand_funnel_rollup_job, demand_sql.DEMAND_FUNNEL_ROLLUP),
    "regrain_components": (serving.regrain_components_job, shows_sql.REGRAIN_COMPONENTS),
    "kpi_trend_feed": (serving.kpi_trend_feed_job, shows_sql.KPI_TREND_FEED),
    "shipment_metrics_long": (shipment.shipment_plan, shipment_sql.SHIPMENT_METRICS_LONG),
    "shipment_rates": (shipment.shipment_rates_job, shipment_sql.SHIPMENT_RATES),
    "retail_calendar": (sellers.retail_calendar_job, sellers_sql.RETAIL_CALENDAR),
    "current_retail_weeks": (sellers.current_retail_weeks_job, sellers_sql.CURRENT_RETAIL_WEEKS),
    "event_metrics_rollup": (rollups.event_metrics_rollup_job, rollups_sql.EVENT_METRICS_ROLLUP),
    "listing_metrics_rollup": (rollups.listing_metrics_rollup_job, rollups_sql.LISTING_METRICS_ROLLUP),
    "setup_rollup_rates": (rollups.setup_rollup_rates_job, rollups_sql.SETUP_ROLLUP_RATES),
    "seller_lifecycle": (lifecycle.seller_lifecycle_job, lifecycle_sql.SELLER_LIFECYCLE),
    "streaming_retention": (lifecycle.streaming_retention_job, lifecycle_sql.STREAMING_RETENTION),
    "setup_click_paths": (clicks.click_paths_job, lifecycle_sql.SETUP_CLICK_PATHS),
    "seller_peer_report": (peers.peer_report_job, lifecycle_sql.SELLER_PEER_REPORT),
    "gmv_per_hour_drivers": (peers.gmv_per_hour_drivers_job, lifecycle_sql.GMV_PER_HOUR_DRIVERS),
    "show_reconciliation": (reconciliation.show_reconciliation_job, lifecycle_sql.SHOW_RECONCILIATION),
    "activation_funnel_rollup": (rollups.activation_funnel_rollup_job, rollups_sql.ACTIVATION_FUNNEL_ROLLUP),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, dataset, name):
    tables_dir, con = dataset
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables_dir), con, sql)
