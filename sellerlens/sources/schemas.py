"""Declared schemas of the input tables.

Inputs are read with these schemas instead of inferring them, so a missing or
retyped column fails at read time rather than deep inside a report.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
B = T.BooleanType()
DT = T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "seller_snapshot": _schema(
        ("seller_id", L), ("report_dt", DT), ("seller_name", S), ("seller_category_name", S),
        ("is_test_user", I), ("activated_studio", I), ("was_initially_denied", I),
        ("ok_to_email", I), ("ok_to_call", I), ("contacted_support", I),
        ("account_created_ts", TS), ("streaming_app_submitted_ts", TS), ("studio_activated_ts", TS),
        ("first_event_created_ts", TS), ("first_listing_created_ts", TS),
        ("first_show_date", DT), ("last_show_date", DT),
        ("n_first_show", I), ("n_show_w_sales", I), ("n_order_fulfilled", I), ("n_all_fulfilled", I),
        ("days_to_second_show", I),
        ("minutes_entry_to_account_created", D), ("minutes_account_created_to_submitted", D),
        ("minutes_submitted_to_activated", D), ("minutes_activated_to_first_show", D),
        ("total_streaming_min", D),
        ("total_gmv", MONEY), ("first_show_gmv", MONEY), ("first_show_shipped_gmv", MONEY),
        ("first_show_paid_order_count", L), ("first_show_shipped_order_count", L),
        ("first_show_platform_label_cnt", L), ("first_show_off_platform_cnt", L),
        ("first_show_untracked_cnt", L), ("first_show_txn_cnt", L),
        ("first_show_first_fulfillment_ts", TS), ("first_show_all_fulfilled_ts", TS),
    ),
    "seller_dim": _schema(
        ("seller_id", S), ("geography", S), ("launch_phase", S), ("category", S), ("gmv_tier", S),
        ("onboarding_method", S), ("seller_background", S), ("expected_gmv_tier", S),
        ("seller_tenure", S), ("lead_source", S), ("seller_support_type", S),
        ("onboarded_flag", I), ("first_event_flag", I),
    ),
    "calendar_day": _schema(
        ("cal_dt", DT), ("retail_year", I), ("retail_quarter", I), ("retail_week", I),
        ("month_id", I), ("week_start", DT), ("week_end", DT), ("week_name", S),
        ("day_age", I), ("week_age", I), ("quarter_age", I), ("year_age", I),
    ),
    "clickstream": _schema(
        ("event_ts", TS), ("session_dt", DT), ("device_id", S), ("session_id", L), ("seq", I),
        ("site_id", I), ("page_id", I), ("user_id", L), ("payload", S), ("load_dt", DT),
    ),
    "sessions": _schema(
        ("device_id", S), ("session_id", L), ("session_dt", DT), ("site_id", I),
        ("signed_in_user_id", L), ("mapped_user_id", L), ("excluded", I), ("channel", I),
        ("session_start_ts", TS),
    ),
    "live_events": _schema(
        ("event_id", S), ("host_ids", T.ArrayType(S, True)), ("creation_time", TS),
        ("scheduled_start_ts", TS), ("visibility", S), ("environment", S), ("is_deleted", B),
        ("dt", DT),
    ),
    "event_listings": _schema(
        ("event_id", S), ("item_id", L), ("category_name", S), ("is_deleted", B), ("dt", DT),
    ),
    "listing_items": _schema(
        ("item_id", L), ("created_ts", TS), ("end_dt", DT), ("app_id", I), ("title", S),
    ),
    "show_activity": _schema(
        ("seller_id", L), ("cal_dt", DT), ("start_ts", TS), ("duration_min", D),
        ("is_deleted", I), ("live_event_id", S),
    ),
    "show_metrics": _schema(
        ("live_event_id", S), ("seller_id", L), ("event_dt", DT), ("vertical", S),
        ("vertical_group", S), ("seller_country", S), ("start_ts", TS), ("end_ts", TS),
        ("gmv_during", MONEY), ("avg_starting_bid_amt", MONEY), ("avg_final_bid_amt", MONEY),
        ("event_duration_mins", D), ("avg_pin_duration_proxy_mins", D),
        ("avg_watch_duration_secs", D), ("avg_time_in_stream_mins", D),
        ("total_items_listed", L), ("total_items_pinned", L), ("total_items_not_pinned", L),
        ("total_bin_items", L), ("total_auction_items", L), ("bin_items_pinned", L),
        ("auction_items_pinned", L), ("items_sold_during", L), ("auction_items_sold", L),
        ("pinned_items_sold_during", L), ("featured_auction_items_sold", L),
        ("featured_bin_items_sold", L), ("auction_items_with_bids", L), ("total_bids", L),
        ("unique_bidders", L), ("total_unique_viewers", L), ("quality_viewers", L),
        ("bounced_viewers", L), ("engaged_viewers", L), ("chats_sent_global", L),
        ("chats_pinned_global", L), ("chats_bookmarked_global", L),
        ("preset_chats_saved_global", L), ("users_muted_global", L), ("quiz_start_count", L),
        ("poll_start_count", L), ("notice_toggle_count", L), ("add_listing_in_stream_count", L),
        ("auction_reset_count", L), ("stream_proxy_fired", I),
        ("avg_bid_price_realization_pct", D), ("pct_items_purchasable", D),
        ("pct_items_visible", D), ("gmv_per_streaming_hour", D),
        ("sell_through_rate_all_pct", D), ("quality_viewer_rate_pct", D),
    ),
    "demand_weekly": _schema(
        ("retail_year", I), ("retail_week", I), ("site_id", I), ("vertical", S), ("category", S),
        ("traffic_group", S), ("traffic_source", S), ("viewer_type", S), ("buyer_type", S),
        ("buyer_segment", S), ("views", L), ("quality_views", L), ("bidding_views", L),
        ("buying_views", L), ("items_bought", L), ("overall_bidding_views", L), ("gmv", MONEY),
    ),
    "seller_applications": _schema(
        ("seller_id", L), ("program", S), ("step", S), ("step_ts", TS), ("queue_type", S),
    ),
}
