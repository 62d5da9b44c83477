"""Reference SQL (DuckDB) for the in-show reports of one day and the trend feed.

Each constant states what a report returns over ``show_metrics`` registered as
a view; the report day is two days before the calendar's current day.
"""

from __future__ import annotations

from sellerlens.plans.clicks_sql import AS_OF

DAY = f"(SELECT * FROM show_metrics WHERE event_dt = ({AS_OF} - INTERVAL 2 DAY)::DATE)"


def _pct(num: str, den: str, places: int = 1, scale: str = "100.0") -> str:
    return (f"CASE WHEN ({den}) = 0 OR ({den}) IS NULL THEN NULL "
            f"ELSE round(({scale} * ({num}) / ({den}))::DECIMAL(38,12), {places})::DOUBLE END")


def _mean(col: str, places: int = 1) -> str:
    return f"round(avg({col})::DECIMAL(38,12), {places})::DOUBLE"


SHOW_GMV_PER_HOUR = f"""
WITH a AS (
    SELECT count(DISTINCT live_event_id) AS shows, count(DISTINCT seller_id) AS sellers,
           sum(gmv_during) AS gmv, sum(items_sold_during) AS units, sum(event_duration_mins) / 60.0 AS hours
    FROM {DAY}
)
SELECT shows, sellers, gmv, units, hours, {_pct('gmv', 'hours', 2, '1.0')} AS gmv_per_hour FROM a"""

SHOW_VIEWERS = f"""
SELECT {_mean('total_unique_viewers')} AS mean_viewers,
       quantile_disc(total_unique_viewers, 0.5) AS p50_viewers,
       quantile_disc(total_unique_viewers, 0.9) AS p90_viewers,
       {_mean('quality_viewers')} AS mean_quality,
       quantile_disc(quality_viewers, 0.5) AS p50_quality, quantile_disc(quality_viewers, 0.9) AS p90_quality,
       sum(total_unique_viewers) AS total_viewers,
       {_pct('sum(quality_viewers)', 'sum(total_unique_viewers)')} AS quality_pct,
       {_pct('sum(bounced_viewers)', 'sum(total_unique_viewers)')} AS bounce_pct,
       {_pct('sum(engaged_viewers)', 'sum(total_unique_viewers)')} AS engaged_pct,
       {_mean('avg_watch_duration_secs')} AS mean_watch_secs,
       {_mean('avg_time_in_stream_mins')} AS mean_time_in_stream_mins
FROM {DAY}"""


def _chat(kind: str, col: str) -> str:
    return f"""
SELECT '{kind}' AS chat_kind, count(DISTINCT live_event_id) AS shows,
       count(DISTINCT live_event_id) FILTER (WHERE {col} > 0) AS shows_using,
       {_pct(f'count(DISTINCT live_event_id) FILTER (WHERE {col} > 0)', 'count(DISTINCT live_event_id)')} AS show_pct,
       count(DISTINCT seller_id) AS sellers,
       count(DISTINCT seller_id) FILTER (WHERE {col} > 0) AS sellers_using,
       {_pct(f'count(DISTINCT seller_id) FILTER (WHERE {col} > 0)', 'count(DISTINCT seller_id)')} AS seller_pct
FROM {DAY}"""


SHOW_CHAT_ADOPTION = " UNION ALL ".join(_chat(k, c) for k, c in (
    ("sent", "chats_sent_global"), ("pinned", "chats_pinned_global"),
    ("bookmarked", "chats_bookmarked_global"), ("preset", "preset_chats_saved_global")))

_ANY_TOOL = "(COALESCE(quiz_start_count, 0) + COALESCE(poll_start_count, 0) + COALESCE(notice_toggle_count, 0))"


def _tool(tool: str, col: str) -> str:
    return f"""
SELECT '{tool}' AS tool, count(DISTINCT seller_id) AS sellers,
       count(DISTINCT seller_id) FILTER (WHERE {col} > 0) AS sellers_using,
       {_pct(f'count(DISTINCT seller_id) FILTER (WHERE {col} > 0)', 'count(DISTINCT seller_id)')} AS seller_pct,
       sum({col})::BIGINT AS uses
FROM {DAY}"""


SHOW_TOOL_ADOPTION = " UNION ALL ".join(_tool(k, c) for k, c in (
    ("quiz", "quiz_start_count"), ("poll", "poll_start_count"), ("notice", "notice_toggle_count"),
    ("any", _ANY_TOOL)))

KPI_TREND_FEED = f"""
WITH a AS (
    SELECT event_dt, count(DISTINCT live_event_id) AS shows, count(DISTINCT seller_id) AS sellers,
           sum(gmv_during) AS gmv, sum(event_duration_mins) AS mins, sum(items_sold_during) AS sold,
           sum(total_items_listed) AS listed, sum(total_unique_viewers) AS viewers, sum(quality_viewers) AS qv,
           sum(avg_watch_duration_secs * total_unique_viewers) AS wv,
           sum(total_unique_viewers) FILTER (WHERE avg_watch_duration_secs IS NOT NULL) AS wn
    FROM show_metrics
    WHERE event_dt BETWEEN ({AS_OF} - INTERVAL 32 DAY)::DATE AND ({AS_OF} - INTERVAL 2 DAY)::DATE
    GROUP BY event_dt
)
SELECT event_dt, strftime(event_dt, '%b-%d') AS day_label, shows, sellers, gmv::DOUBLE AS gmv,
       {_pct('gmv', 'mins', 2, '60.0')} AS gmv_per_hour, {_pct('sold', 'listed', 2)} AS str_pct,
       {_pct('viewers', 'shows', 2, '1.0')} AS viewers_per_show, {_pct('qv', 'viewers', 2)} AS quality_pct,
       {_pct('wv', 'wn', 2, '1.0')} AS watch_secs
FROM a ORDER BY event_dt"""


def _r(expr: str, places: int) -> str:
    return f"round(({expr})::DECIMAL(38,12), {places})::DOUBLE"


SHOW_INVENTORY = f"""
WITH a AS (
    SELECT count(DISTINCT live_event_id) AS n_streams, sum(total_items_listed) AS total_items_listed,
           sum(total_items_pinned) AS pinned, sum(total_auction_items) AS total_auction_items,
           sum(total_bin_items) AS total_bin_items, sum(items_sold_during) AS sold,
           sum(auction_items_sold) AS auction_sold, avg(total_items_listed) AS avg_listed,
           avg(pct_items_purchasable) AS purch, avg(pct_items_visible) AS vis
    FROM {DAY}
)
SELECT n_streams, total_items_listed, {_r('avg_listed', 1)} AS avg_items_listed_per_stream,
       {_pct('pinned', 'total_items_listed')} AS pin_rate_pct, total_auction_items, total_bin_items,
       {_pct('total_auction_items', 'total_items_listed')} AS pct_auction_items,
       {_pct('total_bin_items', 'total_items_listed')} AS pct_bin_items,
       {_pct('sold', 'total_items_listed')} AS sell_through_rate_all_pct,
       {_pct('auction_sold', 'total_auction_items')} AS auction_sell_through_rate_pct,
       {_pct('sold - auction_sold', 'total_bin_items')} AS bin_sell_through_rate_pct,
       {_r('purch', 1)} AS avg_pct_items_purchasable, {_r('vis', 1)} AS avg_pct_items_visible
FROM a"""

SHOW_FEATURED_SPLIT = f"""
WITH a AS (
    SELECT count(DISTINCT live_event_id) AS n_streams, sum(total_items_listed) AS listed,
           sum(total_items_pinned) AS pinned, sum(total_items_not_pinned) AS not_pinned,
           sum(bin_items_pinned) AS bin_pinned, sum(auction_items_pinned) AS auc_pinned,
           sum(pinned_items_sold_during) AS pinned_sold, sum(featured_bin_items_sold) AS f_bin_sold,
           sum(featured_auction_items_sold) AS f_auc_sold, sum(total_bin_items) AS bin_items,
           sum(total_auction_items) AS auc_items, sum(items_sold_during) AS sold,
           sum(auction_items_sold) AS auc_sold
    FROM {DAY}
)
SELECT n_streams, pinned AS featured_items_total, {_pct('pinned', 'listed')} AS featured_share_pct,
       bin_pinned AS featured_bin_count, auc_pinned AS featured_auction_count,
       {_pct('bin_pinned', 'pinned')} AS featured_bin_share_pct,
       {_pct('auc_pinned', 'pinned')} AS featured_auction_share_pct,
       {_pct('pinned_sold', 'pinned')} AS featured_str_pct,
       {_pct('f_bin_sold', 'bin_pinned')} AS featured_bin_str_pct,
       {_pct('f_auc_sold', 'auc_pinned')} AS featured_auction_str_pct,
       not_pinned AS non_featured_items_total, {_pct('not_pinned', 'listed')} AS non_featured_share_pct,
       bin_items - bin_pinned AS non_featured_bin_count, auc_items - auc_pinned AS non_featured_auction_count,
       {_pct('bin_items - bin_pinned', 'not_pinned')} AS non_featured_bin_share_pct,
       {_pct('auc_items - auc_pinned', 'not_pinned')} AS non_featured_auction_share_pct,
       {_pct('sold - pinned_sold', 'not_pinned')} AS non_featured_str_pct,
       {_pct('sold - auc_sold - f_bin_sold', 'bin_items - bin_pinned')} AS non_featured_bin_str_pct,
       {_pct('auc_sold - f_auc_sold', 'auc_items - auc_pinned')} AS non_featured_auction_str_pct
FROM a"""

SHOW_BIDDING = f"""
WITH a AS (
    SELECT count(DISTINCT live_event_id) AS n_streams,
           count(DISTINCT live_event_id) FILTER (WHERE total_auction_items > 0) AS n_streams_with_auctions,
           count(DISTINCT live_event_id) FILTER (WHERE total_bids > 0) AS n_streams_with_bids,
           sum(total_auction_items) AS total_auction_items, sum(auction_items_pinned) AS auc_pinned,
           sum(total_bids) AS total_bids, sum(unique_bidders) AS bidders,
           sum(auction_items_with_bids) AS with_bids, sum(auction_items_sold) AS auc_sold,
           avg(total_bids) FILTER (WHERE total_bids > 0) AS bids_w,
           sum(avg_starting_bid_amt * auction_items_with_bids) AS start_w,
           sum(avg_final_bid_amt * auction_items_with_bids) AS final_w
    FROM {DAY}
)
SELECT n_streams, n_streams_with_auctions, n_streams_with_bids, total_auction_items,
       auc_pinned AS total_auction_items_pinned, total_bids, {_r('bids_w', 1)} AS avg_bids_per_stream_w_bids,
       {_pct('total_bids', 'with_bids', 1, '1.0')} AS avg_bids_per_auction_item,
       bidders AS total_unique_bidders, with_bids AS total_auction_items_w_bids,
       auc_sold AS total_auction_items_sold,
       {_pct('start_w', 'with_bids', 2, '1.0')} AS avg_starting_bid_amt,
       {_pct('final_w', 'with_bids', 2, '1.0')} AS avg_final_bid_amt,
       {_pct('final_w - start_w', 'start_w')} AS avg_bid_price_realization_pct,
       {_pct('auc_sold', 'total_auction_items')} AS auction_sell_through_rate_pct
FROM a"""

SHOW_GUARDRAILS = f"""
WITH a AS (
    SELECT count(DISTINCT live_event_id) AS n_streams,
           count(*) FILTER (WHERE stream_proxy_fired = 1) AS n_streams_proxy_fired,
           count(*) FILTER (WHERE stream_proxy_fired = 0) AS n_streams_proxy_not_fired,
           count(DISTINCT live_event_id) FILTER (WHERE total_items_pinned = 0) AS n_streams_zero_pins,
           count(DISTINCT live_event_id) FILTER (WHERE items_sold_during = 0) AS n_streams_zero_sales,
           sum(add_listing_in_stream_count) AS added, avg(add_listing_in_stream_count) AS avg_add,
           quantile_disc(add_listing_in_stream_count, 0.9) AS p90_listings_added,
           sum(auction_reset_count) AS resets, avg(auction_reset_count) AS avg_reset,
           sum(users_muted_global) AS muted, avg(users_muted_global) AS avg_muted
    FROM {DAY}
)
SELECT n_streams, n_streams_proxy_fired, n_streams_proxy_not_fired,
       {_pct('n_streams_proxy_not_fired', 'n_streams')} AS stream_proxy_failure_rate_pct,
       n_streams_zero_pins, {_pct('n_streams_zero_pins', 'n_streams')} AS pct_streams_zero_pins,
       n_streams_zero_sales, {_pct('n_streams_zero_sales', 'n_streams')} AS pct_streams_zero_sales,
       added AS total_listings_added_in_stream, {_r('avg_add', 2)} AS avg_listings_added_per_stream,
       p90_listings_added, resets AS total_auction_resets, {_r('avg_reset', 2)} AS avg_auction_resets_per_stream,
       muted AS total_users_muted, {_r('avg_muted', 2)} AS avg_users_muted_per_stream
FROM a"""

SHOW_DETAIL = f"""
SELECT event_dt AS stream_date, live_event_id, seller_id, vertical AS category, vertical_group, seller_country,
       start_ts AS stream_start_time, end_ts AS stream_end_time,
       {_r('event_duration_mins', 0)} AS stream_duration_mins, gmv_during::DECIMAL(38,2) AS gmv_during,
       {_r('gmv_per_streaming_hour', 2)} AS gmv_per_hr, total_items_listed, total_items_pinned,
       bin_items_pinned, auction_items_pinned, {_r('sell_through_rate_all_pct', 1)} AS str_all_pct,
       {_pct('CASE WHEN total_items_pinned > 0 THEN pinned_items_sold_during END', 'total_items_pinned')}
           AS featured_str_pct,
       {_r('avg_pin_duration_proxy_mins', 1)} AS avg_pin_duration_proxy_mins,
       total_unique_viewers, quality_viewers, {_r('quality_viewer_rate_pct', 1)} AS quality_viewer_rate_pct,
       {_r('avg_watch_duration_secs', 0)} AS avg_watch_secs, total_bids, unique_bidders,
       {_r('avg_bid_price_realization_pct', 1)} AS bid_price_realization_pct, chats_sent_global,
       stream_proxy_fired, add_listing_in_stream_count, auction_reset_count,
       users_muted_global AS users_muted_day_total
FROM {DAY}
ORDER BY gmv_during DESC NULLS LAST, live_event_id"""

_ANY_TOOL_USED = "(quiz_start_count > 0 OR poll_start_count > 0 OR notice_toggle_count > 0)"

SHOW_DAILY_TREND = f"""
WITH a AS (
    SELECT event_dt AS stream_date, count(DISTINCT live_event_id) AS n_streams,
           count(DISTINCT seller_id) AS n_streaming_sellers, sum(gmv_during) AS gmv,
           sum(event_duration_mins) AS mins, quantile_disc(event_duration_mins, 0.5) AS p50_dur,
           avg(total_items_listed) AS avg_listed, avg(total_items_pinned) AS avg_pinned,
           sum(total_items_pinned) AS pinned, sum(total_items_listed) AS listed, sum(items_sold_during) AS sold,
           avg(total_unique_viewers) AS avg_viewers, sum(quality_viewers) AS qv,
           sum(total_unique_viewers) AS tv, avg(avg_watch_duration_secs) AS watch,
           count(DISTINCT seller_id) FILTER (WHERE {_ANY_TOOL_USED}) AS tool_sellers,
           count(*) FILTER (WHERE stream_proxy_fired = 0) AS n_activation_failures,
           count(DISTINCT live_event_id) FILTER (WHERE total_items_pinned = 0) AS n_streams_zero_pins,
           sum(add_listing_in_stream_count) AS total_listings_added_instream,
           sum(auction_reset_count) AS total_auction_resets
    FROM show_metrics
    WHERE event_dt BETWEEN ({AS_OF} - INTERVAL 32 DAY)::DATE AND ({AS_OF} - INTERVAL 2 DAY)::DATE
    GROUP BY event_dt
)
SELECT stream_date, n_streams, n_streaming_sellers, gmv::DECIMAL(38,2) AS total_gmv_during,
       {_pct('gmv', 'mins', 2, '60.0')} AS gmv_per_streaming_hour,
       {_pct('gmv', 'n_streams', 2, '1.0')} AS avg_gmv_per_stream,
       {_r('p50_dur', 1)} AS p50_duration_mins, {_r('avg_listed', 1)} AS avg_items_listed,
       {_r('avg_pinned', 1)} AS avg_items_pinned, {_pct('pinned', 'listed')} AS pin_rate_pct,
       {_pct('sold', 'listed')} AS sell_through_rate_pct, {_r('avg_viewers', 0)} AS avg_viewers_per_stream,
       {_pct('qv', 'tv')} AS quality_viewer_rate_pct, {_r('watch', 0)} AS avg_watch_duration_secs,
       {_pct('tool_sellers', 'n_streaming_sellers')} AS pct_sellers_any_tool,
       n_activation_failures, n_streams_zero_pins, total_listings_added_instream, total_auction_resets
FROM a ORDER BY stream_date"""


def _show_grains() -> str:
    from sellerlens.plans.registration_sql import SELLER_LOOKUP, dims_unknown, grains
    facts = f"""(SELECT m.*, {dims_unknown('d')}
    FROM show_metrics m LEFT JOIN {SELLER_LOOKUP} d ON d.sid = m.seller_id)"""
    return grains(facts, "event_dt")


_DIM_KEYS = "timeframe, label, geography, launch_phase, category, gmv_tier, onboarding_method, seller_background"


def _overall(expr: str) -> str:
    return f"CASE WHEN timeframe = 'Overall' THEN {expr} END"


# The show rollup stated per grain: every grain's rows are listed separately
# (UNION ALL) and grouped by plain SQL, with distinct shows and sellers counted
# directly.
SHOW_METRICS_ROLLUP = f"""
SELECT {_DIM_KEYS},
       count(DISTINCT live_event_id) AS n_streams, count(DISTINCT seller_id) AS n_streaming_sellers,
       sum(gmv_during) AS total_gmv_during, sum(items_sold_during) AS total_items_sold_during,
       sum(event_duration_mins) AS total_streaming_mins, sum(total_items_listed) AS total_items_listed,
       sum(total_items_pinned) AS total_items_pinned, sum(total_items_not_pinned) AS total_items_not_pinned,
       sum(total_bin_items) AS total_bin_items, sum(total_auction_items) AS total_auction_items,
       sum(bin_items_pinned) AS bin_items_pinned, sum(auction_items_pinned) AS auction_items_pinned,
       sum(auction_items_sold) AS auction_items_sold, sum(pinned_items_sold_during) AS pinned_items_sold_during,
       sum(featured_auction_items_sold) AS featured_auction_items_sold,
       sum(featured_bin_items_sold) AS featured_bin_items_sold,
       sum(auction_items_with_bids) AS auction_items_with_bids, sum(total_bids) AS total_bids,
       sum(unique_bidders) AS total_unique_bidders, sum(total_unique_viewers) AS total_unique_viewers,
       sum(quality_viewers) AS total_quality_viewers, sum(bounced_viewers) AS total_bounced_viewers,
       sum(engaged_viewers) AS total_engaged_viewers, sum(quiz_start_count) AS total_quiz_starts,
       sum(poll_start_count) AS total_poll_starts, sum(notice_toggle_count) AS total_notice_toggles,
       sum(stream_proxy_fired) AS n_streams_proxy_fired,
       sum(add_listing_in_stream_count) AS total_listings_added_in_stream,
       sum(auction_reset_count) AS total_auction_resets, sum(users_muted_global) AS total_users_muted,
       count(DISTINCT live_event_id) FILTER (WHERE total_auction_items > 0) AS n_streams_with_auctions,
       count(DISTINCT live_event_id) FILTER (WHERE total_bids > 0) AS n_streams_with_bids,
       count(DISTINCT live_event_id) FILTER (WHERE total_items_pinned = 0) AS n_streams_zero_pins,
       count(DISTINCT live_event_id) FILTER (WHERE items_sold_during = 0) AS n_streams_zero_sales,
       count(DISTINCT seller_id) FILTER (WHERE chats_sent_global > 0) AS n_sellers_sent_chats,
       count(DISTINCT seller_id) FILTER (WHERE chats_pinned_global > 0) AS n_sellers_pinned_chats,
       count(DISTINCT seller_id) FILTER (WHERE chats_bookmarked_global > 0) AS n_sellers_bookmarked_chats,
       count(DISTINCT seller_id) FILTER (WHERE preset_chats_saved_global > 0) AS n_sellers_saved_presets,
       count(DISTINCT seller_id) FILTER (WHERE quiz_start_count > 0) AS n_sellers_quiz,
       count(DISTINCT seller_id) FILTER (WHERE poll_start_count > 0) AS n_sellers_poll,
       count(DISTINCT seller_id) FILTER (WHERE notice_toggle_count > 0) AS n_sellers_notice,
       count(DISTINCT seller_id) FILTER (WHERE {_ANY_TOOL_USED}) AS n_sellers_any_tool,
       {_r('avg(avg_starting_bid_amt)', 2)} AS avg_starting_bid_amt,
       {_r('avg(avg_final_bid_amt)', 2)} AS avg_final_bid_amt,
       {_r('avg(avg_bid_price_realization_pct)', 2)} AS avg_bid_price_realization_pct,
       {_r('avg(avg_pin_duration_proxy_mins)', 2)} AS avg_pin_duration_proxy_mins,
       {_r('avg(pct_items_purchasable)', 2)} AS avg_pct_items_purchasable,
       {_r('avg(pct_items_visible)', 2)} AS avg_pct_items_visible,
       {_r('avg(avg_watch_duration_secs)', 2)} AS avg_watch_duration_secs,
       {_r('avg(avg_time_in_stream_mins)', 2)} AS avg_time_in_stream_mins,
       {_overall('quantile_disc(total_unique_viewers, 0.5)')} AS p50_viewers_per_stream,
       {_overall('quantile_disc(total_unique_viewers, 0.9)')} AS p90_viewers_per_stream,
       {_overall('quantile_disc(event_duration_mins, 0.5)')} AS p50_duration_mins,
       {_overall('quantile_disc(event_duration_mins, 0.9)')} AS p90_duration_mins
FROM {_show_grains()}
GROUP BY {_DIM_KEYS}"""


def _rollup_rate(num: str, den: str) -> str:
    return _pct(num, den, 2)


# Rates of the Overall grain by label, from the rollup above.
SHOW_ROLLUP_RATES = f"""
WITH a AS (
    SELECT timeframe, label, sum(total_gmv_during) AS gmv, sum(total_streaming_mins) AS mins,
           sum(total_items_pinned) AS pinned, sum(total_items_listed) AS listed,
           sum(total_items_sold_during) AS sold, sum(auction_items_sold) AS auc_sold,
           sum(total_auction_items) AS auc_items, sum(pinned_items_sold_during) AS pinned_sold,
           sum(total_quality_viewers) AS qv, sum(total_bounced_viewers) AS bv, sum(total_unique_viewers) AS tv,
           sum(n_sellers_sent_chats) AS chat_sellers, sum(n_sellers_any_tool) AS tool_sellers,
           sum(n_streaming_sellers) AS sellers, sum(n_streams) AS streams, sum(n_streams_proxy_fired) AS fired
    FROM ({SHOW_METRICS_ROLLUP}) r
    WHERE timeframe = 'Overall'
    GROUP BY timeframe, label
)
SELECT timeframe, label, {_pct('gmv', 'mins', 2, '60.0')} AS gmv_per_hour,
       {_rollup_rate('pinned', 'listed')} AS pin_rate_pct, {_rollup_rate('sold', 'listed')} AS str_all_pct,
       {_rollup_rate('CASE WHEN auc_items >= 5 THEN auc_sold END', 'auc_items')} AS auction_str_pct,
       {_rollup_rate('pinned_sold', 'pinned')} AS featured_str_pct,
       {_rollup_rate('qv', 'tv')} AS quality_viewer_rate_pct, {_rollup_rate('bv', 'tv')} AS bounce_rate_pct,
       {_rollup_rate('chat_sellers', 'sellers')} AS pct_sellers_sent_chats,
       {_rollup_rate('tool_sellers', 'sellers')} AS pct_sellers_any_tool,
       {_rollup_rate('streams - fired', 'streams')} AS stream_proxy_failure_rate_pct
FROM a"""


def _feed_periods() -> str:
    from sellerlens.plans.registration_sql import SELLER_LOOKUP, dims_unknown
    facts = f"""(SELECT m.*, {dims_unknown('d')}
    FROM show_metrics m LEFT JOIN {SELLER_LOOKUP} d ON d.sid = m.seller_id)"""
    last = f"(SELECT c.cal_dt AS last, c.week_start, c.week_name FROM calendar_day c WHERE c.cal_dt = ({AS_OF} - INTERVAL 2 DAY)::DATE)"
    # The latest week whose Saturday is not after the last day holds the day six days earlier.
    week = f"(SELECT c.week_start, c.week_end, c.week_name FROM calendar_day c WHERE c.cal_dt = ({AS_OF} - INTERVAL 8 DAY)::DATE)"
    return f"""(
    SELECT 'Overall' AS timeframe, 'Overall' AS label, f.* FROM {facts} f, {last} p WHERE f.event_dt <= p.last
    UNION ALL
    SELECT 'Monthly', strftime(p.last, '%Y%m'), f.* FROM {facts} f, {last} p
    WHERE f.event_dt BETWEEN date_trunc('month', p.last)::DATE AND p.last
    UNION ALL
    SELECT 'Weekly', p.week_name, f.* FROM {facts} f, {week} p WHERE f.event_dt BETWEEN p.week_start AND p.week_end
    UNION ALL
    SELECT 'Daily', strftime(p.last, '%Y-%m-%d'), f.* FROM {facts} f, {last} p WHERE f.event_dt = p.last
)"""


def _late(expr: str) -> str:
    return f"CASE WHEN timeframe <> 'Daily' THEN {expr} END"


# The component feed stated per period: all time, month to date, the retail
# week to date and the latest day, each ending two days before the current day.
KPI_COMPONENT_FEED = f"""
SELECT {_DIM_KEYS},
       count(DISTINCT live_event_id) AS streams, count(DISTINCT seller_id) AS sellers,
       sum(gmv_during) AS gmv, sum(items_sold_during) AS items_sold, sum(event_duration_mins) / 60 AS hrs,
       sum(total_items_listed) AS total_items, sum(total_auction_items) AS auction_items,
       sum(total_bin_items) AS bin_items, sum(total_items_pinned) AS pinned, sum(auction_items_sold) AS auction_sold,
       sum(pinned_items_sold_during) AS pinned_sold, sum(total_unique_viewers) AS total_viewers,
       sum(quality_viewers) AS quality_viewers, sum(bounced_viewers) AS bounced_viewers,
       sum(avg_watch_duration_secs * total_unique_viewers) AS watch_vw,
       {_late('count(DISTINCT seller_id) FILTER (WHERE chats_sent_global > 0)')} AS s_chat,
       {_late('count(DISTINCT seller_id) FILTER (WHERE chats_pinned_global > 0)')} AS s_chatpin,
       {_late('count(DISTINCT seller_id) FILTER (WHERE notice_toggle_count > 0)')} AS s_notice,
       {_late(f'count(DISTINCT seller_id) FILTER (WHERE {_ANY_TOOL_USED})')} AS s_anytool,
       count(DISTINCT live_event_id) FILTER (WHERE items_sold_during = 0) AS zero_sale,
       {_late('sum(add_listing_in_stream_count)')} AS sum_instream,
       {_late('sum(auction_reset_count)')} AS sum_resets, {_late('sum(users_muted_global)')} AS sum_muted,
       sum(total_bids) AS total_bids, sum(unique_bidders) AS bidders, sum(auction_items_with_bids) AS items_w_bids,
       count(DISTINCT live_event_id) FILTER (WHERE total_bids > 0) AS streams_w_bids,
       sum(avg_bid_price_realization_pct * auction_items_with_bids) AS bid_real_w
FROM {_feed_periods()}
GROUP BY {_DIM_KEYS}"""


def _tile(num: str, den: str, scale: str = "1.0") -> str:
    return _pct(num, den, 2, scale)


# Dashboard tiles of the all-time slice, from the summed feed rows.
KPI_TILES = f"""
WITH a AS (
    SELECT timeframe, label, sum(streams) AS streams, sum(sellers) AS sellers, sum(gmv) AS gmv,
           sum(items_sold) AS items_sold, sum(hrs) AS hrs, sum(total_items) AS total_items,
           sum(auction_items) AS auction_items, sum(bin_items) AS bin_items, sum(auction_sold) AS auction_sold,
           sum(total_viewers) AS total_viewers, sum(quality_viewers) AS quality_viewers,
           sum(bounced_viewers) AS bounced_viewers, sum(watch_vw) AS watch_vw, sum(s_chat) AS s_chat,
           sum(s_chatpin) AS s_chatpin, sum(s_notice) AS s_notice, sum(s_anytool) AS s_anytool,
           sum(zero_sale) AS zero_sale, sum(sum_instream) AS sum_instream, sum(sum_resets) AS sum_resets,
           sum(sum_muted) AS sum_muted, sum(total_bids) AS total_bids, sum(bidders) AS bidders,
           sum(items_w_bids) AS items_w_bids, sum(streams_w_bids) AS streams_w_bids, sum(bid_real_w) AS bid_real_w
    FROM ({KPI_COMPONENT_FEED}) f
    WHERE timeframe = 'Overall'
    GROUP BY timeframe, label
)
SELECT timeframe, label, {_tile('gmv', 'hrs')} AS gmv_per_hr, gmv::DOUBLE AS gmv, streams, sellers, items_sold, hrs,
       {_tile('total_items', 'streams')} AS avg_items, {_tile('items_sold', 'total_items', '100.0')} AS str_pct,
       {_tile('auction_items', 'streams')} AS avg_auction_items,
       {_tile('auction_items', 'total_items', '100.0')} AS auction_mix_pct,
       {_tile('auction_sold', 'auction_items', '100.0')} AS auction_str_pct,
       {_tile('bin_items', 'streams')} AS avg_bin_items,
       {_tile('items_sold - auction_sold', 'bin_items', '100.0')} AS bin_str_pct,
       {_tile('streams_w_bids', 'streams', '100.0')} AS pct_streams_w_bids, bidders, total_bids,
       {_tile('total_bids', 'items_w_bids')} AS avg_bids_per_item,
       {_tile('total_bids', 'streams_w_bids')} AS avg_bids_per_bidding_stream,
       {_tile('bid_real_w', 'items_w_bids')} AS bid_realization_pct,
       {_tile('total_viewers', 'streams')} AS avg_viewers,
       {_tile('quality_viewers', 'total_viewers', '100.0')} AS quality_viewer_pct,
       {_tile('bounced_viewers', 'total_viewers', '100.0')} AS bounce_pct,
       {_tile('watch_vw', 'total_viewers')} AS watch_secs,
       {_tile('s_chat', 'sellers', '100.0')} AS pct_sellers_chat,
       {_tile('s_chatpin', 'sellers', '100.0')} AS pct_sellers_chat_pin,
       {_tile('s_notice', 'sellers', '100.0')} AS pct_sellers_notice,
       {_tile('s_anytool', 'sellers', '100.0')} AS pct_sellers_any_tool,
       {_tile('zero_sale', 'streams', '100.0')} AS zero_sale_pct,
       {_tile('sum_instream', 'streams')} AS avg_instream_listings, {_tile('sum_resets', 'streams')} AS avg_resets,
       {_tile('sum_muted', 'streams')} AS avg_muted
FROM a"""


def _regrain(grain: str, where: str) -> str:
    from sellerlens.plans.registration_sql import SELLER_LOOKUP
    return f"""
SELECT '{grain}' AS grain, COALESCE(d.geography, 'Unknown') AS geography,
       sum(gmv_during) AS gmv, sum(items_sold_during) AS items_sold, sum(event_duration_mins) AS mins,
       sum(quality_viewers) AS quality_viewers, sum(total_items_listed) AS total_items,
       sum(total_unique_viewers) AS total_viewers,
       {_pct('sum(gmv_during)', 'sum(event_duration_mins)', 2, '60.0')} AS gmv_per_hour,
       {_pct('sum(items_sold_during)', 'sum(total_items_listed)', 2)} AS str_pct,
       {_pct('sum(quality_viewers)', 'sum(total_unique_viewers)', 2)} AS quality_viewer_pct
FROM show_metrics m LEFT JOIN {SELLER_LOOKUP} d ON d.sid = m.seller_id, {_LAST_DAY} p
WHERE {where}
GROUP BY 2"""


_LAST_DAY = f"""(SELECT d.cal_dt AS last, w.week_start, w.week_end FROM calendar_day d, calendar_day w
WHERE d.cal_dt = ({AS_OF} - INTERVAL 2 DAY)::DATE AND w.cal_dt = d.cal_dt - 6)"""

# Show components by geography summed over all time, the latest day, the last
# complete retail week and month to date (each ending two days back), then divided.
REGRAIN_COMPONENTS = " UNION ALL ".join([
    _regrain("all", "m.event_dt <= p.last"),
    _regrain("day", "m.event_dt = p.last"),
    _regrain("week", "m.event_dt BETWEEN p.week_start AND p.week_end"),
    _regrain("mtd", "m.event_dt BETWEEN date_trunc('month', p.last)::DATE AND p.last"),
])
