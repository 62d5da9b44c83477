"""In-show reports and the multi-grain show table, from per-show daily facts.

The daily reports read the day ``as_of - 2`` (show facts land two days late);
the trend covers ``as_of - 32`` to ``as_of - 2``. Rates are recomputed from
summed components at the reported grain, never averaged per show; the few
plain means of per-show values are kept where the reports define them so.
Chat and mute columns are seller-day totals repeated on every show of that
seller and day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.config import DIMS, OVERALL
from sellerlens.functions.ratios import count_where, distinct_where, pct, quantile, ratio, round_half_up
from sellerlens.operators.filters import on_day, slice_by, trailing
from sellerlens.operators.grains import GRAINS, count_new, days_with_history, distinct_flag_counts, grains_for, label_grains
from sellerlens.operators.joins import seller_lookup, with_dims
from sellerlens.plans.common import context

SHOW, SELLER = "live_event_id", "seller_id"


def _c(x):
    return F.col(x) if isinstance(x, str) else x


def _sum(c):
    return F.sum(_c(c))


def _any_tool() -> Column:
    return (F.col("quiz_start_count") > 0) | (F.col("poll_start_count") > 0) | (F.col("notice_toggle_count") > 0)


def gmv_per_hour(day: DataFrame) -> DataFrame:
    """Distinct shows and sellers, GMV, units, hours and GMV per hour."""
    a = day.agg(F.count_distinct(SHOW).alias("shows"), F.count_distinct(SELLER).alias("sellers"),
                _sum("gmv_during").alias("gmv"), _sum("items_sold_during").alias("units"),
                _sum("event_duration_mins").alias("mins"))
    return a.select("shows", "sellers", F.col("gmv").cast("decimal(38,2)").alias("gmv"), "units",
                    (F.col("mins") / 60).alias("hours"), pct("gmv", "mins", 2, scale=60).alias("gmv_per_hour"))


def inventory(day: DataFrame) -> DataFrame:
    """Items listed, pin rate, auction and BIN mix, sell-through overall and per format,
    and mean purchasable and visible shares. BIN sold is all sold minus auction sold."""
    a = day.agg(F.count_distinct(SHOW).alias("n_streams"),
                *[_sum(c).alias(c) for c in ("total_items_listed", "total_items_pinned", "total_auction_items",
                                             "total_bin_items", "items_sold_during", "auction_items_sold")],
                F.avg("total_items_listed").alias("avg_listed"), F.avg("pct_items_purchasable").alias("purch"),
                F.avg("pct_items_visible").alias("vis"))
    L = "total_items_listed"
    return a.select(
        "n_streams", F.col(L), round_half_up("avg_listed", 1).alias("avg_items_listed_per_stream"),
        pct("total_items_pinned", L).alias("pin_rate_pct"), "total_auction_items", "total_bin_items",
        pct("total_auction_items", L).alias("pct_auction_items"), pct("total_bin_items", L).alias("pct_bin_items"),
        pct("items_sold_during", L).alias("sell_through_rate_all_pct"),
        pct("auction_items_sold", "total_auction_items").alias("auction_sell_through_rate_pct"),
        pct(F.col("items_sold_during") - F.col("auction_items_sold"), "total_bin_items").alias("bin_sell_through_rate_pct"),
        round_half_up("purch", 1).alias("avg_pct_items_purchasable"),
        round_half_up("vis", 1).alias("avg_pct_items_visible"))


def featured_split(day: DataFrame) -> DataFrame:
    """Featured (pinned) and other items: counts, shares and sell-through, each split
    into BIN and auction. Non-featured counts and sales come from subtraction."""
    cols = ("total_items_listed", "total_items_pinned", "total_items_not_pinned", "bin_items_pinned",
            "auction_items_pinned", "pinned_items_sold_during", "featured_bin_items_sold",
            "featured_auction_items_sold", "total_bin_items", "total_auction_items", "items_sold_during",
            "auction_items_sold")
    a = day.agg(F.count_distinct(SHOW).alias("n_streams"), *[_sum(c).alias(c) for c in cols])
    col = F.col
    nf_bin = col("total_bin_items") - col("bin_items_pinned")
    nf_auc = col("total_auction_items") - col("auction_items_pinned")
    return a.select(
        "n_streams",
        col("total_items_pinned").alias("featured_items_total"),
        pct("total_items_pinned", "total_items_listed").alias("featured_share_pct"),
        col("bin_items_pinned").alias("featured_bin_count"), col("auction_items_pinned").alias("featured_auction_count"),
        pct("bin_items_pinned", "total_items_pinned").alias("featured_bin_share_pct"),
        pct("auction_items_pinned", "total_items_pinned").alias("featured_auction_share_pct"),
        pct("pinned_items_sold_during", "total_items_pinned").alias("featured_str_pct"),
        pct("featured_bin_items_sold", "bin_items_pinned").alias("featured_bin_str_pct"),
        pct("featured_auction_items_sold", "auction_items_pinned").alias("featured_auction_str_pct"),
        col("total_items_not_pinned").alias("non_featured_items_total"),
        pct("total_items_not_pinned", "total_items_listed").alias("non_featured_share_pct"),
        nf_bin.alias("non_featured_bin_count"), nf_auc.alias("non_featured_auction_count"),
        pct(nf_bin, "total_items_not_pinned").alias("non_featured_bin_share_pct"),
        pct(nf_auc, "total_items_not_pinned").alias("non_featured_auction_share_pct"),
        pct(col("items_sold_during") - col("pinned_items_sold_during"), "total_items_not_pinned")
        .alias("non_featured_str_pct"),
        pct(col("items_sold_during") - col("auction_items_sold") - col("featured_bin_items_sold"), nf_bin)
        .alias("non_featured_bin_str_pct"),
        pct(col("auction_items_sold") - col("featured_auction_items_sold"), nf_auc).alias("non_featured_auction_str_pct"))


def bidding(day: DataFrame) -> DataFrame:
    """Shows with auctions and bids, bid and bidder totals, per-show ratios, start and
    final prices weighted by bid-on items, price uplift and auction sell-through."""
    w = F.col("auction_items_with_bids")
    a = day.agg(
        F.count_distinct(SHOW).alias("n_streams"),
        distinct_where(SHOW, F.col("total_auction_items") > 0).alias("n_streams_with_auctions"),
        distinct_where(SHOW, F.col("total_bids") > 0).alias("n_streams_with_bids"),
        *[_sum(c).alias(c) for c in ("total_auction_items", "auction_items_pinned", "total_bids", "unique_bidders",
                                     "auction_items_with_bids", "auction_items_sold")],
        F.avg(F.when(F.col("total_bids") > 0, F.col("total_bids"))).alias("bids_w"),
        F.sum(F.col("avg_starting_bid_amt") * w).alias("start_w"),
        F.sum(F.col("avg_final_bid_amt") * w).alias("final_w"))
    return a.select(
        "n_streams", "n_streams_with_auctions", "n_streams_with_bids", "total_auction_items",
        F.col("auction_items_pinned").alias("total_auction_items_pinned"), "total_bids",
        round_half_up("bids_w", 1).alias("avg_bids_per_stream_w_bids"),
        pct("total_bids", "auction_items_with_bids", 1, scale=1).alias("avg_bids_per_auction_item"),
        F.col("unique_bidders").alias("total_unique_bidders"),
        F.col("auction_items_with_bids").alias("total_auction_items_w_bids"),
        F.col("auction_items_sold").alias("total_auction_items_sold"),
        pct("start_w", "auction_items_with_bids", 2, scale=1).alias("avg_starting_bid_amt"),
        pct("final_w", "auction_items_with_bids", 2, scale=1).alias("avg_final_bid_amt"),
        pct(F.col("final_w") - F.col("start_w"), "start_w", 1).alias("avg_bid_price_realization_pct"),
        pct("auction_items_sold", "total_auction_items").alias("auction_sell_through_rate_pct"))


def viewers(day: DataFrame) -> DataFrame:
    """Mean, median and p90 of viewers and quality viewers; totals; quality, bounce and
    engaged rates; plain means of watch time and time in show."""
    v, q = F.col("total_unique_viewers"), F.col("quality_viewers")
    a = day.agg(F.avg(v).alias("mv"), quantile(v, 0.5).alias("p50v"), quantile(v, 0.9).alias("p90v"),
                F.avg(q).alias("mq"), quantile(q, 0.5).alias("p50q"), quantile(q, 0.9).alias("p90q"),
                F.sum(v).alias("total_viewers"), F.sum(q).alias("sq"), _sum("bounced_viewers").alias("sb"),
                _sum("engaged_viewers").alias("se"), F.avg("avg_watch_duration_secs").alias("w"),
                F.avg("avg_time_in_stream_mins").alias("t"))
    return a.select(
        round_half_up("mv", 1).alias("mean_viewers"), F.col("p50v").cast("long").alias("p50_viewers"),
        F.col("p90v").cast("long").alias("p90_viewers"), round_half_up("mq", 1).alias("mean_quality"),
        F.col("p50q").cast("long").alias("p50_quality"), F.col("p90q").cast("long").alias("p90_quality"),
        "total_viewers", pct("sq", "total_viewers").alias("quality_pct"), pct("sb", "total_viewers").alias("bounce_pct"),
        pct("se", "total_viewers").alias("engaged_pct"), round_half_up("w", 1).alias("mean_watch_secs"),
        round_half_up("t", 1).alias("mean_time_in_stream_mins"))


# Preset-chat adoption kinds and the seller-day total column behind each.
CHAT_KINDS = {
    "sent": "chats_sent_global",
    "pinned": "chats_pinned_global",
    "bookmarked": "chats_bookmarked_global",
    "preset": "preset_chats_saved_global",
}

# Engagement tools and their per-show usage count columns.
TOOLS = {"quiz": "quiz_start_count", "poll": "poll_start_count", "notice": "notice_toggle_count"}


def chat_adoption(day: DataFrame) -> DataFrame:
    """Per chat kind: share of shows and share of sellers that used it.

    Shows are reduced per (seller, show), then per seller, so one pass yields
    both the show and the seller shares without distinct-count expansion.
    """
    flags = {k: F.coalesce(F.col(c) > 0, F.lit(False)).cast("int") for k, c in CHAT_KINDS.items()}
    per_show = (day.where(F.col(SHOW).isNotNull()).groupBy(SELLER, SHOW)
                .agg(*[F.max(v).alias(k) for k, v in flags.items()]))
    per_seller = per_show.groupBy(SELLER).agg(F.count("*").alias("n_shows"),
                                              *[F.sum(k).alias(f"s_{k}") for k in flags],
                                              *[F.max(k).alias(f"p_{k}") for k in flags])
    a = per_seller.agg(F.sum("n_shows").alias("shows"), F.count(SELLER).alias("sellers"),
                       *[F.sum(f"s_{k}").alias(f"s_{k}") for k in flags],
                       *[count_where(F.col(f"p_{k}") == 1).alias(f"p_{k}") for k in flags])
    rows = F.array(*[F.struct(F.lit(k).alias("chat_kind"), F.col("shows"), F.col(f"s_{k}").alias("shows_using"),
                              F.col("sellers"), F.col(f"p_{k}").alias("sellers_using")) for k in flags])
    long = a.select(F.inline(rows))
    return long.select("chat_kind", F.coalesce("shows", F.lit(0)).cast("long").alias("shows"),
                       F.coalesce("shows_using", F.lit(0)).cast("long").alias("shows_using"),
                       pct("shows_using", "shows").alias("show_pct"),
                       F.col("sellers").cast("long").alias("sellers"),
                       F.col("sellers_using").cast("long").alias("sellers_using"),
                       pct("sellers_using", "sellers").alias("seller_pct"))


def tool_adoption(day: DataFrame) -> DataFrame:
    """Per tool (and any of them): sellers, sellers using it, their share, and uses."""
    any_count = sum((F.coalesce(F.col(c), F.lit(0)) for c in TOOLS.values()), F.lit(0))
    counts = {**{k: F.col(c) for k, c in TOOLS.items()}, "any": any_count}
    per_seller = day.groupBy(SELLER).agg(*[F.max(v > 0).alias(f"u_{k}") for k, v in counts.items()],
                                         *[F.sum(v).alias(f"n_{k}") for k, v in counts.items()])
    a = per_seller.agg(F.count("*").alias("sellers"),
                       *[count_where(F.col(f"u_{k}")).alias(f"u_{k}") for k in counts],
                       *[F.sum(f"n_{k}").alias(f"n_{k}") for k in counts])
    rows = F.array(*[F.struct(F.lit(k).alias("tool"), F.col("sellers"), F.col(f"u_{k}").alias("sellers_using"),
                              F.col(f"n_{k}").cast("long").alias("uses")) for k in counts])
    long = a.select(F.inline(rows))
    return long.select("tool", "sellers", "sellers_using", pct("sellers_using", "sellers").alias("seller_pct"), "uses")


def guardrails(day: DataFrame) -> DataFrame:
    """Start-signal failures, zero-pin and zero-sale shows, listings added mid-show,
    auction resets and mutes. The failure rate divides failing rows by distinct shows."""
    fired = F.col("stream_proxy_fired")
    a = day.agg(
        F.count_distinct(SHOW).alias("n_streams"),
        count_where(fired == 1).alias("n_streams_proxy_fired"),
        count_where(fired == 0).alias("n_streams_proxy_not_fired"),
        distinct_where(SHOW, F.col("total_items_pinned") == 0).alias("n_streams_zero_pins"),
        distinct_where(SHOW, F.col("items_sold_during") == 0).alias("n_streams_zero_sales"),
        _sum("add_listing_in_stream_count").alias("total_listings_added_in_stream"),
        F.avg("add_listing_in_stream_count").alias("avg_add"),
        quantile("add_listing_in_stream_count", 0.9).alias("p90_listings_added"),
        _sum("auction_reset_count").alias("total_auction_resets"), F.avg("auction_reset_count").alias("avg_reset"),
        _sum("users_muted_global").alias("total_users_muted"), F.avg("users_muted_global").alias("avg_muted"))
    return a.select(
        "n_streams", "n_streams_proxy_fired", "n_streams_proxy_not_fired",
        pct("n_streams_proxy_not_fired", "n_streams").alias("stream_proxy_failure_rate_pct"),
        "n_streams_zero_pins", pct("n_streams_zero_pins", "n_streams").alias("pct_streams_zero_pins"),
        "n_streams_zero_sales", pct("n_streams_zero_sales", "n_streams").alias("pct_streams_zero_sales"),
        "total_listings_added_in_stream", round_half_up("avg_add", 2).alias("avg_listings_added_per_stream"),
        "p90_listings_added", "total_auction_resets", round_half_up("avg_reset", 2).alias("avg_auction_resets_per_stream"),
        "total_users_muted", round_half_up("avg_muted", 2).alias("avg_users_muted_per_stream"))


def daily_trend(shows: DataFrame) -> DataFrame:
    """Eighteen measures per show day: volume, GMV, duration, inventory, viewers,
    tool use and guardrails."""
    a = shows.groupBy(F.col("event_dt").alias("stream_date")).agg(
        F.count_distinct(SHOW).alias("n_streams"), F.count_distinct(SELLER).alias("n_streaming_sellers"),
        _sum("gmv_during").alias("gmv"), _sum("event_duration_mins").alias("mins"),
        quantile("event_duration_mins", 0.5).alias("p50_dur"),
        F.avg("total_items_listed").alias("avg_listed"), F.avg("total_items_pinned").alias("avg_pinned"),
        _sum("total_items_pinned").alias("pinned"), _sum("total_items_listed").alias("listed"),
        _sum("items_sold_during").alias("sold"), F.avg("total_unique_viewers").alias("avg_viewers"),
        _sum("quality_viewers").alias("qv"), _sum("total_unique_viewers").alias("tv"),
        F.avg("avg_watch_duration_secs").alias("watch"),
        distinct_where(SELLER, _any_tool()).alias("tool_sellers"),
        count_where(F.col("stream_proxy_fired") == 0).alias("n_activation_failures"),
        distinct_where(SHOW, F.col("total_items_pinned") == 0).alias("n_streams_zero_pins"),
        _sum("add_listing_in_stream_count").alias("total_listings_added_instream"),
        _sum("auction_reset_count").alias("total_auction_resets"))
    return a.select(
        "stream_date", "n_streams", "n_streaming_sellers", F.col("gmv").cast("decimal(38,2)").alias("total_gmv_during"),
        pct("gmv", "mins", 2, scale=60).alias("gmv_per_streaming_hour"),
        pct("gmv", "n_streams", 2, scale=1).alias("avg_gmv_per_stream"),
        round_half_up("p50_dur", 1).alias("p50_duration_mins"),
        round_half_up("avg_listed", 1).alias("avg_items_listed"), round_half_up("avg_pinned", 1).alias("avg_items_pinned"),
        pct("pinned", "listed").alias("pin_rate_pct"), pct("sold", "listed").alias("sell_through_rate_pct"),
        round_half_up("avg_viewers", 0).alias("avg_viewers_per_stream"),
        pct("qv", "tv").alias("quality_viewer_rate_pct"), round_half_up("watch", 0).alias("avg_watch_duration_secs"),
        pct("tool_sellers", "n_streaming_sellers").alias("pct_sellers_any_tool"),
        "n_activation_failures", "n_streams_zero_pins", "total_listings_added_instream", "total_auction_resets",
    ).orderBy("stream_date")


def detail(day: DataFrame) -> DataFrame:
    """One row per show with rounded measures and featured sell-through (NULL without
    pins); highest GMV first, nulls last."""
    return day.select(
        F.col("event_dt").alias("stream_date"), SHOW, SELLER, F.col("vertical").alias("category"),
        "vertical_group", "seller_country", F.col("start_ts").alias("stream_start_time"),
        F.col("end_ts").alias("stream_end_time"),
        round_half_up("event_duration_mins", 0).alias("stream_duration_mins"),
        F.col("gmv_during").cast("decimal(38,2)").alias("gmv_during"),
        round_half_up("gmv_per_streaming_hour", 2).alias("gmv_per_hr"),
        "total_items_listed", "total_items_pinned", "bin_items_pinned", "auction_items_pinned",
        round_half_up("sell_through_rate_all_pct", 1).alias("str_all_pct"),
        pct(F.when(F.col("total_items_pinned") > 0, F.col("pinned_items_sold_during")), "total_items_pinned")
        .alias("featured_str_pct"),
        round_half_up("avg_pin_duration_proxy_mins", 1).alias("avg_pin_duration_proxy_mins"),
        "total_unique_viewers", "quality_viewers",
        round_half_up("quality_viewer_rate_pct", 1).alias("quality_viewer_rate_pct"),
        round_half_up("avg_watch_duration_secs", 0).alias("avg_watch_secs"),
        "total_bids", "unique_bidders",
        round_half_up("avg_bid_price_realization_pct", 1).alias("bid_price_realization_pct"),
        "chats_sent_global", "stream_proxy_fired", "add_listing_in_stream_count", "auction_reset_count",
        F.col("users_muted_global").alias("users_muted_day_total"),
    ).orderBy(F.desc_nulls_last("gmv_during"), SHOW)


# The show rollup's measures ---------------------------------------------------

# Additive measures: output name and the summed show-fact column.
SHOW_SUMS = {
    "total_gmv_during": "gmv_during",
    "total_items_sold_during": "items_sold_during",
    "total_streaming_mins": "event_duration_mins",
    "total_items_listed": "total_items_listed",
    "total_items_pinned": "total_items_pinned",
    "total_items_not_pinned": "total_items_not_pinned",
    "total_bin_items": "total_bin_items",
    "total_auction_items": "total_auction_items",
    "bin_items_pinned": "bin_items_pinned",
    "auction_items_pinned": "auction_items_pinned",
    "auction_items_sold": "auction_items_sold",
    "pinned_items_sold_during": "pinned_items_sold_during",
    "featured_auction_items_sold": "featured_auction_items_sold",
    "featured_bin_items_sold": "featured_bin_items_sold",
    "auction_items_with_bids": "auction_items_with_bids",
    "total_bids": "total_bids",
    "total_unique_bidders": "unique_bidders",
    "total_unique_viewers": "total_unique_viewers",
    "total_quality_viewers": "quality_viewers",
    "total_bounced_viewers": "bounced_viewers",
    "total_engaged_viewers": "engaged_viewers",
    "total_quiz_starts": "quiz_start_count",
    "total_poll_starts": "poll_start_count",
    "total_notice_toggles": "notice_toggle_count",
    "n_streams_proxy_fired": "stream_proxy_fired",
    "total_listings_added_in_stream": "add_listing_in_stream_count",
    "total_auction_resets": "auction_reset_count",
    "total_users_muted": "users_muted_global",
}

# Plain means of per-show values (2 places): output name and column.
SHOW_MEANS = {
    "avg_starting_bid_amt": "avg_starting_bid_amt",
    "avg_final_bid_amt": "avg_final_bid_amt",
    "avg_bid_price_realization_pct": "avg_bid_price_realization_pct",
    "avg_pin_duration_proxy_mins": "avg_pin_duration_proxy_mins",
    "avg_pct_items_purchasable": "pct_items_purchasable",
    "avg_pct_items_visible": "pct_items_visible",
    "avg_watch_duration_secs": "avg_watch_duration_secs",
    "avg_time_in_stream_mins": "avg_time_in_stream_mins",
}

# Percentiles, emitted at the Overall grain only: output name, column, quantile.
SHOW_PERCENTILES = {
    "p50_viewers_per_stream": ("total_unique_viewers", 0.5),
    "p90_viewers_per_stream": ("total_unique_viewers", 0.9),
    "p50_duration_mins": ("event_duration_mins", 0.5),
    "p90_duration_mins": ("event_duration_mins", 0.9),
}


def show_flags() -> dict[str, Column]:
    """Distinct-show measures: shows meeting each condition."""
    return {"n_streams_with_auctions": F.col("total_auction_items") > 0,
            "n_streams_with_bids": F.col("total_bids") > 0,
            "n_streams_zero_pins": F.col("total_items_pinned") == 0,
            "n_streams_zero_sales": F.col("items_sold_during") == 0}


def seller_flags() -> dict[str, Column]:
    """Distinct-seller measures: sellers meeting each condition."""
    return {"n_sellers_sent_chats": F.col("chats_sent_global") > 0,
            "n_sellers_pinned_chats": F.col("chats_pinned_global") > 0,
            "n_sellers_bookmarked_chats": F.col("chats_bookmarked_global") > 0,
            "n_sellers_saved_presets": F.col("preset_chats_saved_global") > 0,
            "n_sellers_quiz": F.col("quiz_start_count") > 0,
            "n_sellers_poll": F.col("poll_start_count") > 0,
            "n_sellers_notice": F.col("notice_toggle_count") > 0,
            "n_sellers_any_tool": _any_tool()}


def rollup_order() -> list[str]:
    """The 54 measure columns of the show rollup, in publication order."""
    return ["n_streams", "n_streaming_sellers", *SHOW_SUMS, *show_flags(), *seller_flags(),
            *SHOW_MEANS, *SHOW_PERCENTILES]


def show_rollup(shows: DataFrame, lookup: DataFrame, cal: DataFrame, since: date | None = None,
                dims: Sequence[str] = DIMS, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Fifty-four show measures by (timeframe, label, seller dimensions) at all four grains.

    Show facts are first reduced to seller days, with all sums. Only these are
    repeated per grain, and one aggregation adds them up, distinct sellers
    included. Distinct shows and the percentiles need passes of their own, over few columns.
    """
    s = shows.where(F.col("event_dt").isNotNull() if since is None else F.col("event_dt") >= F.lit(since))
    per_seller = days_with_history(
        s, "event_dt", SELLER, {"n_streaming_sellers": F.lit(True), **seller_flags()},
        [*[F.sum(c).alias(n) for n, c in SHOW_SUMS.items()],
         *[f(c).alias(f"{n}_{part}") for n, c in SHOW_MEANS.items() for part, f in (("sum", F.sum), ("count", F.count))]])
    keys = ["timeframe", "label", *dims]
    totals = label_grains(with_dims(per_seller, lookup, attrs=dims, unknown="Unknown"), "event_dt", cal, grains).groupBy(*keys).agg(
        *[F.sum(n).alias(n) for n in SHOW_SUMS],
        *[ratio(F.sum(f"{n}_sum"), F.sum(f"{n}_count"), 2).alias(n) for n in SHOW_MEANS],
        *[count_new(n).alias(n) for n in ("n_streaming_sellers", *seller_flags())])
    rows = with_dims(s, lookup, attrs=dims, unknown="Unknown")
    by_show = distinct_flag_counts(label_grains(rows, "event_dt", cal, grains), keys, SHOW, "n_streams", show_flags())
    overall = rows.where(F.lit(OVERALL in grains)).groupBy(*dims).agg(
        *[quantile(c, q).alias(n) for n, (c, q) in SHOW_PERCENTILES.items()])
    out = totals.join(by_show, keys, "left").join(overall.withColumn("timeframe", F.lit(OVERALL)), ["timeframe", *dims], "left")
    return out.withColumn("total_gmv_during", F.col("total_gmv_during").cast("decimal(28,2)")).select(*keys, *rollup_order())


def rollup_rates(rollup: DataFrame, timeframe: str = "Overall", by: Sequence[str] = ("label",),
                 min_auction_items: int = 5, **dims) -> DataFrame:
    """Ten rates from any slice of the show rollup, recomputed from summed components.

    Auction sell-through needs at least ``min_auction_items`` auction items.
    """
    s = slice_by(rollup.where(F.col("timeframe") == timeframe), **dims)
    parts = ("total_gmv_during", "total_streaming_mins", "total_items_pinned", "total_items_listed",
             "total_items_sold_during", "auction_items_sold", "total_auction_items", "pinned_items_sold_during",
             "total_quality_viewers", "total_bounced_viewers", "total_unique_viewers", "n_sellers_sent_chats",
             "n_sellers_any_tool", "n_streaming_sellers", "n_streams", "n_streams_proxy_fired")
    a = s.groupBy("timeframe", *by).agg(*[F.sum(c).alias(c) for c in parts])
    col = F.col
    return a.select(
        "timeframe", *by,
        pct("total_gmv_during", "total_streaming_mins", 2, scale=60).alias("gmv_per_hour"),
        pct("total_items_pinned", "total_items_listed", 2).alias("pin_rate_pct"),
        pct("total_items_sold_during", "total_items_listed", 2).alias("str_all_pct"),
        pct(F.when(col("total_auction_items") >= min_auction_items, col("auction_items_sold")),
            "total_auction_items", 2).alias("auction_str_pct"),
        pct("pinned_items_sold_during", "total_items_pinned", 2).alias("featured_str_pct"),
        pct("total_quality_viewers", "total_unique_viewers", 2).alias("quality_viewer_rate_pct"),
        pct("total_bounced_viewers", "total_unique_viewers", 2).alias("bounce_rate_pct"),
        pct("n_sellers_sent_chats", "n_streaming_sellers", 2).alias("pct_sellers_sent_chats"),
        pct("n_sellers_any_tool", "n_streaming_sellers", 2).alias("pct_sellers_any_tool"),
        pct(col("n_streams") - col("n_streams_proxy_fired"), "n_streams", 2).alias("stream_proxy_failure_rate_pct"))


# Job forms --------------------------------------------------------------------

def _day_job(fn):
    def job(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
        t, cfg = context(spark, tables_dir, as_of)
        return fn(on_day(t.show_metrics, "event_dt", cfg.load_day))
    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = f"{fn.__doc__}\n\nJob form: reads show facts of day ``as_of - 2`` from ``tables_dir``."
    return job


gmv_per_hour_job = _day_job(gmv_per_hour)
inventory_job = _day_job(inventory)
featured_split_job = _day_job(featured_split)
bidding_job = _day_job(bidding)
viewers_job = _day_job(viewers)
chat_adoption_job = _day_job(chat_adoption)
tool_adoption_job = _day_job(tool_adoption)
guardrails_job = _day_job(guardrails)
detail_job = _day_job(detail)


def daily_trend_job(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """The in-show daily trend over ``as_of - 32`` .. ``as_of - 2``."""
    t, cfg = context(spark, tables_dir, as_of)
    return daily_trend(trailing(t.show_metrics, "event_dt", cfg.as_of, back=32, lag=cfg.lag_days))


def show_rollup_plan(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                     since: date | None = None, grains: Sequence[str] = GRAINS) -> DataFrame:
    from sellerlens.sources.calendar import calendar
    t, cfg = context(spark, tables_dir, as_of)
    return show_rollup(t.show_metrics, seller_lookup(t.seller_dim, DIMS), calendar(t, cfg.as_of), since,
                       grains=grains)


def show_rollup_job(spark: SparkSession, tables_dir: str, as_of: date | None = None, since: date | None = None,
                    target: str | None = None) -> DataFrame:
    """Full refresh of the multi-grain show table; returns it read back."""
    from sellerlens.session import storage_root
    from sellerlens.sources.sinks import full_refresh
    target = target or f"{storage_root(spark)}/show_metrics_rollup"
    return full_refresh(show_rollup_plan(spark, tables_dir, as_of, since), target)


def rollup_rates_job(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                     timeframe: str = "Overall", **dims) -> DataFrame:
    """Ten show rates of one timeframe; only that grain of the rollup is built."""
    return rollup_rates(show_rollup_plan(spark, tables_dir, as_of, grains=grains_for(timeframe)), timeframe, **dims)
