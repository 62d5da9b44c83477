"""Rankings, click paths, cohorts and forecasts against brute-force answers on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest
from compare import sample_dir
from pyspark.sql import functions as F

from sellerlens.functions.ratios import pct
from sellerlens.operators.ranking import rows_below
from sellerlens.plans import clicks, lifecycle
from sellerlens.plans.peers import peer_report


def test_rows_below_with_ties_missing_and_extreme_values(spark):
    rng = random.Random(2)
    values = [None, 0.0, -0.01, 0.01, 1e12, -1e12, *[round(rng.lognormvariate(3, 3), 2) for _ in range(300)], *[7.25] * 200]
    rows = [(i, "ab"[i % 7 == 0], v) for i, v in enumerate(values)]
    got = rows_below(spark.createDataFrame(rows, "id int, category string, value double"), ["category"], "value").collect()
    assert len(got) == len(rows)
    for r in got:
        peers = [v for _, c, v in rows if c == r.category and v is not None]
        want = (None, None) if r.value is None else (sum(v < r.value for v in peers), len(peers))
        assert (r.below, r.valued) == want


def test_a_large_category_is_ranked_by_many_tasks(spark):
    shows = spark.range(20_000).select(
        F.col("id").alias("seller_id"), F.col("id").cast("string").alias("live_event_id"), (F.col("id") * 7 % 9973).alias("gmv_during"),
        F.lit(60.0).alias("event_duration_mins"), F.lit(1).alias("items_sold_during"), F.lit(2).alias("total_items_listed"),
        F.lit(0).alias("quality_viewers"), F.lit(0).alias("total_unique_viewers"))
    lookup = spark.range(20_000).select(F.col("id").alias("seller_id"), F.lit("toys").alias("category"))
    got = {r.seller_id: r for r in peer_report(shows, lookup).collect()}
    gmv = sorted(i * 7 % 9973 for i in range(20_000))
    for i in (0, 5, 9_999, 19_999):
        below = sum(v < i * 7 % 9973 for v in gmv)
        assert got[i].peers == 19_999 and abs(got[i].gmv_per_hour_standing - 100 * below / 19_999) <= 0.05
        assert got[i].sell_through_standing == 0 and got[i].quality_standing is None


def test_click_paths_count_every_step_once(spark):
    start = dt.datetime(2026, 1, 5, 12)
    rng, rows = random.Random(4), []
    for session in range(30):
        for seq in range(rng.randint(1, 9)):
            # Equal times fall back to the order within the session.
            rows.append((start.date(), "d", session, seq, start + dt.timedelta(minutes=rng.randint(0, 3)), rng.choice("xyz")))
    table = spark.createDataFrame(rows, "session_dt date, device_id string, session_id long, seq int, event_ts timestamp_ntz, event_type string")
    moves, sessions = Counter(), {}
    for session in range(30):
        names = [r[5] for r in sorted((r for r in rows if r[2] == session), key=lambda r: (r[4], r[3]))]
        for move in zip(["(start)", *names], [*names, "(exit)"]):
            moves[move] += 1
            sessions.setdefault(move, set()).add(session)
    got = clicks.click_paths(table).collect()
    assert {(r.from_action, r.to_action): (r.moves, r.sessions) for r in got} == {m: (n, len(sessions[m])) for m, n in moves.items()}
    assert sum(r.moves for r in got if r.from_action == "(start)") == sum(r.moves for r in got if r.to_action == "(exit)") == 30


def test_retention_has_a_row_for_every_later_week(spark):
    sunday = dt.date(2026, 1, 4)
    shows = [(1, sunday, 5.0, 0), (1, sunday + dt.timedelta(days=15), 5.0, 0), (1, sunday + dt.timedelta(days=15), 5.0, 0),
             (2, sunday + dt.timedelta(days=6), 1.0, 0), (3, sunday, None, 0), (4, sunday, 9.0, 1), (5, sunday + dt.timedelta(days=28), 9.0, 0)]
    table = spark.createDataFrame(shows, "seller_id long, cal_dt date, duration_min double, is_deleted int")
    got = lifecycle.streaming_retention(table, sunday + dt.timedelta(days=21)).collect()
    assert sorted(map(tuple, got)) == [(sunday, 0, 2, 2, 100.0), (sunday, 1, 2, 0, 0.0), (sunday, 2, 2, 1, 50.0), (sunday, 3, 2, 0, 0.0)]


def test_a_sellers_own_outcome_never_moves_their_score(spark):
    day = dt.datetime(2026, 1, 1)
    rng = random.Random(6)
    traits = [(i, *rng.choices("pqr", k=6)) for i in range(120)]
    names = ", ".join(f"{t} string" for t in lifecycle.FORECAST_TRAITS)

    def scores(changed):
        rows = [(i, day.date() + dt.timedelta(days=40), day, day.date() if (i % 3 == 0) != (i == changed) else None) for i in range(120)]
        table = spark.createDataFrame(rows, "seller_id long, report_dt date, studio_activated_ts timestamp_ntz, first_show_date date")
        found = lifecycle.first_show_forecast(table, spark.createDataFrame(traits, f"seller_id long, {names}"))
        return {r.seller_id: r.score for r in found.collect()}

    before, after = scores(None), scores(17)
    assert before[17] == after[17] and sum(before[i] != after[i] for i in before) > 100
    assert all(0 < s < 1 for s in before.values())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_the_forecast_is_calibrated(spark, scale):
    rows = lifecycle.first_show_forecast_job(spark, sample_dir(scale)).collect()
    known = [(r.score, r.streamed_14d) for r in rows if r.streamed_14d is not None]
    share = sum(y for _, y in known) / len(known)

    def loss(pairs):
        return -sum(math.log(p if y else 1 - p) for p, y in pairs) / len(known)

    assert loss(known) <= 1.02 * loss((share, y) for _, y in known)
    assert abs(sum(p for p, _ in known) / len(known) - share) < 0.02


def test_doubles_are_rounded_once(spark):
    values = spark.createDataFrame([(2.4499996, 2.4), (2.45, 2.5), (0.1 + 0.2, 0.3), (-2.45, -2.5)], "x double, want double")
    assert all(r.got == r.want for r in values.withColumn("got", pct("x", F.lit(1), 1, scale=1)).collect())
