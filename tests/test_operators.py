"""The reusable operators on small hand-built rows, each against a brute-force answer.

The rows are made up for these tests and include the awkward cases: NULL keys,
ties between an outcome and a click, repeated rows, clicks far in the past,
padded text keys and payloads with repeated, missing or JSON-encoded keys.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerlens.functions.payload import extract_fields
from sellerlens.operators.filters import period_bounds
from sellerlens.operators.grains import count_new, days_with_history, distinct_flag_counts, label_grains
from sellerlens.operators.joins import align, last_before, seller_lookup, with_dims
from sellerlens.plans.serving import regrain, regrain_periods
from sellerlens.sources.calendar import retail_calendar


def _brute_last_before(outcomes, clicks):
    """For each outcome, the latest click of the same key strictly before it (None if none)."""
    out = []
    for oid, key, ts in outcomes:
        earlier = [c for k, c in clicks if key is not None and k == key and c is not None and c < ts]
        out.append((oid, key, ts, max(earlier) if earlier else None))
    return sorted(out, key=lambda r: r[0])


def test_last_before_matches_brute_force(spark):
    rng = random.Random(7)
    base = datetime(2026, 3, 1, 12, 0, 0)
    keys = [1, 2, 3, None]
    # A hot key (1) holds most clicks; clicks span minutes, hours and days.
    clicks = []
    for _ in range(400):
        k = 1 if rng.random() < 0.6 else rng.choice(keys)
        clicks.append((k, base + timedelta(seconds=rng.randint(-3 * 86400, 3 * 86400))))
    clicks += clicks[:20]  # repeated rows
    clicks.append((2, None))
    outcomes = []
    for i in range(120):
        k = rng.choice(keys)
        if i % 10 == 0 and clicks[i][1] is not None:
            ts = clicks[i][1]  # a click at exactly the outcome time must not match
            k = clicks[i][0]
        else:
            ts = base + timedelta(seconds=rng.randint(-4 * 86400, 4 * 86400))
        outcomes.append((i, k, ts))
    outcomes.append((999, 3, base - timedelta(days=30)))  # nothing earlier
    o = spark.createDataFrame(outcomes, "oid long, seller_id long, created_ts timestamp")
    c = spark.createDataFrame(clicks, "seller_id long, event_ts timestamp")
    for bucket in ("minute", "hour", "day"):
        got = last_before(o, c, "seller_id", "created_ts", "event_ts", bucket=bucket)
        rows = sorted((r.oid, r.seller_id, r.created_ts, r.last_click_ts) for r in got.collect())
        assert rows == _brute_last_before(outcomes, clicks), bucket


def test_label_grains_tags_each_row_once_per_grain(spark):
    as_of = date(2026, 3, 18)
    cal = retail_calendar(spark, date(2026, 1, 1), date(2026, 4, 30), as_of)
    days = [date(2026, 3, 2), date(2026, 3, 17), date(2026, 3, 17), date(2025, 12, 31)]
    df = spark.createDataFrame([(d, i) for i, d in enumerate(days)], "dt date, id int")
    got = sorted((r.id, r.timeframe, r.label) for r in label_grains(df, "dt", cal).collect())
    want = [
        (0, "Daily", "2026-03-02"), (0, "Monthly", "202603"), (0, "Overall", "Overall"), (0, "Weekly", "2026RW10"),
        # Rows of the current (open) retail week get no weekly copy.
        (1, "Daily", "2026-03-17"), (1, "Monthly", "202603"), (1, "Overall", "Overall"),
        (2, "Daily", "2026-03-17"), (2, "Monthly", "202603"), (2, "Overall", "Overall"),
        # A date outside the calendar has no retail week, but its day and month.
        (3, "Daily", "2025-12-31"), (3, "Monthly", "202512"), (3, "Overall", "Overall"),
    ]
    assert got == want


def test_distinct_flag_counts_equals_conditional_distinct(spark):
    rows = [("a", 1, 5), ("a", 1, 0), ("a", 2, 0), ("a", None, 3), ("b", 3, None), ("b", 3, 1), ("b", 3, 1)]
    df = spark.createDataFrame(rows, "g string, e long, x long")
    got = distinct_flag_counts(df, ["g"], "e", "n", {"pos": F.col("x") > 0})
    want = df.groupBy("g").agg(F.count_distinct("e").alias("n"),
                               F.count_distinct(F.when(F.col("x") > 0, F.col("e"))).alias("pos"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select("g", "n", "pos").collect()))


def test_entities_counted_on_their_first_day_equal_distinct_counts(spark):
    cal = retail_calendar(spark, date(2026, 1, 1), date(2026, 4, 30), date(2026, 3, 18))
    rng = random.Random(5)
    rows = [(date(2026, 1, 20) + timedelta(days=rng.randrange(60)), rng.choice([None, *range(12)]), rng.choice([None, -1, 1]))
            for _ in range(400)]
    df = spark.createDataFrame(rows + rows[:50], "dt date, e long, x long").withColumn("g", F.coalesce(F.col("e") % 2, F.lit(0)))
    days = days_with_history(df, "dt", "e", {"n": F.lit(True), "pos": F.col("x") > 0}, [F.count("*").alias("n_rows")])
    days = days.withColumn("g", F.coalesce(F.col("e") % 2, F.lit(0)))
    keys = ["timeframe", "label", "g"]
    got = label_grains(days, "dt", cal).groupBy(*keys).agg(count_new("n"), count_new("pos"), F.sum("n_rows"))
    want = label_grains(df, "dt", cal).groupBy(*keys).agg(
        F.count_distinct("e"), F.count_distinct(F.when(F.col("x") > 0, F.col("e"))), F.count("*"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_seller_lookup_normalizes_keys_without_multiplying(spark):
    schema = T.StructType([T.StructField("seller_id", T.StringType()), T.StructField("geography", T.StringType())])
    rows = [("0042", "padded"), ("42", "plain"), (" 7 ", "blank-padded"), ("x9", "not a number"), (None, "none")]
    got = sorted(map(tuple, seller_lookup(spark.createDataFrame(rows, schema), ["geography"]).collect()))
    assert got == [(7, "blank-padded"), (42, "plain")]


def test_align_keeps_both_sides_and_never_matches_null_keys(spark):
    left = spark.createDataFrame([(1, 10), (2, 20), (None, 30)], "k long, a long")
    right = spark.createDataFrame([(2, 5), (3, 6), (None, 7)], "k long, b long")
    got = sorted(map(tuple, align(left, right, ["k"], "full", zero=["a"]).collect()),
                 key=lambda r: (r[0] is None, r[0], r[1]))
    assert got == [(1, 10, None), (2, 20, 5), (3, 0, 6), (None, 0, 7), (None, 30, None)]


def test_payload_fields_first_key_wins_in_both_encodings(spark):
    # Made-up payloads: k=v text with a repeated key, an empty value and a
    # non-numeric page, and flat JSON with a null and an escaped quote.
    rows = [
        ("sid=a.b&act=CLICK&sid=other&cp=12&err=",),
        ("act=VIEW&cp=x1",),
        ('{"sid": "j.k", "act": "CLICK", "cp": 7, "err": null, "mod": "say \\"hi\\""}',),
        ("",),
    ]
    df = spark.createDataFrame(rows, "payload string")
    got = [(r.sid, r.event_action, r.calling_page_id, r.error_code, r.module_id)
           for r in extract_fields(df).collect()]
    assert got == [("a.b", "CLICK", 12, "", None), (None, "VIEW", None, None, None),
                   ("j.k", "CLICK", 7, None, 'say \\"hi\\"'), (None, None, None, None, None)]


def test_regrain_periods_equals_one_pass_per_period(spark):
    as_of = date(2026, 3, 18)
    rng = random.Random(3)
    rows = [(as_of - timedelta(days=rng.randint(0, 60)), rng.choice(["US", "UK", None]),
             float(rng.randint(0, 100)), float(rng.randint(1, 90)), rng.randint(0, 5), rng.randint(0, 9),
             rng.randint(0, 50), rng.randint(1, 80)) for _ in range(300)]
    daily = spark.createDataFrame(rows, "dt date, geography string, gmv double, mins double, items_sold long, "
                                        "total_items long, quality_viewers long, total_viewers long")
    grains = ("all", "day", "week", "mtd")
    got = regrain_periods(daily, grains, as_of, ["geography"], lag=2)
    want = None
    for g in grains:
        part = regrain(daily, g, as_of, ["geography"], lag=2)
        want = part if want is None else want.unionByName(part)

    def key(r):
        return tuple((v is None, str(v)) for v in r)

    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.select(*got.columns).collect()),
                                                                 key=key)
    assert period_bounds("week", as_of, lag=2) == (date(2026, 3, 8), date(2026, 3, 14))


def test_rates_of_one_grain_equal_rates_of_the_full_tables(spark, tables_dir):
    from sellerlens.plans import registration, serving, shipment, shows

    def rows(df):
        return sorted(map(tuple, df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))

    for tf in ("Weekly", "Monthly"):
        full = shows.rollup_rates(shows.show_rollup_plan(spark, tables_dir), tf)
        assert rows(shows.rollup_rates_job(spark, tables_dir, timeframe=tf)) == rows(full)
        full = registration.rollup_rates(registration.funnel_rollup_plan(spark, tables_dir), tf)
        assert rows(registration.rollup_rates_job(spark, tables_dir, timeframe=tf)) == rows(full)
        full = shipment.shipment_rates(shipment.shipment_plan(spark, tables_dir), tf)
        assert rows(shipment.shipment_rates_job(spark, tables_dir, timeframe=tf)) == rows(full)
        full = serving.kpi_tiles(serving.component_feed_plan(spark, tables_dir), tf)
        assert rows(serving.kpi_tiles_job(spark, tables_dir, timeframe=tf)) == rows(full)


def test_last_complete_week_ends_on_the_last_landed_saturday():
    # 2026-01-31 is a Saturday: its week has landed in full two days later.
    assert period_bounds("week", date(2026, 2, 2), lag=2) == (date(2026, 1, 25), date(2026, 1, 31))
    assert period_bounds("week", date(2026, 2, 6), lag=2) == (date(2026, 1, 25), date(2026, 1, 31))
    assert period_bounds("week", date(2026, 2, 1), lag=2) == (date(2026, 1, 18), date(2026, 1, 24))


def test_percentages_are_rounded_once(spark):
    from sellerlens.functions.ratios import pct, ratio
    rows = [("123499999", "1000000000", 12.3), ("-1235", "10000", -12.4), ("1", "0", None), ("0", "7", 0.0),
            ("999999999999999.99", "1999999999999999.98", 50.0), (None, "3", None), ("5", "-1000", -0.5)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, n string, d string, want double")
    df = df.withColumns({c: F.col(c).cast("decimal(20,2)") for c in "nd"})
    assert df.where(~pct("n", "d", 1).eqNullSafe(F.col("want"))).collect() == []
    assert df.where("i = 0").select(ratio("n", "d", 2)).first()[0] == 0.12


def test_phase_timing_has_every_phase_without_a_snapshot(spark, tables_dir):
    from sellerlens.plans.registration import PHASES, phase_timing_job
    got = phase_timing_job(spark, tables_dir, as_of=date(2020, 1, 1)).collect()
    assert sorted((r.phase, r.n, r.p50) for r in got) == sorted((p, 0, None) for p, *_ in PHASES)


def test_cohorts_by_week_and_month_hold_the_same_sellers(spark, tables_dir):
    from sellerlens.plans import executive
    from sellerlens.sources.snapshot import snapshot_latest
    from sellerlens.sources.tables import TableSet
    snap = snapshot_latest(TableSet(spark, tables_dir).seller_snapshot)
    sizes = {g: [tuple(r) for r in executive.cohort_trend(snap, g).select("cohort_dt", "cohort_size").collect()]
             for g in ("day", "week", "month")}
    assert len({sum(n for _, n in rows) for rows in sizes.values()}) == 1
    assert all(d.isoweekday() == 7 for d, _ in sizes["week"]) and all(d.day == 1 for d, _ in sizes["month"])


def test_a_reload_keeps_other_days_and_can_be_repeated(spark, tables_dir, tmp_path):
    from sellerlens.plans.clicks import ingest_job
    target = str(tmp_path / "clicks")
    loads = [ingest_job(spark, tables_dir, "event", day, target).count()
             for day in (date(2026, 1, 20), date(2026, 1, 21), date(2026, 1, 20))]
    assert loads[0] == loads[2] > 0
    assert spark.read.parquet(target).count() == loads[0] + loads[1]


def test_reports_from_stored_tables_equal_those_from_raw_clicks(spark, tables_dir, tmp_path):
    from sellerlens.plans import analyses, setup, store
    stored, as_of = str(tmp_path / "store"), date(2026, 2, 2)
    counts = sorted(map(tuple, store.backfill_store_job(spark, tables_dir, as_of, stored).collect()), key=str)
    again = sorted(map(tuple, store.backfill_store_job(spark, tables_dir, as_of, stored).collect()), key=str)
    assert counts == again and len({r[0] for r in counts}) == 7
    days = F.col("dt").between(date(2026, 1, 25), date(2026, 1, 31))
    jobs = (analyses.rate_by_day_job, analyses.time_by_express_job, analyses.adoption_by_event_job, setup.draft_to_publish_job,
            setup.entry_to_cta_job, setup.import_paths_job)
    for job in jobs:
        # Raw clicks also know days that the store hasn't loaded yet.
        raw, kept = (job(spark, tables_dir, as_of, stored=s).where(days) for s in (None, stored))
        assert "clickstream" not in kept._jdf.queryExecution().toString()
        assert sorted(map(tuple, raw.collect()), key=str) == sorted(map(tuple, kept.collect()), key=str), job.__name__
    all_weeks = store.Store(spark, tables_dir, as_of, all_weeks=True, stored=stored).rate_facts()
    assert all_weeks.count() > store.Store(spark, tables_dir, as_of, stored=stored).rate_facts().count()
    files = [f for f in (tmp_path / "store" / "event_clicks").rglob("part-*") if f.suffix == ".parquet"]
    assert len(files) == len({f.parent for f in files})


def test_last_before_reads_each_input_once(spark, tmp_path):
    base = datetime(2026, 3, 1, 12, 0, 0)
    # Key 0 has clicks; an outcome without a key must not meet them.
    spark.createDataFrame([(1, 0, base), (2, None, base), (3, 5, None)], "id int, k long, ts timestamp").write.parquet(f"{tmp_path}/outcomes")
    spark.createDataFrame([(0, base - timedelta(seconds=5)), (0, base - timedelta(days=2)), (5, base)], "k long, cts timestamp").write.parquet(f"{tmp_path}/clicks")
    found = last_before(spark.read.parquet(f"{tmp_path}/outcomes"), spark.read.parquet(f"{tmp_path}/clicks"), "k", "ts", "cts")
    assert {r.id: r.last_click_ts for r in found.collect()} == {1: base - timedelta(seconds=5), 2: None, 3: None}
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 2


def test_payload_filters_test_parsed_columns(spark):
    # Made-up payloads: keys that end alike, an empty value, a value with "=", and a repeated key.
    rows = [("fact=1&act=CLICK&sid=a=b",), ("act=&sid=x&sid=y",), ("sid",), ("",), (None,), ('{"act": "VIEW", "sid": "z"}',)]
    payloads = spark.createDataFrame(rows, "payload string")
    fields = [("act", ("act",), "string"), ("sid", ("sid",), "string")]
    parsed = extract_fields(payloads, fields=fields, to_filter=True)
    expected = [("CLICK", "a=b"), ("", "x"), (None, None), (None, None), (None, None), ("VIEW", "z")]
    assert [(r.act, r.sid) for r in parsed.collect()] == expected
    assert [(r.act, r.sid) for r in extract_fields(payloads, fields=fields).collect()] == expected
    plan = parsed.where("act = 'CLICK' and sid like 'a%'")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Filter") < plan.index("Generate")


def test_a_hot_seller_is_split_over_tasks(spark, tmp_path):
    dims = spark.range(400).select(F.concat(F.lit("00"), "id").alias("seller_id"), F.lit("north").alias("geography"))
    facts = spark.range(400_000).select(F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 400).alias("seller_id"), F.rand(1).alias("x"))
    facts.write.parquet(f"{tmp_path}/facts")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = with_dims(spark.read.parquet(f"{tmp_path}/facts"), seller_lookup(dims, ["geography"]), attrs=["geography"])
        assert len(joined.collect()) == 400_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
