"""The daily update of the setup store against stores built from scratch."""

from __future__ import annotations

import contextlib
import io
import threading
from collections import Counter
from datetime import date, timedelta

import pytest
from compare import sample_dir
from pyspark.sql import functions as F

from sellerlens.plans import clicks
from sellerlens.plans import store as store_module
from sellerlens.plans.store import CLICK_TABLES, FACT_TABLES, Store, build_store
from sellerlens.sources.schemas import SCHEMAS
from sellerlens.sources.tables import TableSet

TABLES = (*CLICK_TABLES.values(), *FACT_TABLES)


def _rows(table):
    columns = sorted(table.columns)
    return Counter(tuple(map(str, r)) for r in table.select(*columns).collect()), columns.index("dt")


@pytest.fixture(scope="module")
def last_weeks(spark, tmp_path_factory):
    """The odd sample tables with only the newest clicks, shows and items, so that the store has few days."""
    root, tables = str(tmp_path_factory.mktemp("tables")), TableSet(spark, sample_dir("odd"))
    newest = {"clickstream": "session_dt", "live_events": "creation_time", "listing_items": "created_ts"}
    for name in ("clickstream", "sessions", "live_events", "event_listings", "listing_items", "seller_dim", "calendar_day"):
        table = tables[name]
        if name in newest:
            table = table.where(F.col(newest[name]) >= "2026-01-17")
        if name == "listing_items":
            # Some items stop being recent on the second day of the test.
            table = table.withColumn("end_dt", F.when(F.col("item_id") % 5 == 0, F.lit(date(2025, 1, 31))).otherwise(F.col("end_dt")))
        table.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def test_independent_tables_are_written_at_the_same_time(spark, tmp_path, last_weeks, monkeypatch):
    clicks_meet, facts_meet = threading.Barrier(len(CLICK_TABLES)), threading.Barrier(len(FACT_TABLES))
    write = store_module.full_refresh

    def meeting(rows, path, **options):
        # Waits for the other tables of its group, so it breaks if they are written one after the other.
        name = path.rsplit("/", 1)[-1]
        if name in TABLES:
            (facts_meet if name in FACT_TABLES else clicks_meet).wait(timeout=60)
        return write(rows, path, **options)

    monkeypatch.setattr(store_module, "full_refresh", meeting)
    day = date(2026, 1, 31)
    assert set(build_store(Store(spark, last_weeks, day, all_weeks=True, loaded_by=day), str(tmp_path / "store"))) == set(TABLES)


@pytest.mark.parametrize("kind", [*CLICK_TABLES, None])
def test_only_payloads_that_name_a_tracked_action_are_parsed(spark, kind):
    # Payloads made up for the test: tracked ones of each kind in both forms, and texts that only look alike.
    payloads = {"act=CLICK&sid=show.create.cta": "event", '{"act": "CLICK", "sid": "show.form.save2"}': "event", "sid=listing.x&act=CLICK": "listing",
                '{"sid":"listing.module.view","act":"VIEW"}': "listing", "act=VIEW&sid=nav.shows_page.view": "nav", "act=CLICK&sid=nav.menu.home": "nav",
                "act=CLICK&sid=other&mod=listing.x": None, "act=CLICK&sid=a.nav.menu.b": None, "act=CLICK&sid=SHOW.CREATE.CTA": None, "act=CLICK": None, "": None}
    empty = [spark.createDataFrame([], SCHEMAS[name]) for name in ("clickstream", "sessions")]
    rows = spark.createDataFrame([(i, 0, p) for i, p in enumerate(payloads)], "seq int, site_id int, payload string")
    labelled = clicks.label_clicks(empty[0].unionByName(rows, allowMissingColumns=True), empty[1], kind)
    assert {r.seq for r in labelled.collect()} == {i for i, k in enumerate(payloads.values()) if k and kind in (k, None)}
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        clicks.label_clicks(TableSet(spark, sample_dir()).clickstream, empty[1], kind).explain("formatted")
    assert "StringContains(payload" in plan.getvalue()
