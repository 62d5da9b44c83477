"""Shared fixtures: a local Spark session and DuckDB views over the sample tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from compare import sample_dir
from pyspark.sql import SparkSession

TABLES = ("seller_snapshot", "seller_dim", "calendar_day", "clickstream", "sessions", "live_events",
          "event_listings", "listing_items", "show_activity", "show_metrics", "demand_weekly",
          "seller_applications")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sellerlens-test-")
    session = (SparkSession.builder.master("local[*]")
               .appName("sellerlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with every input table as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


# The sample tables, and a small copy of them with NULLs, repeated rows and repeated keys.
DATASETS = ("sf0.01", "odd")


@pytest.fixture(scope="session", params=DATASETS)
def dataset(request):
    tables_dir = sample_dir(request.param)
    con = duck_views(tables_dir)
    yield tables_dir, con
    con.close()


@pytest.fixture(scope="session")
def tables_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(tables_dir):
    con = duck_views(tables_dir)
    yield con
    con.close()
