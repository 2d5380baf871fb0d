"""Shared fixtures: one local Spark session (UTC, scratch storage), the feed folders and a
DuckDB connection with the feeds registered as views."""

from __future__ import annotations

import math
import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

FEEDS = (
    "invoice_feed", "vendor_master", "vendor_name_map", "inventory_feed", "item_vendor_map",
    "shipment_feed", "compliance_audits", "vendor_registry", "web_form_submissions",
)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="run-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ledgerline-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck_views(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf001):
    con = duck_views(sf001)
    yield con
    con.close()


@pytest.fixture(scope="session")
def duck_odd(odd):
    con = duck_views(odd)
    yield con
    con.close()


def _canon(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 4) if abs(v) < 1e9 else float(f"{v:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    return v


def canonical_rows(rows) -> list[tuple]:
    out = [tuple(_canon(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_rows, sql_rows, columns=None):
    a, b = canonical_rows(spark_rows), canonical_rows(sql_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for i, (p, q) in enumerate(zip(x, y)):
            if isinstance(p, float) and isinstance(q, float):
                assert math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-4), (columns and columns[i], x, y)
            else:
                assert p == q, (columns and columns[i], x, y)
