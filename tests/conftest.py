"""Shared fixtures: one local Spark session, the input tables and a DuckDB
connection with the same tables registered as views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "order_header", "order_item", "product", "customer_account", "customer_address",
    "payment_method", "payment", "payment_attempt", "order_status_lookup", "order_item_status_lookup",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ordermart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.ansi.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _split(row):
    """(the row with floats blanked, the floats), so rows can be grouped exactly
    on everything but floating-point values."""
    key = tuple(None if isinstance(v, float) else _norm(v) for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return key, floats


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)


def _float_order(t):
    return tuple(-1e300 if math.isnan(x) else x for x in t)


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(spark_df, duck_rows, ordered=False, rel=1e-9):
    got = rows_of(spark_df)
    want = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} expected"
    if ordered:
        for g, w in zip(got, want):
            gk, gf = _split(g)
            wk, wf = _split(w)
            assert gk == wk and all(_close(a, b, rel) for a, b in zip(gf, wf)), (g, w)
        return
    groups: dict = {}
    for r in got:
        k, f = _split(r)
        groups.setdefault(k, [[], []])[0].append(f)
    for r in want:
        k, f = _split(r)
        groups.setdefault(k, [[], []])[1].append(f)
    for k, (gf, wf) in groups.items():
        assert len(gf) == len(wf), f"row {k}: {len(gf)} from Spark, {len(wf)} expected"
        for a, b in zip(sorted(gf, key=_float_order), sorted(wf, key=_float_order)):
            assert all(_close(x, y, rel) for x, y in zip(a, b)), (k, a, b)
