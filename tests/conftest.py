"""Shared fixtures: one local Spark session, DuckDB views over the test tables,
and an order-insensitive comparison of result rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

TABLES = (
    "product sale inventory impressions impression_rollups ip_blocks region_names bookings "
    "region_shapes line_messages state_panel"
).split()


def data_dir(name: str) -> str:
    """A folder under TEST_DATA_DIR (e.g. 'sf0.01' or 'odd')."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("shopcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    return duck(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duck(odd)


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm_value(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def norm_rows(rows) -> list:
    out = [tuple(norm_value(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(df, con, sql: str, ordered: bool = False):
    """Spark DataFrame ``df`` holds the same rows (and column names) as ``sql``."""
    got = df.collect()
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert df.columns == names
    g = [tuple(norm_value(x) for x in r) for r in got]
    w = [tuple(norm_value(x) for x in r) for r in want]
    if not ordered:
        g, w = sorted(g, key=repr), sorted(w, key=repr)
    if g != w:
        sg, sw = set(g), set(w)
        extra = [r for r in g if r not in sw][:5]
        missing = [r for r in w if r not in sg][:5]
        raise AssertionError(f"{len(g)} rows vs {len(w)}; extra {extra}; missing {missing}")
