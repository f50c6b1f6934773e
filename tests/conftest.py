"""Shared fixtures: a local Spark session, the test-data folder and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root(sf: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="tillaudit-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tillaudit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", ckpt)
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


TABLES = (
    "pos_detail",
    "pos_month",
    "retailer_map",
    "store_suffixes",
    "market_config",
    "rule_sheet",
    "watermarks",
    "gap_history",
)


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def canonical(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canonical(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, canonical(x)) for k, x in v.items()))
    return v


def rows_of_spark(df):
    cols = df.columns
    table = df.toArrow()
    return cols, [tuple(canonical(r[c]) for c in cols) for r in table.to_pylist()]


def rows_of_sql(con, sql: str, cols):
    table = con.sql(sql).arrow()
    if hasattr(table, "read_all"):
        table = table.read_all()
    missing = [c for c in cols if c not in table.column_names]
    assert not missing, f"reference SQL lacks columns {missing}"
    return [tuple(canonical(r[c]) for c in cols) for r in table.to_pylist()]


def assert_same_rows(df, con, sql: str, numeric_tolerance: float = 1e-6):
    cols, got = rows_of_spark(df)
    want = rows_of_sql(con, sql, cols)
    g, w = Counter(got), Counter(want)
    if g == w:
        return
    extra = list((g - w).elements())[:5]
    lacking = list((w - g).elements())[:5]
    raise AssertionError(
        f"{len(got)} rows vs {len(want)} expected; columns {cols}\n"
        f"unexpected: {extra}\nmissing: {lacking}"
    )
