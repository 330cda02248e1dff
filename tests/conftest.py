"""Shared fixtures: one local Spark session, DuckDB views over the same tables."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["flat_listings", "listing_feed", "price_requests", "response_log", "region_catalog", "model_coefficients"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="valora-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("valora-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="valora-run-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.fixture(scope="session")
def duck_sf001():
    return duck(table_dir("sf0.01"))


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
        if isinstance(v, float) and math.isnan(v):
            return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _key(row):
    def k(x):
        if x is None:
            return (0, 0.0, "")
        if isinstance(x, bool):
            return (1, float(x), "")
        if isinstance(x, (int, float)):
            return (1, round(float(x), 6), "")
        return (2, 0.0, str(x))  # dates, texts and arrays sort by their text

    return tuple(k(x) for x in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9):
    """Compare two result tables as multisets of rows, doubles within a tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sorted((tuple(_norm(v) for v in r) for r in actual.itertuples(index=False)), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)), key=_key)
    for ra, re_ in zip(a, e):
        assert _close(ra, re_, rel, abs_), (ra, re_)


def _close(x, y, rel, abs_) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, rel, abs_) for p, q in zip(x, y))
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is None and y is None
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_)
    return x == y


def compare_with_sql(df, con, sql: str, **tol):
    actual = df.toPandas()
    expected = con.sql(sql).df()
    assert_same_rows(actual, expected, **tol)
    return actual
