"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import glob
import math
import os
import tempfile

import duckdb
import pytest

from panelworks.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="panelworks-test-")
    session = build_session("local[4]", shuffle_partitions=4, extra={
        "spark.ui.showConsoleProgress": "false", "spark.checkpoint.dir": scratch, "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


def duck_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    def norm(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else f"{v:.6e}"
        return str(v)
    return tuple((v is None, norm(v)) for v in row)


def assert_same_rows(spark_rows, sql_rows, columns_a, columns_b):
    """Order-insensitive comparison with a relative float tolerance of 1e-9."""
    assert list(columns_a) == list(columns_b)
    a = sorted((tuple(r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(r) for r in sql_rows), key=_sort_key)
    assert len(a) == len(b)
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q) for p, q in zip(x, y))]
    assert not bad, bad[:3]
