"""Shared fixtures: a local Spark session, the test tables, and a DuckDB check.

The tables live under the folder named by ``TEST_DATA_DIR`` (holding
``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``).
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SF001 = os.path.join(DATA_ROOT, "sf0.001")
SF01 = os.path.join(DATA_ROOT, "sf0.01")
ODD = os.path.join(DATA_ROOT, "odd")
TABLES = ["request_extract", "request_history", "extract_pages", "second_city_requests"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("civicflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="civicflow-tests-"))
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for one test's own files."""
    return tempfile.mkdtemp(prefix="civicflow-test-")


def duck_rows(sql: str, tables_dir: str) -> tuple[list[tuple], list[str]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    return rows, [c[0] for c in con.description]


def norm(v, places: int = 9):
    """Comparable form of a value: doubles rounded, instants in naive UTC."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, places)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def norm_rows(rows, places: int = 9) -> list[tuple]:
    return [tuple(norm(x, places) for x in r) for r in rows]


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df, places: int = 9) -> list[tuple]:
    """Collected rows in comparable form (the tests run with the UTC clock)."""
    return norm_rows([tuple(r) for r in df.collect()], places)


def assert_matches_sql(df, sql: str, tables_dir: str, ordered: bool = False, places: int = 9):
    """``df`` has the statement's columns and, ignoring order unless asked, its rows."""
    expected, cols = duck_rows(sql, tables_dir)
    assert df.columns == cols
    got = spark_rows(df, places)
    exp = norm_rows(expected, places)
    if ordered:
        assert got == exp
    else:
        assert sorted(got, key=_sort_key) == sorted(exp, key=_sort_key)
