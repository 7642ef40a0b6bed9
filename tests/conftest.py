"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from userloom.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("userloom-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="userloom-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, name)


def norm(value):
    """Comparable form of a value from Spark or DuckDB."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float):
        return round(value, 9)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in row) for row in df.collect()), key=repr)


def duck_rows(sql: str, table_folder: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("user_rows", "doc_export_lines", "doc_changes", "prior_user_load"):
        path = os.path.join(table_folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return sorted((tuple(norm(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)
