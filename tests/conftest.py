"""Shared fixtures: one local Spark session, the test-data folder, and a DuckDB
connection with every extract registered as a view."""

from __future__ import annotations

import decimal
import glob
import os
import tempfile

import duckdb
import pytest

from rebuy.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rebuy-tests-")
    session = build_session("local[4]", app="rebuy-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return [d[0] for d in rel.description], rel.fetchall()


def normalize(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.quantize(decimal.Decimal("0.01"))
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def as_bag(rows):
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)
