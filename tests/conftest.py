"""Shared fixtures: one local session, the test tables and a DuckDB twin."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from shipwise.session import local_session
from shipwise.sources.tables import TABLE_NAMES, table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="shipwise-tests-")
    session = local_session(cores=4, shuffle_partitions=4, app="shipwise-tests", extra_conf={"spark.checkpoint.dir": work})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    return con
