"""Shared fixtures: one local Spark session, test-table folders and a DuckDB oracle."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from vaultflow.session import build_session
from vaultflow.sources.schemas import LANDING_TABLES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="vaultflow-test-ckpt-")
    session = build_session(
        "local[8]",
        app_name="vaultflow-tests",
        shuffle_partitions=8,
        extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "8g"},
    )
    session.sparkContext.setCheckpointDir(ckpt)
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
    return os.path.join(data_root(), "odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every landing table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
