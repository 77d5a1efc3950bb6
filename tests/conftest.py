"""Shared fixtures: one local Spark session, DuckDB views over the input tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from tripflow.session import local_session

TABLES = ["yellow_raw", "yellow_raw_legacy", "taxi_zones", "trip_drops", "drop_manifests"]


def data_root(scale: str) -> str:
    """The input folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="8", shuffle_partitions=8, app="tripflow-tests")
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripflow-tests-"))
    yield session
    session.stop()


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck_cache():
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def get(root: str) -> duckdb.DuckDBPyConnection:
        if root not in cache:
            cache[root] = duck_for(root)
        return cache[root]

    return get
