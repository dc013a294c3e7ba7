"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["companies", "table_metadata", "bronze_rows", "sync_status", "run_snapshot",
          "dataset_acl", "access_snapshot", "catalog_tables", "service_accounts", "audit_log",
          "table_schemas", "compare_pairs"]


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from lakewatch.session import build_session
    session = build_session("lakewatch-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root_small() -> str:
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def root_mid() -> str:
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def root_odd() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def duck_for(root: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con
