"""Shared fixtures: one local Spark session, the test table folders and a DuckDB connection
with the same tables registered as views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "locations", "accounts", "occ_cap", "snapshot_desks", "snapshot_occupied", "churn_events",
    "desk_transactions", "occupancy_targets", "sales_goals", "override_sheet", "org_overrides",
    "override_requests", "company_profiles",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="deskflow-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("deskflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Jobs keep their tables under the cluster's checkpoint folder; name one only where the
    # session has none.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck01(sf01):
    return duck_for(sf01)


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duck_for(odd)
