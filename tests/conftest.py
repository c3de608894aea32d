import os
import tempfile

import duckdb
import pytest

from seawake.session import build_session

TABLES = ["ais_messages", "ais_tracking", "flat_reports", "sea_areas", "vessel_watchlist"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    yield build_session("local[4]", app_name="seawake-tests", shuffle_partitions=4)


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="seawake-test-")


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con
