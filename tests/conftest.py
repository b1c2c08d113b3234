import os
import tempfile

import pytest

from fxpulse.session import build_session

TABLES = (
    "tick_feed",
    "tick_rows",
    "tick_rows_enriched",
    "spot_responses",
    "landed_documents",
    "rate_history",
)


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_dir(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4, app_name="fxpulse-tests")
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="/tmp/run-"))
    yield session
    session.stop()


def _duck(scale: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir(scale), f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck():
    """DuckDB connections with the tables of each scale as views."""
    cons = {}

    def get(scale: str):
        if scale not in cons:
            cons[scale] = _duck(scale)
        return cons[scale]

    yield get
    for con in cons.values():
        con.close()
