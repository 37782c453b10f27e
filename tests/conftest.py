import os
import tempfile

import duckdb
import pytest

from loanscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "loanscope-tests",
        master="local[*]",
        shuffle_partitions=8,
        extra={"spark.checkpoint.dir": f"{scratch}/checkpoints"},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch(spark):
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["acquisition", "performance", "delivery_lines"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con
