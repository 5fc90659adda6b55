import datetime as dt
import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from starweave.session import build_session
    s = build_session("local[8]", "starweave-tests", shuffle_partitions=8, extra={"spark.driver.memory": "8g"})
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tests-ckpt-", dir="/tmp"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


def extract_rows(spark, rows):
    """A flat extract DataFrame from dicts; missing text columns are NULL, ingested_at defaults to
    one fixed arrival time. The rows are made up for the test."""
    from starweave.sources.extract import EXTRACT_COLUMNS
    base = dt.datetime(2024, 1, 1, 0, 0, 0)
    data = [tuple(r.get(c) for c in EXTRACT_COLUMNS) + (r.get("ingested_at", base),) for r in rows]
    schema = ", ".join(f"{c} string" for c in EXTRACT_COLUMNS) + ", ingested_at timestamp"
    return spark.createDataFrame(data, schema)
