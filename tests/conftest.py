import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from millrace.session import build_session

    session = build_session("local[4]", **{"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def warehouse():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def raw_rows(spark, rows, table="t", db="db"):
    """A raw landing frame from ``(row_key, last_updated_time, columns_json)`` tuples."""
    import datetime

    data = [
        (key, db, table, lut, datetime.datetime(2025, 1, 1) + datetime.timedelta(milliseconds=i), cols)
        for i, (key, lut, cols) in enumerate(rows)
    ]
    return spark.createDataFrame(
        data,
        "row_key string, db_name string, table_name string, last_updated_time bigint, landed_at timestamp, columns string",
    )
