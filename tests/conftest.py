import datetime as dt
import os

import pytest

from kpiloom.session import build_session
from kpiloom.sources.raw import RawTables
from kpiloom.sources.schemas import RAW_SCHEMAS


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="kpiloom-tests", shuffle_partitions=4,
                            conf={"spark.ui.showConsoleProgress": "false",
                                  "spark.sql.execution.arrow.pyspark.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


def raw_tables(spark, **rows):
    """Raw tables built from Python rows (dicts keyed by column), with declared schemas;
    tables not given are empty."""
    frames = {}
    for table, schema in RAW_SCHEMAS.items():
        data = rows.get(table, [])
        frames[table] = spark.createDataFrame(
            [tuple(r.get(f.name) for f in schema.fields) for r in data], schema)
    return RawTables.from_frames(spark, frames)


def day(month: int, d: int, year: int = 2025) -> dt.datetime:
    return dt.datetime(year, month, d)


def ts(month: int, d: int, hour: int, minute: int = 0, year: int = 2025) -> dt.datetime:
    return dt.datetime(year, month, d, hour, minute)
