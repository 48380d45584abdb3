import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reelyard.sessions import settings
from tests.helpers import LARGE_DATA_CONF
from tests.odd_data import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with a time zone far from UTC to expose any dependence on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(params=["small", "large"])
def either_size(request, spark):
    """Run a test twice: with the default config, and with the query plans used for large tables."""
    with settings(spark, LARGE_DATA_CONF if request.param == "large" else {}):
        yield


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_data(small_data, tmp_path_factory):
    """Return a directory with the small tables plus the edge-case rows from ``tests.odd_data``."""
    folder = tmp_path_factory.mktemp("odd-data")
    write_edge_case_tables(Path(small_data), folder)
    return str(folder)
