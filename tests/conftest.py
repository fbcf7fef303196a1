import os

import pytest
from pyspark.sql import SparkSession

from estate_audit.session import start_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with a large UTC offset to catch any dependence on the session time zone."""
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_estate(data_root: str) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_estate(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_estate(data_root: str) -> str:
    return f"{data_root}/sf0.1"
