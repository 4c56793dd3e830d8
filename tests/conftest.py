import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tillwise.operators.skew import BROADCAST_BYTES
from tillwise.session import ROWS_PER_TASK, build_session, session_settings
from tillwise.sources.tables import create_literal_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_literal_df(spark, rows, schema)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture(params=["whole groups", "split groups"])
def any_group_size(request, spark) -> Iterator[None]:
    """Run a test twice: with default settings, then simulating oversized groups with broadcasting disabled."""
    skew_settings = {
        ROWS_PER_TASK: "7",
        BROADCAST_BYTES: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(
        spark, skew_settings if request.param == "split groups" else {}
    ):
        yield
