"""Shared fixtures: the Spark session and the datasets used by the query tests."""

import os

import pytest

from tests.support.odd_tables import write_edge_case_tables
from tests.support.tables import Tables
from tidegraph.session import build_session


def load_test_tables(name: str) -> Tables:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], name))


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="test the queries on this subfolder of TEST_DATA_DIR instead of on built rows",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Allow two attempts per task to mirror task retries on a cluster.
    session = build_session("tidegraph tests", "local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(spark, request, tmp_path_factory) -> Tables:
    """Return small tables of edge-case rows, or the dataset selected with `--tables`."""
    if dataset_name := request.config.getoption("--tables"):
        return load_test_tables(dataset_name)
    data_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(data_dir)
    return Tables(str(data_dir))


@pytest.fixture(scope="session")
def sample(request) -> Tables:
    """Return tables large enough to measure accuracy."""
    return load_test_tables(request.config.getoption("--tables") or "sf0.01")
