"""Shared fixtures for the Spark session and input directories."""

import os

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import TABLE_SCHEMAS, write_logs, write_table
from tidewatch.session import build_session
from tidewatch.sources.logs import LogPaths, read_actions


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST and a half-hour offset to catch any dependence on the session zone.
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_dir):
    return os.path.join(data_dir, "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for table_name in TABLE_SCHEMAS:
        write_table(directory, table_name, [])
    return str(directory)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def logs_of(tmp_path_factory):
    """Return a factory that writes events to a new pair of logs and returns their paths."""
    return lambda events: LogPaths.under(
        write_logs(tmp_path_factory.mktemp("logs"), events)
    )


@pytest.fixture(scope="session")
def actions_of(spark, logs_of):
    """Return a factory that writes events to log files and reads them back as actions."""
    return lambda events: read_actions(spark, logs_of(events), arrivals=True)
