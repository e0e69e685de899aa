from __future__ import annotations

import os
from pathlib import Path

import pytest

from clickloom.settings import build_session
from tests.odd_tables import make_extreme_tables, make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "clickloom-tests",
        {
            "spark.master": "local[*]",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={folder}/derby.log",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            # Use a time zone with a half-hour offset and DST to expose any dependence on local time.
            "spark.sql.session.timeZone": "America/St_Johns",
            # The query plan and task size tests read the event log.
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": (
                "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate"
            ),
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "20",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> Path:
    """The folder that holds the sample tables at scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_source(data_folder) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def large_source(data_folder) -> str:
    return str(data_folder / "sf0.1")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def extreme_source(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("extreme"), **make_extreme_tables())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path):
    """Return a function that appends rows to the current test's input tables and returns their source path."""
    return lambda **rows: write_tables(tmp_path / "source", **rows)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
