"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import ExitStack

import pytest

from launchboard.plans.registry import discover_queries
from launchboard.session import build_session
from launchboard.storage.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_same_rows
from tests.rows import write_input_tables
from tests.settings import MULTI_TASK_CONF, changed_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone far from UTC with daylight saving to verify results are time zone independent.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
    }
    session = build_session("launchboard-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if not (data_root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with the sample sf0.01.", pytrace=False
        )
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override the Spark session configuration for the rest of the test."""
    with ExitStack() as stack:
        yield lambda conf: stack.enter_context(changed_settings(spark, conf))


@pytest.fixture
def many_tasks(configure) -> None:
    configure(MULTI_TASK_CONF)


@pytest.fixture
def expect(spark, tmp_path):
    """Assert a named query's output with ``expect(query, **tables)(*rows)``.

    Pass ``where`` or ``columns`` to check only a subset of the rows or columns.
    """

    def run_query(
        name: str, where: str = "true", columns: str = "*", **tables: list[dict]
    ):
        result_df = discover_queries()[name](
            spark, write_input_tables(tmp_path, **tables)
        )
        result_df = result_df.filter(where).select(*columns.split())
        return lambda *expected_rows: assert_same_rows(
            result_df.collect(), list(expected_rows), result_df.columns
        )

    return run_query
