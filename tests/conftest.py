"""Shared fixtures for the Spark session, test data directories and store."""

import os
from pathlib import Path

import pytest

from crossquote.session import build_session
from crossquote.sources.store import Store
from tests.odd_market import write_edge_case_inputs

pytest.register_assert_rewrite("tests.compare")


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Use a zone with daylight saving and a half-hour offset to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("crossquote-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_data() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("odd_market")
    write_edge_case_inputs(input_dir)
    return str(input_dir)


@pytest.fixture(params=["sample_data", "odd_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
