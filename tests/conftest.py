"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tagloom.session import build_session
from tests import awkward


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Tests run many tiny jobs, which do not benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tagloom-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    return awkward.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return awkward.write(
        tmp_path_factory.mktemp("empty"), awkward.tables().keys() - {"intercepts"}
    )
