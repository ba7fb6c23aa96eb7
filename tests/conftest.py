import os
from pathlib import Path

import pytest

from claimhouse import Namespace, build_session
from tests import awkward_data, worked_example
from tests.support import CLUSTER_LIKE_SETTINGS, session_settings, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving, far from UTC, to verify that no result depends on the time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("awkward"), files=4, **awkward_data.tables()
    )


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("example"), **worked_example.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def namespace(spark, tmp_path):
    return Namespace(spark, tmp_path / "namespace")


@pytest.fixture(scope="module")
def three_partitions(spark):
    """Use three shuffle partitions for jobs dominated by task startup and file creation overhead."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def like_a_cluster(spark):
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        yield
