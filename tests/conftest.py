import os
from pathlib import Path

import pytest

from orderflow.session import build_session, session_settings
from tests.awkward_shop import generate_edge_case_tables
from tests.support import LARGE_SCALE_CONF, TEST_SPARK_CONF, write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    dir_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    with build_session("local[*]", TEST_SPARK_CONF | dir_conf) as session:
        yield session


@pytest.fixture
def like_a_cluster(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_shop(data_folder):
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def medium_shop(data_folder):
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def large_shop(data_folder):
    return str(data_folder / "sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"), {})
