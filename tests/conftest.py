"""Shared fixtures: the Spark session, an empty lake and the test datasets."""

import os
from pathlib import Path

import pytest

from grantlake.session import build_session, default_settings
from grantlake.storage.lake import Lake
from tests.support.awkward_data import build_edge_case_tables
from tests.support.data_folder import DataFolder

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        # AQE would otherwise coalesce small inputs into one partition and hide partition boundary bugs.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so small test tables use the same join strategies as large ones."""
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def sample():
    """A sample of 1,000 bronze rows and the corresponding datasets."""
    data_dir = os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR is not set"
    )
    return DataFolder(Path(data_dir) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """A few rows for each edge case the jobs must handle."""
    return DataFolder.write(
        tmp_path_factory.mktemp("awkward"), build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Datasets with no rows."""
    return DataFolder.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["awkward", "sample"])
def data(request):
    return request.getfixturevalue(request.param)
