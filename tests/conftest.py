"""Shared fixtures: a Spark session, an empty lake, and data snapshots for query tests."""

import os

import pytest

from examlake.lake import Lake
from examlake.session import build_session
from tests.support.awkward import write_edge_case_snapshot

# Use an unusual UTC offset to expose any dependence on the session time zone.
TIME_ZONE = "Asia/Kathmandu"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.session.timeZone": TIME_ZONE,
    }
    session = build_session(local_cores=8, overrides=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def snapshots_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(snapshots_dir):
    return os.path.join(snapshots_dir, "sf0.01")


@pytest.fixture(scope="session")
def large_dir(snapshots_dir):
    return os.path.join(snapshots_dir, "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_snapshot(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for the duration of one test."""
    original_values = {}

    def override(key, value):
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override
    for key, value in original_values.items():
        spark.conf.set(key, value)
