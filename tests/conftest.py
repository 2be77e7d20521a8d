import os
from pathlib import Path

import pytest

from rotorwatch.operators.skew import BROADCAST_SETTING
from rotorwatch.session import build_session
from tests.fleet import write_edge_case_fleet
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    # Each task gets two attempts, so that tests can make the first one fail.
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            # DST starts in this zone within the two weeks of test data, which must not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
        },
        memory="6g",
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the fleet tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_fleet(tmp_path_factory) -> Path:
    return write_edge_case_fleet(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_if_large(spark):
    """Force large-input code paths on small inputs: no optional broadcasts, and multiple range partitions per sort."""
    overrides = {
        BROADCAST_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield
