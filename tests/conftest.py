import os

import hypothesis
import pytest

from chainsieve.session import (
    BROADCAST_BYTES_KEY,
    TASK_ROWS_KEY,
    build_session,
    changed_settings,
)
from tests.awkward_tables import build_edge_case_tables
from tests.support import write_tables

# Every example runs Spark jobs, so use a few examples with many rows each.
hypothesis.settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[hypothesis.Phase.explicit, hypothesis.Phase.generate],
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def large_scale(spark):
    """Force large-table code paths on small data by disabling broadcasts and lowering the group split threshold."""
    with changed_settings(
        spark,
        {
            BROADCAST_BYTES_KEY: 0,
            TASK_ROWS_KEY: 40,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        yield


@pytest.fixture
def unusual_session(spark):
    """Configure the session with a daylight saving time zone and small Arrow batches."""
    time_zone_key = "spark.sql.session.timeZone"
    batch_size_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    with changed_settings(
        spark, {time_zone_key: "America/Los_Angeles", batch_size_key: 37}
    ):
        yield
