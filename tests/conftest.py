"""Shared fixtures for the Spark session and test datasets."""

from contextlib import ExitStack

import hypothesis
import pytest

from orderloom.session import build_session, settings
from tests.awkward import write_edge_case_data, write_boundary_data
from tests.support import sample_data_dir, write_data_folder

# Each example runs a Spark job, so use few examples and batch many cases into each.
hypothesis.settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A zone with daylight saving exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        # Jobs this small finish before the JVM's optimising JIT compiler pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a session config for the duration of the test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(settings(spark, {key: value}))


@pytest.fixture
def uncoalesced(setting):
    """Disable AQE coalescing so that small shuffles span multiple partitions, like large ones."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def data_folders(tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample_data_dir("sf0.001"),
        "larger sample": sample_data_dir("sf0.01"),
        "awkward": write_edge_case_data(tmp_path_factory.mktemp("awkward")),
        "extreme": write_boundary_data(tmp_path_factory.mktemp("extreme")),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty")),
    }
