import os

import pytest

from skytally.operators.joins import BROADCAST_ROWS_SETTING, TASK_ROWS_SETTING
from skytally.session import build_session
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Tests run a lot of short-lived generated code, so the JVM's optimising JIT would only slow them down.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def mission_dir(test_data_dir):
    """Path to a mission dataset small enough to verify by brute force."""
    return os.path.join(test_data_dir, "sf0.01")


@pytest.fixture(scope="session")
def large_dir(test_data_dir):
    """Path to a mission dataset with enough photons for model training."""
    return os.path.join(test_data_dir, "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["mission", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def with_settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def no_broadcasts(with_settings):
    """Lower the join thresholds so that no lookup is broadcast and most keys are treated as skewed."""
    with_settings({BROADCAST_ROWS_SETTING: "0", TASK_ROWS_SETTING: "20"})


@pytest.fixture
def many_tasks(with_settings):
    """Spread small inputs across many tasks and files to simulate a large dataset."""
    with_settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "20000",
        }
    )
