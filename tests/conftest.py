import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from rollbook import build_session, clock
from tests.awkward import T, generate_edge_case_tables
from tests.support import broadcasts_off, paths_of_large_tables, write_tables

# Each example runs a Spark job, so limit the number of examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session", autouse=True)
def time_of_the_samples():
    clock.fix(T("2023-02-28 12:00"))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "rollbook-tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # On tiny tables, fast JIT compilation matters more than fully optimized code.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.log.level": "ERROR",
            # Use a zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return the path to the sample college dataset of 4,000 people."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write the small edge-case dataset and return its path."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def without_broadcasts(spark):
    with broadcasts_off(spark):
        yield


@pytest.fixture
def as_if_large(spark):
    with paths_of_large_tables(spark):
        yield
