"""Spark session and other fixtures shared by all tests."""

import pytest
from footfall.operators.graph import divisive, tasks
from footfall.plans import joins
from footfall.session import build_session
from tests.awkward_site import write_site


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "footfall tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # The recovery tests lose shuffle output far more often than a real cluster does.
            "spark.stage.maxConsecutiveAttempts": "100",
            # Reduce job startup overhead, since the tests run thousands of tiny jobs.
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_site(tmp_path_factory):
    """Write the :mod:`tests.awkward_site` tables to a temporary directory and return its path."""
    return write_site(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return lambda rows, schema: spark.createDataFrame(list(rows), schema).coalesce(2)


@pytest.fixture
def settings(spark):
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(params=["in tasks", "by joins"])
def either_way(request, monkeypatch):
    """Run a graph test with default limits, then with larger components forced to use joins."""
    if request.param == "by joins":
        monkeypatch.setattr(tasks, "TASK_EDGES", 16)
        monkeypatch.setattr(divisive, "WAVE_EDGES", 30)
