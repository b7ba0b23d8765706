"""Shared pytest fixtures."""

import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from tallyhouse import create_session
from tests import samples
from tests.support import write_source

# Test queries are too short to benefit from the JVM's optimizing JIT compiler.
JVM_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
JVM_HEAP_OPTIONS = (
    "-XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with DST to catch wall-clock arithmetic that depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{JVM_JIT_OPTIONS} {JVM_HEAP_OPTIONS} -Xms4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the generated tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("worked"), samples.WORKED_EXAMPLE)


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("messy"), samples.generate_dirty_tables()
    )


@pytest.fixture(scope="module")
def side_by_side(request):
    """Run a check for each selected case of a parametrized test concurrently in a thread pool.

    Queries on small tables leave most cores idle. Futures are keyed by the case's parameter values.
    """
    pool = ThreadPoolExecutor(4)

    def submit_cases(test_func, check_func) -> dict[tuple, Future]:
        cases = [
            item.callspec.params
            for item in request.session.items
            if item.function is test_func
        ]
        return {tuple(case.values()): pool.submit(check_func, **case) for case in cases}

    yield submit_cases
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.getAll.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
