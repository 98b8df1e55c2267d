from __future__ import annotations

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from quayflow import build_session
from tests.feeding import JobHarness

OUTCOME_KEY = pytest.StashKey[Future]()

# Fixtures that are safe to use in concurrent tests.
SHAREABLE_FIXTURES = {"spark", "data_root", "port", "hostile", "slicing"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={temp_dir}/derby.log",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # Use an unusual UTC offset, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("quayflow tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def port(spark, tmp_path) -> JobHarness:
    """Return a job harness with an empty input directory and an output directory that jobs resume from."""
    return JobHarness(spark, tmp_path)


@pytest.fixture
def slicing(spark):
    """Lower the hot key threshold so that small inputs exercise the skew-handling path."""
    spark.conf.set("spark.quayflow.hotKeyRows", "4")
    yield
    spark.conf.unset("spark.quayflow.hotKeyRows")


def pytest_pyfunc_call(pyfuncitem):
    """In a `side_by_side` module, run tests with the same fixtures concurrently when the first is called.

    Each test gets its own `port` harness. Small streaming jobs mostly wait for Spark to plan and
    commit, so this removes most of the wall-clock time.
    """
    fixture_names = _get_fixture_names(pyfuncitem)
    if (
        not pyfuncitem.get_closest_marker("side_by_side")
        or not fixture_names
        or not fixture_names <= SHAREABLE_FIXTURES
    ):
        return None
    if OUTCOME_KEY not in pyfuncitem.stash:
        fixtures = pyfuncitem.funcargs
        with ThreadPoolExecutor(5) as pool:
            for item in pyfuncitem.session.items:
                if (
                    item.module is pyfuncitem.module
                    and _get_fixture_names(item) == fixture_names
                ):
                    harness = JobHarness(
                        fixtures["spark"], fixtures["tmp_path_factory"].mktemp("case")
                    )
                    fixture_values = {
                        name: harness if name == "port" else fixtures[name]
                        for name in fixture_names
                    }
                    item.stash[OUTCOME_KEY] = pool.submit(
                        item.function, **fixture_values, **_get_test_params(item)
                    )
    pyfuncitem.stash[OUTCOME_KEY].result()
    return True


def _get_test_params(item) -> dict:
    return item.callspec.params if hasattr(item, "callspec") else {}


def _get_fixture_names(item) -> set[str]:
    return (
        inspect.signature(item.function).parameters.keys()
        - _get_test_params(item).keys()
    )
