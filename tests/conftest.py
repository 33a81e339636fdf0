"""Shared Spark session and dataset fixtures.

Query planning dominates Spark's runtime on small tables, so tests in modules marked
``side_by_side`` run in a thread pool. Tests that use patching or capture fixtures run serially.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from inspect import signature
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from tests.messy import generate_messy_tables
from tests.rows import write_tables
from tests.support import sample, with_crash_injection
from tillgate.session import build_session
from tillgate.sources import store

_EXCLUSIVE_FIXTURES = {"monkeypatch", "capsys", "caplog", "cramped"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        # Use a DST time zone to verify that wall-clock times never depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> Path:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def blank(tmp_path_factory) -> Path:
    """Write a dataset in which every table is empty and return its directory."""
    return write_tables(tmp_path_factory.mktemp("blank"))


@pytest.fixture(scope="session")
def folders(messy, blank) -> dict[str, Path]:
    """Map each dataset name to its directory."""
    samples = {name: sample(name) for name in ("sf0.001", "sf0.01", "sf0.1")}
    return samples | {"messy": messy, "blank": blank}


@pytest.fixture(scope="session", autouse=True)
def stoppable_loads() -> Iterator[None]:
    with patch.object(
        store, "overwrite_partitions", with_crash_injection(store.overwrite_partitions)
    ):
        yield


@pytest.fixture(scope="module", autouse=True)
def started_tests(request, tmp_path_factory) -> Iterator[dict[pytest.Item, Future]]:
    def resolve_argument(test: pytest.Item, name: str):
        parameters = test.callspec.params if hasattr(test, "callspec") else {}
        if name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        return parameters[name] if name in parameters else request.getfixturevalue(name)

    def can_run_concurrently(test: pytest.Item) -> bool:
        is_marked = test.module is request.module and test.get_closest_marker(
            "side_by_side"
        )
        return bool(is_marked) and _EXCLUSIVE_FIXTURES.isdisjoint(test.fixturenames)

    pool, futures = ThreadPoolExecutor(5), {}
    for test in filter(can_run_concurrently, request.session.items):
        kwargs = {
            name: resolve_argument(test, name)
            for name in signature(test.function).parameters
        }
        futures[test] = pool.submit(test.function, **kwargs)
    yield futures
    pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    futures = pyfuncitem.funcargs["started_tests"]
    if pyfuncitem not in futures:
        wait(futures.values())
        return None
    futures[pyfuncitem].result()
    return True
