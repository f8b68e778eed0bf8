from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from civicstats.session import build_session
from civicstats.sources.store import Store
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # On tables this small, the JVM's optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:+UseSerialGC -Xms3g -XX:ReservedCodeCacheSize=1g -XX:TieredStopAtLevel=1",
        # Otherwise every task and broadcast would zero a memory page of tens of megabytes for just a few rows.
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with nulls, duplicates, ties and malformed values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def in_background(request):
    """Yield a function that submits ``run_job(name)`` to a thread pool for each selected test's ``name`` in the module.

    Query planning dominates the runtime on small tables, so running jobs concurrently saves minutes.
    """
    names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path
    )
    pool = ThreadPoolExecutor(4)
    yield lambda run_job: {name: pool.submit(run_job, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def crash_before(monkeypatch):
    """Return a function that simulates a job crash by failing the next write to a table before it commits."""

    def inject_failure(table: str) -> None:
        original_writing = Store.writing

        @contextmanager
        def fail_before_commit(self, name, *args):
            with original_writing(self, name, *args) as commit:
                yield commit
                if name == table:
                    monkeypatch.setattr(Store, "writing", original_writing)
                    raise RuntimeError("stopped midway")

        monkeypatch.setattr(Store, "writing", fail_before_commit)

    return inject_failure
