from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from forecourt.session import build_session
from forecourt.sources import commits
from tests.awkward import make_edge_case_tables
from tests.support import SCHEMAS, CommitFaultInjector, data_folder, write_tables

_OUTCOME = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a list of rows using the named table's schema."""
    return lambda name, rows: spark.createDataFrame(
        pa.Table.from_pylist(rows, SCHEMAS[name])
    )


@pytest.fixture(scope="session")
def small() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    """Return the path to the smallest dataset large enough for model evaluation."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def folders(small, medium, awkward, empty) -> dict[str, str]:
    return {"small": small, "medium": medium, "awkward": awkward, "empty": empty}


@pytest.fixture
def interrupted(monkeypatch) -> CommitFaultInjector:
    fault_injector = CommitFaultInjector()
    monkeypatch.setattr(commits, "create_file", fault_injector)
    return fault_injector


def pytest_configure(config) -> None:
    config.addinivalue_line(
        "markers", "together: run at the same time as the module's other such tests"
    )
    config.addinivalue_line(
        "markers", "alone: changes shared state, so never runs beside another test"
    )


def _runs_concurrently(test: pytest.Item) -> bool:
    return bool(test.get_closest_marker("together")) and not test.get_closest_marker(
        "alone"
    )


@pytest.fixture(autouse=True)
def _arguments_of(request, tmp_path_factory) -> Callable[[pytest.Function], dict]:
    """Return a function that resolves the arguments for any test in the current module.

    Each test gets its own temporary folders and shares the requesting test's other fixtures.
    """

    def resolve_arguments(test: pytest.Function) -> dict:
        folder = tmp_path_factory.mktemp("together")
        overrides = {"tmp_path": folder, "output": str(folder / "output")}
        overrides |= test.callspec.params if hasattr(test, "callspec") else {}
        param_names = inspect.signature(test.function).parameters
        return {
            name: (
                overrides[name] if name in overrides else request.getfixturevalue(name)
            )
            for name in param_names
        }

    return resolve_arguments


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run all of a module's ``together`` tests concurrently when the first one is called.

    Each test still reports its own outcome. Jobs on small tables spend most of their time in
    planning and scheduling, so this is several times faster than running them sequentially.
    """
    if not _runs_concurrently(pyfuncitem):
        return None
    if _OUTCOME not in pyfuncitem.stash:
        tests = [
            t
            for t in pyfuncitem.session.items
            if t.path == pyfuncitem.path and _runs_concurrently(t)
        ]
        test_kwargs = [pyfuncitem.funcargs["_arguments_of"](test) for test in tests]
        with ThreadPoolExecutor(8) as pool:
            for test, kwargs in zip(tests, test_kwargs):
                test.stash[_OUTCOME] = pool.submit(test.function, **kwargs)
    pyfuncitem.stash[_OUTCOME].result()
    return True
