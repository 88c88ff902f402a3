"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from threading import get_ident

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from ratinglens.plans import replays
from ratinglens.plans.registry import QUERIES
from ratinglens.sources.scratch import LoopState
from tests.odd_rows import write_tables_with_edge_cases
from tests.support import (
    ScratchTable,
    create_local_session,
    get_physical_plan,
    without_broadcasts,
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return create_local_session()


@pytest.fixture
def no_broadcast(spark: SparkSession) -> SparkSession:
    return without_broadcasts(spark)


@pytest.fixture
def scratch_tables(monkeypatch: pytest.MonkeyPatch) -> list[ScratchTable]:
    """Capture the scratch tables written by the test's own thread."""
    tables = []
    original_advance = LoopState.advance
    test_thread_id = get_ident()

    def advance_and_record(state: LoopState, df: DataFrame) -> DataFrame:
        materialized = original_advance(state, df)
        if get_ident() == test_thread_id:
            tables.append(ScratchTable(get_physical_plan(df), materialized))
        return materialized

    monkeypatch.setattr(LoopState, "advance", advance_and_record)
    return tables


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to the smallest sample tables, with edge-case rows added to each."""
    folder = tmp_path_factory.mktemp("tables")
    write_tables_with_edge_cases(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001", folder)
    return str(folder)


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    """Path to sample tables large enough for statistical assertions."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def result_of(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[Callable[[str], pa.Table]]:
    """Yield a function that returns a registered query's cached result on ``data_dir``.

    Broadcasts are disabled to exercise the code path for large data. Planning dominates the runtime
    on small tables, so the queries for all selected tests run concurrently.
    """
    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(4) as batch_pool, ThreadPoolExecutor(2) as stream_pool:

        def get_or_submit(name: str) -> Future:
            if name not in futures:
                pool = stream_pool if hasattr(replays, name) else batch_pool
                futures[name] = pool.submit(
                    lambda: QUERIES[name](without_broadcasts(spark), data_dir).toArrow()
                )
            return futures[name]

        for test in request.session.items:
            if "query" in getattr(getattr(test, "callspec", None), "params", ()):
                get_or_submit(test.callspec.params["query"])
        yield lambda name: get_or_submit(name).result()
        for future in futures.values():
            future.cancel()


@pytest.fixture
def result(result_of: Callable[[str], pa.Table], query: str) -> pa.Table:
    """The result of the query that the test is parametrised with."""
    return result_of(query)
