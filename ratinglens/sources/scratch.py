"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates the lineage of a long job and survives executor loss. Unlike a checkpointed
RDD, it also has size statistics and columnar storage, so Spark can optimize downstream joins and scans.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ratinglens.session import use_numeric_batches
from ratinglens.sources.filesystem import TemporaryFolder, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PASSES_PER_PLAN = 5

_SCOPE: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratinglens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/ratinglens/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in a ``with`` block or decorated function when it exits.

    Results that are needed afterwards must be written out within the scope. Outside any scope,
    scratch tables last until the application exits.
    """
    temp_dirs: list[TemporaryFolder] = []
    token = _SCOPE.set(temp_dirs)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


def scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty checkpoint subdirectory that is deleted when the current :func:`scratch_scope` exits."""
    temp_dir = TemporaryFolder(spark, new_scratch_path(spark, "scratch"))
    _SCOPE.get([]).append(temp_dir)
    return temp_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once."""
    return LoopState(df.sparkSession).advance(df)


def materialize_numeric(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but tuned for plans that send many narrow numeric rows to Python."""
    with use_numeric_batches(df.sparkSession):
        return materialize(df)


class LoopState:
    """The materialized state of an iterative computation; only the latest state is kept.

    Its tables belong to the scope in which this object is created, so each iteration can use its own scope.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._context = copy_context()
        self._folder: TemporaryFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize and return the next state. The previous state is deleted and can no longer be read."""
        temp_dir = self._context.run(scratch_folder, self._spark)
        df.write.mode("append").parquet(temp_dir.path)
        if self._folder:
            self._folder.remove()
        self._folder = temp_dir
        return self._spark.read.schema(df.schema).parquet(escape_glob(temp_dir.path))


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], n_iterations: int
) -> DataFrame:
    """Apply ``step`` a fixed number of times, periodically materializing the state to keep query plans small."""
    loop_state = LoopState(state.sparkSession)
    for iteration in range(n_iterations):
        state = step(
            loop_state.advance(state)
            if iteration and iteration % PASSES_PER_PLAN == 0
            else state
        )
    return state
