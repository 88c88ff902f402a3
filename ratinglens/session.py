"""SparkSession setup for the CLI, and configuration helpers that jobs use in any session."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    # Unlike the default INT96, this type has column statistics, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Ratings take about three bytes each in Parquet, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Iterative jobs reuse the same few hundred generated classes, so keep them cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    Arguments take precedence over the spark-submit configuration, which overrides :data:`DEFAULT_SETTINGS`.
    """
    overrides = list(
        {**({"spark.master": master} if master else {}), **(settings or {})}.items()
    )
    # The spark-submit configuration is only available once the JVM gateway is initialised.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for name, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(name, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def use_session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply the ``settings`` that are not already set in the session."""
    missing_settings = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    return session_settings(spark, missing_settings)


def use_numeric_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches by row count only, which is sufficient for narrow numeric rows.

    Checking the batch's byte size after every row would triple the time to transfer such rows to Python.
    """
    return session_settings(spark, {_MAX_BATCH_BYTES_KEY: str(2**31 - 1)})


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each query, for loops that materialise the result of every iteration."""
    return use_session_defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def limit_text_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB for the rest of the session, unless a limit is already set.

    Processing a batch of text in Python uses many times its size in memory.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "4m")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_numpy_threads(spark: SparkSession) -> None:
    """Limit NumPy threads to each Python task's allocated cores, unless a limit is already set.

    Spark does this on a cluster but not in local mode, where every task would use all cores.
    """
    spark.sparkContext.environment.setdefault(
        "OMP_NUM_THREADS", spark.conf.get("spark.task.cpus", "1")
    )
