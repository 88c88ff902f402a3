"""Base class for streaming jobs: startup, checkpoint recovery and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratinglens.session import use_session_defaults
from ratinglens.sources.scratch import materialize, scratch_scope
from ratinglens.sources.store import Store
from ratinglens.streaming.tables import LookupTable

# Deduplication state outgrows the heap, so keep it on disk in RocksDB.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and outputs in one shared ``folder``.

    A job started on an earlier job's folder resumes from its checkpoint. Spark may then replay
    the last micro-batch, so :meth:`write` must be idempotent.

    Joins belong in :meth:`write`, where hot keys can be detected per batch. A streaming plan is fixed
    at startup, when the inbox may still be empty.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._lookups: list[LookupTable] = []

    @abstractmethod
    def stream(self) -> DataFrame:
        """Prepare the static tables and return the deduplicated event stream."""

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process and write one micro-batch of events."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the cumulative result of all processed batches."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute", or an available-now trigger by default."""
        writer = (
            self.stream()
            .writeStream.foreachBatch(self._take_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        # Unlike batch jobs, streaming queries cannot coalesce small shuffle partitions, so default to one per core.
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        with use_session_defaults(self.spark, STATE_SETTINGS | shuffle_conf):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        try:
            self.start().awaitTermination()
        finally:
            while self._lookups:
                self._lookups.pop().release()
        return self.result()

    def lookup(self, df: DataFrame, join_key: str) -> LookupTable:
        """Create and register a static lookup table for this job's micro-batches."""
        self._lookups.append(LookupTable(df, join_key))
        return self._lookups[-1]

    def store(self, name: str) -> Store:
        """Return the named output store in this job's folder."""
        return Store(self.spark, f"{self.folder}/{name}")

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating a batch updates the streaming state, so materialize it fully and exactly once,
        # however often it is then read and even if its write is skipped.
        with scratch_scope():
            self.write(materialize(batch_df), batch_id)
