"""Read event logs as file streams and split them into batches for replay."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglens.defaults import REPLAY_BATCHES
from ratinglens.sources import filesystem
from ratinglens.sources.schemas import TableSchema
from ratinglens.sources.scratch import materialize, scratch_scope
from ratinglens.sources.store import Commit, Store


def split_into_batches(
    events: DataFrame, order_column: str, n_batches: int = REPLAY_BATCHES
) -> dict[str, DataFrame]:
    """Split events into consecutive batches of similar size by a non-null ID or timestamp column.

    Each batch label includes its range and the total row count, so a label repeats only for the same rows.
    """
    sort_key = F.col(order_column).cast("bigint")
    quantiles = [index / n_batches for index in range(n_batches)]
    n_rows, lower_bounds = events.agg(
        F.count("*"), F.percentile_approx(sort_key, quantiles, 100)
    ).first()
    bounds = [-math.inf, *sorted(set((lower_bounds or [])[1:])), math.inf]
    return {
        f"{low}..{high} of {n_rows}": events.filter(
            (sort_key > low) & (sort_key <= high)
        )
        for low, high in pairwise(bounds)
    }


@dataclass(frozen=True)
class Inbox:
    """A landing directory for Parquet event files. Each micro-batch reads at most ``files_per_batch`` files."""

    spark: SparkSession
    path: str
    layout: TableSchema
    files_per_batch: int = 1000

    @classmethod
    def replaying(
        cls,
        events: DataFrame,
        path: str,
        layout: TableSchema,
        n_batches: int = REPLAY_BATCHES,
    ) -> "Inbox":
        """Stage historical events under ``path`` so they can be replayed as a stream.

        Events are split in stored order, so late rows and duplicates still arrive in later batches.
        An existing replay is reused so that a stream reading it can resume.
        """
        store = Store(events.sparkSession, path)
        if not store.current():
            with store.snapshot() as commit, scratch_scope():
                numbered = materialize(
                    events.withColumn("_arrival", F.monotonically_increasing_id())
                )
                for batch in split_into_batches(
                    numbered, "_arrival", n_batches
                ).values():
                    batch.drop("_arrival").write.mode("append").parquet(
                        commit.path("events")
                    )
        events_dir = Commit(store, *store.current()).path("events")
        n_files = len(filesystem.list_names(store.spark, events_dir, "*.parquet"))
        return cls(
            store.spark,
            events_dir,
            layout,
            min(math.ceil(n_files / n_batches), cls.files_per_batch),
        )

    def stream(self) -> DataFrame:
        """Return a deduplicated stream of events.

        The schema's first column is the event ID. IDs stay in the state store indefinitely, with no
        watermark, because duplicates can arrive arbitrarily late.
        """
        id_column = self.layout.fields[0].name
        reader = self.spark.readStream.schema(self.layout.schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return _drop_nearby_duplicates(
            reader.parquet(self.path), id_column
        ).dropDuplicates([id_column])


def _drop_nearby_duplicates(events: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate within each Arrow batch so that a heavily duplicated ID does not skew the shuffle."""

    def deduplicate_batches(batches):
        for batch in batches:
            yield batch.take(
                np.unique(batch[id_column].to_numpy(), return_index=True)[1]
            )

    return events.mapInArrow(deduplicate_batches, events.schema)
