"""Lookup tables and running aggregates for streaming micro-batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglens.operators.skew import fits_broadcast, skew_join
from ratinglens.session import get_shuffle_partitions
from ratinglens.sources.keyed_table import COMPACTION_THRESHOLD
from ratinglens.sources.scratch import materialize
from ratinglens.sources.store import Store


class LookupTable:
    """A static lookup table reused in joins across micro-batches.

    If the table is too large to broadcast, it is repartitioned by the join key once and cached. Each
    batch then shuffles only its distinct keys to those partitions, and its hot keys are salted on a
    per-batch basis. Lost partitions are recomputed from the materialized table.
    """

    def __init__(self, table: DataFrame, key: str):
        self._rows, self._key = materialize(table), key
        self._is_small = fits_broadcast(self._rows)
        if not self._is_small:
            self._rows = self._rows.repartition(
                get_shuffle_partitions(table.sparkSession), key
            ).persist()
            self._rows.count()

    def join(self, batch_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join a micro-batch to the lookup table; ``how`` must be ``inner`` or ``left``."""
        if self._is_small:
            return batch_df.join(F.broadcast(self._rows), self._key, how)
        keys_df = batch_df.select(self._key).distinct().hint("shuffle_hash")
        return skew_join(
            batch_df,
            materialize(self._rows.join(keys_df, self._key, "left_semi")),
            self._key,
            how,
        )

    def release(self) -> None:
        """Unpersist the cached table."""
        self._rows.unpersist()


class RunningSums:
    """Running sums by ``key``, stored as per-batch partial sums that are merged on read and periodically compacted."""

    def __init__(self, store: Store, key: Sequence[str]):
        self._store, self._key = store, list(key)

    def add(self, batch_id: int, batch_df: DataFrame) -> None:
        """Append a micro-batch's partial sums, unless the batch has already been committed."""
        self._store.append(batch_id, sums=self._added(batch_df))
        if len(self._store.current()) > COMPACTION_THRESHOLD:
            self._store.publish("sums", self.read())

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the sums for all keys, or for at least those in the materialized ``keys_df`` if given."""
        partial_sums_df = self._store.read("sums")
        key_hash = F.xxhash64(*self._key).alias("key_hash")
        if keys_df is not None:
            partial_sums_df = skew_join(
                partial_sums_df.select("*", key_hash),
                keys_df.select(key_hash),
                "key_hash",
                "left_semi",
            )
        return self._added(partial_sums_df.drop("key_hash"))

    def _added(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self._key).agg(
            *(
                F.sum(col_name).alias(col_name)
                for col_name in df.drop(*self._key).columns
            )
        )
