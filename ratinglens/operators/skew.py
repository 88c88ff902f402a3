"""Skew-aware equi-joins for tables where one key holds a large share of the rows.

A side within the session's broadcast threshold needs no shuffle, so no salting is applied. Above
that size, the rows of each hot key are salted into several buckets and the matching rows are
replicated to every bucket. Adaptive query execution (AQE) is not enough: it skips skew handling when
one side comes directly from an aggregation, and it does not apply to stateful streams.
"""

import math
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.defaults import SEED
from ratinglens.session import get_shuffle_partitions
from ratinglens.sources.scratch import materialize

# Hot keys are detected from a sample. Sampling only affects partitioning, never the result.
SAMPLE_FRACTION = 0.02
MIN_SAMPLED_ROWS = 10

# Target number of narrow rows for one task to group or sort in memory.
TASK_ROWS = 1_000_000


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the auto broadcast join threshold of the DataFrame's session, in bytes."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame, n_partitions: int = 1) -> bool:
    """Return whether the estimated size, divided by ``n_partitions``, is within the broadcast threshold."""
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= get_broadcast_threshold(df) * n_partitions
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores before costly per-row work; large ones have enough splits."""
    if not fits_broadcast(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *df.columns)


def repartition_by_key(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Repartition by ``key``, scaling the partition count with ``n_rows`` to keep task size stable.

    AQE sizes partitions by compressed bytes and cannot predict how many rows a task will produce.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, math.ceil(n_rows / TASK_ROWS)), key)


class HotKeys:
    """Detects keys that would overload a shuffle partition and the number of salt buckets each needs.

    A key is hot if it exceeds half a partition's share of the rows, so there are fewer than two hot
    keys per shuffle partition regardless of table size.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], salt_column: str = "_salt"):
        self._key_hash = F.xxhash64(*keys)
        self._salt = salt_column
        self._parts = None if fits_broadcast(df) else self._measure(df)

    @property
    def salt_columns(self) -> list[str]:
        """The columns that :meth:`split` and :meth:`repeat` add to the join key."""
        return [] if self._parts is None else [self._salt]

    def split(self, df: DataFrame) -> DataFrame:
        """Assign each row to one salt bucket of its key.

        The salt must be deterministic across task retries, so the hash excludes floating-point columns,
        whose last digits can vary, and maps, whose order can vary. Duplicate rows are distributed by
        partition id rather than randomly.
        """
        stable_columns = [
            name
            for name, data_type in df.dtypes
            if not re.search("double|float|map<|variant", data_type)
        ]
        return self._salted(
            df, F.pmod(F.xxhash64(*stable_columns, F.spark_partition_id()), "_parts")
        )

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        return self._salted(df, F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        if self._parts is None:
            return df
        joined_df = df.join(
            F.broadcast(self._parts), self._key_hash == F.col("_key_hash"), "left"
        )
        return joined_df.fillna(1, ["_parts"]).select(
            *df.columns, salt.alias(self._salt)
        )

    def _measure(self, df: DataFrame) -> DataFrame | None:
        spark = df.sparkSession
        max_hot_keys = 2 * get_shuffle_partitions(spark)
        sample = df.select(self._key_hash.alias("key_hash")).sample(
            SAMPLE_FRACTION, SEED
        )
        counts = sample.rollup("key_hash").count()
        top_counts = dict(counts.orderBy(F.desc("count")).take(max_hot_keys + 1))
        bucket_size = max(top_counts.pop(None, 0) / max_hot_keys, MIN_SAMPLED_ROWS)
        buckets_per_key = {
            key: math.ceil(count / bucket_size)
            for key, count in top_counts.items()
            if count > bucket_size
        }
        if not buckets_per_key:
            return None
        return spark.createDataFrame(
            pa.table(
                {
                    "_key_hash": list(buckets_per_key),
                    "_parts": list(buckets_per_key.values()),
                }
            )
        )


class SkewedTable:
    """A salted table whose hot keys are detected once and reused across joins on the same columns."""

    def __init__(
        self, df: DataFrame, on: str | Sequence[str], keys_like: DataFrame | None = None
    ):
        self._keys = [on] if isinstance(on, str) else list(on)
        self._hot = HotKeys(df if keys_like is None else keys_like, self._keys)
        self._rows = self._hot.split(df)

    def join(
        self, other: DataFrame, how: str = "inner", strategy: str | None = None
    ) -> DataFrame:
        """Join ``other`` to the table; ``how`` is inner, left, left_semi or left_anti."""
        replicated_df = self._hot.repeat(other)
        salt_columns = self._hot.salt_columns
        return self._rows.join(
            replicated_df.hint(strategy) if strategy else replicated_df,
            self._keys + salt_columns,
            how,
        ).drop(*salt_columns)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
    size_like: DataFrame | None = None,
) -> DataFrame:
    """Join a table that may have hot keys to one that has few rows per key.

    ``keys_like`` is a proxy for ``left`` in hot key detection, for when ``left`` is a stream or is
    expensive to recompute. ``size_like`` is a proxy for ``right`` in the broadcast check: a materialized
    table known to be at least as large, for when Spark overestimates the size of a join or aggregate.
    """
    if fits_broadcast(right if size_like is None else size_like):
        return left.join(F.broadcast(right), on, how)
    return SkewedTable(left, on, keys_like).join(right, how)


def lookup_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Inner-join like :func:`skew_join`, for a lookup table ``right`` derived from much larger tables.

    ``right`` is materialized first so its actual size determines the join strategy. If it exceeds the broadcast
    threshold but its partitions do not, a shuffle hash join avoids sorting and spilling ``left``.
    """
    right = materialize(right)
    if fits_broadcast(right):
        return left.join(F.broadcast(right), on)
    can_hash_join = fits_broadcast(right, get_shuffle_partitions(right.sparkSession))
    return SkewedTable(left, on).join(
        right, strategy="shuffle_hash" if can_hash_join else None
    )


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    *,
    left_like: DataFrame | None = None,
    right_like: DataFrame | None = None,
) -> DataFrame:
    """Inner-join two tables that may both have hot keys.

    ``left_like`` and ``right_like`` are materialized proxies with the same keys, used to estimate size and skew.
    """
    right_like = right if right_like is None else right_like
    if fits_broadcast(right_like):
        return left.join(F.broadcast(right), on)
    left_hot_keys = HotKeys(
        left if left_like is None else left_like, [on], "_left_salt"
    )
    right_hot_keys = HotKeys(right_like, [on], "_right_salt")
    salt_columns = left_hot_keys.salt_columns + right_hot_keys.salt_columns
    left = right_hot_keys.repeat(left_hot_keys.split(left))
    right = left_hot_keys.repeat(right_hot_keys.split(right))
    return left.join(right, [on, *salt_columns]).drop(*salt_columns)
