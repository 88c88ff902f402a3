"""Ranks, row numbers and quantiles computed without sorting a large group in a single task."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratinglens.functions.vectors import get_element_at
from ratinglens.operators.skew import skew_join
from ratinglens.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row position in these low bits and the partition ID in the high bits.
_POSITION_BITS = 33


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its row count."""

    rows: DataFrame
    size: int


def top_rows(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``rank`` as the first column. Each task emits only its top ``n``."""
    top_n = df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    return top_n.select((position_in_partition() + 1).cast("int").alias("rank"), "*")


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with a 1-based ``rank``.

    Spark also applies rank limits of up to 1,000 before the shuffle, so very large groups stay cheap.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def number_rows(
    df: DataFrame, order_by: SortOrder, output_col: str, start: int = 0
) -> NumberedRows:
    """Add consecutive row numbers beginning at ``start`` as ``output_col``.

    ``order_by`` must not produce ties. Rows are range-partitioned, sorted and numbered within each
    partition; only the partition sizes are collected to the driver.
    """
    indexed = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _POSITION_BITS)
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=start
    )
    row_number = get_element_at(offsets, partition_id) + _extract_position(
        F.col(output_col)
    )
    return NumberedRows(indexed.withColumn(output_col, row_number), sum(sizes.values()))


def rank_all(df: DataFrame, group_col: str, order_by: SortOrder) -> DataFrame:
    """Add a per-group ``rank`` and a global ``position``, both 1-based. Group keys must be non-null."""
    numbered = number_rows(df, [group_col, *order_by], "position", start=1).rows
    group_starts = materialize(
        numbered.groupBy(group_col).agg(F.min("position").alias("_start"))
    )
    ranked = skew_join(numbered, group_starts, group_col).withColumn(
        "rank", F.col("position") - F.col("_start") + 1
    )
    return ranked.drop("_start")


def count_quantile(column: str, percent: int) -> Column:
    """Build an aggregate expression for the exact discrete percentile of a count column, ignoring nulls.

    Only per-task histograms are merged. Counts that sum to N have at most sqrt(2N) distinct values,
    so the histogram stays small: three million entries for five trillion ratings.
    """
    return F.expr(
        f"percentile_disc({percent / 100}) WITHIN GROUP (ORDER BY {column})"
    ).cast("bigint")


def position_in_partition() -> Column:
    """Return each row's zero-based position within its partition."""
    return _extract_position(F.monotonically_increasing_id())


def _extract_position(monotonic_id: Column) -> Column:
    return monotonic_id.bitwiseAND((1 << _POSITION_BITS) - 1)
