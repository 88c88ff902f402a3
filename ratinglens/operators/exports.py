"""Export the title-by-reader matrix in formats that other tools can load."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglens.operators.cosine import VectorSpace
from ratinglens.operators.ranking import number_rows
from ratinglens.operators.skew import skew_join


class IndexedMatrix(NamedTuple):
    """A sparse matrix in COO format (``row_index, column_index, value``), with row and column lookup tables."""

    entries: DataFrame
    titles: DataFrame
    readers: DataFrame


def build_indexed_matrix(space: VectorSpace) -> IndexedMatrix:
    """Build a matrix with contiguous zero-based indices for titles and readers, both in ascending order."""
    user_ids = space.cells.select(F.col("feature").alias("user_id")).distinct()
    readers = number_rows(user_ids, ["user_id"], "column_index").rows.select(
        "column_index", "user_id"
    )
    cells = space.cells.select(
        F.col("item_id").alias("row_index"), F.col("feature").alias("user_id"), "value"
    )
    entries = skew_join(cells, readers, "user_id").select(
        "row_index", "column_index", "value"
    )
    return IndexedMatrix(
        entries,
        space.items.select(F.col("item_id").alias("row_index"), "title"),
        readers,
    )


def get_most_active_readers(space: VectorSpace, n: int) -> list[int]:
    """Return the ids of the ``n`` readers with the most titles, breaking ties by lowest id."""
    ranked = space.cells.groupBy("feature").count().orderBy(F.desc("count"), "feature")
    return [user_id for user_id, _ in ranked.take(n)]


def pivot_readers(space: VectorSpace, user_ids: Sequence[int]) -> DataFrame:
    """Pivot to one row per ``title`` and one column per selected reader id, filling missing ratings with 0.

    A pivot does not scale to millions of readers; use :func:`build_indexed_matrix` to export them all.
    """
    user_ids = list(dict.fromkeys(user_ids))
    cells = space.items.join(
        space.cells.filter(F.col("feature").isin(user_ids)), "item_id", "left"
    )
    return cells.groupBy("title").pivot("feature", user_ids).sum("value").fillna(0.0)
