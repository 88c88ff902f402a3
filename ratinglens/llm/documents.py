"""Shared helpers for operators on ``doc_id, text`` DataFrames."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ratinglens.operators.skew import SkewedTable


def sanitize_text(column: str | Column = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def document_key() -> Column:
    """Build the ``doc`` key, which identifies and orders documents even with null or duplicate ids.

    Keys sort by id (nulls last), then by text hash. Rows with the same id and text are treated as
    the same document.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnumbered"),
        F.col("doc_id").alias("id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("doc")


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``doc, row``, with the input columns nested in a struct to avoid column name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def salted_shuffle_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join two corpus-scale tables, forcing a shuffle join and salting the hot keys of ``left``.

    ``right`` should have few rows per key. ``keys_like`` is a materialized table that is cheaper to scan for hot keys.
    """
    return SkewedTable(left, on, keys_like).join(right, how, strategy="merge")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression inside a lambda for every element, which takes quadratic time
    when that expression splits a long text.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def apply_text_udf(
    func: Callable[[str], object], return_type: str, column: str | Column = "text"
) -> Column:
    """Apply a Python function to each full text using an Arrow UDF. Nulls are passed as empty strings."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    return F.arrow_udf(apply_batch, data_type)(sanitize_text(column))
