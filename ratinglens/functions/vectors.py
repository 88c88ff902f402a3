"""Expressions for short numeric arrays."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two arrays."""
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def scaled(vector: Column, factor: Column) -> Column:
    """Multiply each element of the array by ``factor``."""
    return F.transform(vector, lambda value: value * factor)


def get_element_at(values: Iterable[int], index: Column) -> Column:
    """Return the element of a constant list at zero-based ``index``, or null if out of bounds."""
    # For long lists, parsing a single SQL expression is much faster than creating one literal per element.
    return F.get(
        F.expr(f"array({', '.join(f'{value}L' for value in values)})"),
        index.cast("int"),
    )
