"""Null-safe helpers for crawled string arrays, where the array or any element may be null."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_except, array_size, coalesce, lit

from bylines.functions.columns import ColumnOrName


def or_empty(values: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(values, array())


def list_size(values: ColumnOrName) -> Column:
    """Return the array size, including nulls and duplicates, or 0 for a null array."""
    return coalesce(array_size(values), lit(0))


def distinct_values(values: ColumnOrName) -> Column:
    """Return the distinct non-null elements in first-seen order, or an empty array for null input."""
    return array_except(or_empty(values), array(lit(None)))
