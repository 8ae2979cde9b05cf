"""Shared helpers for column expressions."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, raise_error, when

ColumnOrName = Column | str

# Session config key. When "true", output counts are 64-bit instead of 32-bit.
WIDE_COUNTS = "spark.bylines.wideCounts"

_MAX_INT = 2**31 - 1


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def as_count(count: ColumnOrName) -> Column:
    """Cast a count to the 32-bit integer used in the output schemas, unless ``WIDE_COUNTS`` is enabled.

    All upstream arithmetic is 64-bit. An overflow fails the job instead of wrapping around,
    regardless of the session's ANSI setting.
    """
    count = as_column(count)
    if SparkSession.active().conf.get(WIDE_COUNTS, "false").lower() == "true":
        return count.cast("bigint")
    overflow = raise_error(f"a count does not fit 32 bits; set {WIDE_COUNTS}=true")
    return when(count > _MAX_INT, overflow).otherwise(count.cast("int"))
