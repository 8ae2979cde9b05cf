"""Prefix sums over arrays, and over groups that are too large for one task."""

from collections.abc import Callable, Mapping, Sequence
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, lit, size, transform, when


def running_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Uses a Hillis-Steele scan, doubling the stride on each pass. This is O(n log n), where appending would be O(n^2).
    """

    def scan_step(sums: Column, stride: Column) -> Column:
        next_sums = transform(
            sums, lambda value, i: value + coalesce(get(sums, i - stride), lit(0))
        )
        return when(stride < size(sums), next_sums).otherwise(sums)

    return F.aggregate(
        expr(f"array{tuple(2**power for power in range(31))}"), values, scan_step
    )


def with_totals_before(
    df: DataFrame,
    group_col: str,
    bucket_col: str,
    order_cols: Sequence[str],
    totals: Mapping[str, str],
    aggregate: Callable[[str], Column] = F.sum,
    combine: Callable[[Column, Column], Column] = add,
) -> DataFrame:
    """Add exclusive running totals per group, starting at 0. ``totals`` maps output names to input columns.

    Rows are ordered by ``bucket_col``, then by ``order_cols``. A window partition holds only one bucket's rows, or
    one subtotal per bucket. ``group_col`` and ``bucket_col`` must not contain nulls, and ``combine`` must be the
    two-argument equivalent of ``aggregate``.
    """

    def preceding_total(
        column: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(aggregate(column).over(window), lit(0))

    subtotals = df.groupBy(group_col, bucket_col).agg(
        *(aggregate(column).alias(name) for name, column in totals.items())
    )
    bucket_offsets = subtotals.withColumns(
        {name: preceding_total(name, [group_col], [bucket_col]) for name in totals}
    )
    return df.join(bucket_offsets, [group_col, bucket_col]).withColumns(
        {
            name: combine(
                col(name), preceding_total(column, [group_col, bucket_col], order_cols)
            )
            for name, column in totals.items()
        }
    )
