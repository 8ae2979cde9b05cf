"""Compute exact medians and other order statistics without shuffling all of a group's values to one partition."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from bylines.operators.skew import Lookup
from bylines.workspace import Workspace

# The lower and upper median ranks among ``total`` values; they are equal when ``total`` is odd.
MEDIAN_RANKS = {"below": "(total + 1) DIV 2", "above": "total DIV 2 + 1"}

_SEARCH_COLUMNS = ("name", "rank", "total")


def bucket_sql(value_col: str, width: float) -> str:
    """Return a SQL expression for the index of the fixed-width bucket containing a value."""
    return f"floor({value_col} / {width!r}D)"


def find_values_at_ranks(
    df: DataFrame,
    key: str,
    value_col: str,
    ranks: Mapping[str, str],
    cell_widths: Sequence[float],
    spread_by: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return the non-null values at the given ascending ranks for each ``key``, with one column per rank.

    ``ranks`` maps output column names to SQL expressions over ``total``, the key's value count; the smallest
    value has rank 1. Keys with no values are omitted. ``spread_by`` is a row identifier used to spread hot keys.

    The search builds a histogram with the first bucket width, finds the bucket containing each rank, and
    refines it with each following width, ending with individual values. ``cell_widths`` must be decreasing powers
    of two. Only bucket counts are shuffled to a single task, and the ratio of consecutive widths bounds their number.
    Pass precomputed first-level ``counts`` per key and ``cell`` (the bucket index) to save a scan.
    """
    workspace = Workspace(df.sparkSession, "ranks")
    values = df.select(key, spread_by, col(value_col).alias("value")).filter(
        "value IS NOT NULL"
    )
    bucket_exprs = [*(bucket_sql("value", width) for width in cell_widths), "value"]

    if counts is None:
        counts = values.groupBy(key, expr(bucket_exprs[0]).alias("cell")).count()
    stack_args = ", ".join(f"'{name}', bigint({rank})" for name, rank in ranks.items())
    totals = counts.withColumn("total", F.sum("count").over(Window.partitionBy(key)))
    buckets = _find_rank_bucket(
        totals.selectExpr("*", f"stack({len(ranks)}, {stack_args}) AS (name, rank)"),
        key,
    )

    for coarse, fine in pairwise(bucket_exprs):
        lookup = Lookup(workspace, buckets, key, matches="total")
        candidates = lookup.attach(
            values, *_SEARCH_COLUMNS, "cell", spread_by=spread_by
        ).filter(f"{coarse} = cell")
        buckets = _find_rank_bucket(
            candidates.groupBy(key, *_SEARCH_COLUMNS, expr(fine).alias("cell")).count(),
            key,
        )
    return buckets.groupBy(key).agg(
        *(expr(f"max(if(name = '{name}', cell, NULL)) AS {name}") for name in ranks)
    )


def _find_rank_bucket(counts: DataFrame, key: str) -> DataFrame:
    """Return the bucket containing each target rank, and the relative rank within that bucket."""
    preceding_count = F.sum("count").over(
        Window.partitionBy(key, "name").orderBy("cell")
    ) - col("count")
    relative_ranks = counts.withColumn("rank", col("rank") - preceding_count)
    return relative_ranks.filter("rank BETWEEN 1 AND count").select(
        key, *_SEARCH_COLUMNS, "cell"
    )


def with_median(
    histogram: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add each group's exact median of ``value_col`` to a histogram whose rows are weighted by ``count``.

    Intended for values with low cardinality per group, such as word counts. Requires no extra scan.
    """
    window = Window.partitionBy(key)
    midpoint_offset = 2 * F.sum("count").over(window.orderBy(value_col)) - F.sum(
        "count"
    ).over(window)
    lower, upper = (
        F.min(when(expr(cond), col(value_col))).over(window)
        for cond in ("_lead >= 0", "_lead > 0")
    )
    return (
        histogram.withColumn("_lead", midpoint_offset)
        .withColumn(output_col, lower / 2 + upper / 2)
        .drop("_lead")
    )
