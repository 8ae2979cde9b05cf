"""Sort-based exact deduplication on the full text.

Normalised texts are range-partitioned on sampled splitters, Spark's external sort makes duplicates adjacent, and each
text is compared in full with its neighbour. Equality is never decided by a hash alone.

To keep the sample small, the partition key is not the full text. It consists of the leading bytes, a checksum that
separates texts with a common prefix, and the id, which spreads a very large duplicate group over many partitions. The
few runs at partition boundaries are compared in full again to merge such groups.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    regexp_replace,
    struct,
    substring,
    xxhash64,
)

from bylines.llm.arrays import map_rows
from bylines.llm.documents import WHITESPACE_PATTERN, filter_by_decisions, text_or_empty
from bylines.operators.skew import Lookup
from bylines.workspace import Workspace

SPLITTER_BYTES = 64

_RUNS = (
    "doc_id long, version long, keep_id long, group_size long, leads boolean, text_sha256 string, "
    "border_run long, content binary"
)


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Texts of any length are compared after collapsing each run of ASCII whitespace to one space; null is treated as
    empty. Exactly one row is kept per duplicate group: the one with the smallest id, nulls last. Identical rows count
    as ordinary duplicates. Empty input returns no rows, and extra columns are ignored.
    """
    return _mark_duplicates(documents).drop("version")


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that ``exact_duplicates`` keeps, with all their columns."""
    grouped = _mark_duplicates(documents).groupBy(
        struct("doc_id", "version").alias("key")
    )
    return filter_by_decisions(
        documents,
        struct(*_row_key_columns()),
        grouped.agg(expr("count(*) count"), expr("max(kept) kept")),
    )


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces, by far the most common run."""
    return regexp_replace(
        text, rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}+|(?<!\x20))", " "
    )


def _row_key_columns() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("version"),
    ]


def _checksum(col_name: str) -> Column:
    return xxhash64(col_name)


def _mark_duplicates(documents: DataFrame) -> DataFrame:
    workspace = Workspace(documents.sparkSession, "exact-duplicates")
    texts = documents.select(
        *_row_key_columns(),
        normalise_whitespace(text_or_empty()).cast("binary").alias("content"),
    )
    keyed = texts.withColumns(
        {
            "checksum": _checksum("content"),
            "head": substring("content", 1, SPLITTER_BYTES),
        }
    )
    id_order = asc_nulls_last("doc_id")
    partitioned = keyed.repartitionByRange("head", "checksum", id_order)
    ordered = partitioned.sortWithinPartitions("head", "checksum", "content", id_order)
    runs = workspace.keep(
        map_rows(ordered.drop("head"), _group_adjacent_duplicates, _RUNS)
    )

    # A text has at most one run per range partition, which bounds the window size.
    content_window = Window.partitionBy("content")
    boundary_runs = runs.filter("content IS NOT NULL").select(
        "border_run",
        col("group_size").alias("count"),
        F.min("keep_id").over(content_window).alias("lowest"),
        F.sum("group_size").over(content_window).alias("total"),
    )
    merged = Lookup(workspace, boundary_runs, "border_run").attach(
        runs.filter("border_run IS NOT NULL"), "lowest", "total", spread_by="doc_id"
    )
    interior = runs.filter("border_run IS NULL")
    return interior.selectExpr(
        "doc_id", "keep_id", "group_size", "leads AS kept", "text_sha256", "version"
    ).union(
        merged.selectExpr(
            "doc_id",
            "lowest",
            "total",
            "leads AND keep_id <=> lowest",
            "text_sha256",
            "version",
        )
    )


def _group_adjacent_duplicates(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Group a sorted partition into runs of equal texts. Runs with its first or last checksum may span partitions."""
    boundary_counter = TaskContext.get().partitionId() << 32

    def emit_runs(runs: list[tuple[bytes, list]], at_boundary: bool) -> Iterator[tuple]:
        nonlocal boundary_counter
        for content, members in runs:
            boundary_counter += at_boundary
            digest, boundary_run_id = hashlib.sha256(content).hexdigest(), (
                boundary_counter if at_boundary else None
            )
            for position, member in enumerate(members):
                boundary_content = content if at_boundary and position == 0 else None
                yield *member, members[0][0], len(
                    members
                ), position == 0, digest, boundary_run_id, boundary_content

    pending_runs = []
    for group_index, (_, checksum_rows) in enumerate(groupby(rows, itemgetter(3))):
        yield from emit_runs(pending_runs, at_boundary=group_index == 1)
        pending_runs = [
            (content, [row[:2] for row in run])
            for content, run in groupby(checksum_rows, itemgetter(2))
        ]
    yield from emit_runs(pending_runs, at_boundary=True)
