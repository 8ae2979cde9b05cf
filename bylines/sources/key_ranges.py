"""File pruning by key range, for tables sorted by string or integer key columns.

A range index has one row (``low``, ``file``) per key range. A key belongs to the range with the greatest
``low`` <= key, or to the first range if there is none. There is about one range per file, so the index is comparable
in size to the file listing that Spark builds for any scan.
"""

import json
from collections.abc import Callable, Sequence
from operator import le, lt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    explode_outer,
    from_json,
    get,
    lit,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType


def build_range_index(
    df: DataFrame, key_cols: Sequence[str], previous_index: DataFrame | None = None
) -> DataFrame:
    """Build a range index over sorted files, identifying each file by its last three path segments.

    If the files replace only part of ``previous_index``, no new range crosses one of its range boundaries.
    """
    file = regexp_extract("_metadata.file_path", "[^/]+/[^/]+/[^/]+$", 0)
    position = (
        lit(0)
        if previous_index is None
        else _RangeIndex(previous_index).last(le, key_cols)
    )
    file_keys = df.select(
        position.alias("place"), file.alias("file"), struct(*key_cols).alias("low")
    )
    return (
        file_keys.groupBy("file", "place")
        .agg(F.min("low").alias("low"))
        .select("low", "file")
    )


def find_files_for_keys(
    keys: DataFrame, key_cols: Sequence[str], index: DataFrame
) -> list[str]:
    """Return the files whose ranges cover any of the keys. ``key_cols`` may be a prefix of the table's key."""
    ranges = _RangeIndex(index)
    is_full_key = len(key_cols) == len(index.schema["low"].dataType)
    positions = sequence(
        ranges.last(le if is_full_key else lt, key_cols), ranges.last(le, key_cols)
    )
    return sorted(
        {
            ranges.files[position]
            for (position,) in keys.select(explode_outer(positions))
            .distinct()
            .collect()
        }
    )


class _RangeIndex:
    """A sorted range index embedded in the query plan as a literal, so lookups need no join or shuffle."""

    def __init__(self, index: DataFrame):
        (index_json,) = index.agg(
            to_json(sort_array(collect_list(struct("low", "file"))))
        ).first()
        self.files = [entry["file"] for entry in json.loads(index_json)]
        self._lows = from_json(lit(index_json), ArrayType(index.schema))["low"]

    def last(
        self, compare: Callable[[Column, Column], Column], key_cols: Sequence[str]
    ) -> Column:
        """Binary search for the position of the last range where ``compare(low, key)`` holds, or 0 if there is none."""

        def search_step(position: Column, stride: Column) -> Column:
            low = get(self._lows, position + stride)
            low_prefix = struct(*(low[name].alias(name) for name in key_cols))
            return when(
                low.isNotNull() & compare(low_prefix, struct(*key_cols)),
                position + stride,
            ).otherwise(position)

        strides = [
            2**power for power in reversed(range(len(self.files).bit_length() + 1))
        ]
        return aggregate(lit(strides), lit(0), search_step)
