"""Helpers for running NumPy and Arrow code on executors in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

# Vectorised code uses tens of bytes of memory per byte of text, so Spark's batches are sliced before processing.
MAX_SLICE_BYTES = 2**20

_ROWS_PER_CALL = 1024
_ROWS_PER_BATCH = 256


def iter_slices(
    values: pa.Array | pa.RecordBatch, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator:
    """Yield consecutive slices of at most ``max_bytes``. An oversized row is yielded as its own slice."""
    if len(values) > 1 and values.nbytes > max_bytes:
        mid = len(values) // 2
        yield from iter_slices(values.slice(0, mid), max_bytes)
        yield from iter_slices(values.slice(mid), max_bytes)
    elif len(values):
        yield values


def map_column(
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    max_bytes: int = MAX_SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a column as an Arrow UDF, one size-bounded chunk at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_CALL):
                yield from map(
                    func, iter_slices(batch.slice(start, _ROWS_PER_CALL), max_bytes)
                )

    return arrow_udf(apply, from_arrow_type(return_type))(column)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` as tuples, preserving their order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in iter_slices(batch))
        results = iter(
            func(row for chunk in chunks for row in zip(*chunk.to_pydict().values()))
        )
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*output_rows))), schema=arrow_schema
            )

    return df.mapInArrow(apply, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand counts to group indices and positions within each group: [2, 0, 3] -> [0, 0, 2, 2, 2], [0, 1, 0, 1, 2]."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - lengths_to_offsets(counts)[group_indices],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers bijectively using the SplitMix64 output function."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed
