"""Top-k similarity search between two tables of sparse vectors, without producing a row per shared feature.

Joining on the feature often produces thousands of rows per vector, which must be shuffled to be summed. Instead, each
table is partitioned into blocks of whole vectors and written once. A cross join reads every pair of blocks, a *tile*,
without a shuffle. Scores are complete within a tile, so each task emits only the top matches per vector.
"""

import math
import sys
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, size, spark_partition_id
from pyspark.sql.types import StructType

from bylines.operators.ranking import top_n_per_group
from bylines.workspace import Workspace

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRIES_PER_BLOCK = 1_000_000
OFFERED_BLOCKS_PER_TASK = 8

_ENTRIES_WORTH_A_TASK = 20_000


class BlockedVectors:
    """Sparse vectors partitioned into blocks of about ``ENTRIES_PER_BLOCK`` entries.

    ``rows`` is read twice and must have non-empty ``entries`` arrays. Its other columns are the keys, and rows with
    equal keys are merged into one vector. Vectors are partitioned and sorted by the first key. ``on_all_cores``
    raises the block count to use the whole cluster, given enough data.
    """

    def __init__(
        self, workspace: Workspace, rows: DataFrame, on_all_cores: bool = False
    ):
        self.keys = rows.drop("entries").schema.toNullable()
        num_entries = rows.agg(F.sum(size("entries"))).first()[0] or 1
        self.count = math.ceil(num_entries / ENTRIES_PER_BLOCK)
        if on_all_cores:
            parallelism = rows.sparkSession.sparkContext.defaultParallelism
            self.count = max(
                self.count, min(parallelism, num_entries // _ENTRIES_WORTH_A_TASK)
            )
        key_cols = self.keys.names
        grouped = rows.repartition(self.count, key_cols[0]).groupBy(*key_cols)
        vectors = grouped.agg(
            expr("sort_array(flatten(collect_list(entries))) AS entries")
        )
        serialized = vectors.sortWithinPartitions(key_cols[0]).mapInArrow(
            _serialize_batches, "block binary"
        )
        self.rows = workspace.keep(
            serialized.withColumn("number", spark_partition_id())
        )


class VectorBlock:
    """A block deserialized within a task, holding the vectors' ``keys`` and their flattened ``entries``."""

    def __init__(self, serialized: pa.BinaryScalar):
        table = pa.ipc.open_stream(serialized.as_buffer()).read_all()
        entry_lists = table["entries"].combine_chunks()
        self.keys = table.drop_columns("entries")
        self.entries = entry_lists.flatten()
        self.sizes = entry_lists.value_lengths().to_numpy().astype(np.int64)
        self.starts = self.sizes.cumsum() - self.sizes

    def vectors(self) -> Iterator[slice]:
        """Return each vector's slice of ``entries``."""
        return map(slice, self.starts.tolist(), (self.starts + self.sizes).tolist())


class InvertedIndex:
    """An index of a block's vectors by an entry ``field``. ``max_postings`` keeps only the top weights per value.

    Values are dictionary-encoded as ``codes`` less than ``size``. Null is treated as a regular value.
    """

    def __init__(self, block: VectorBlock, field: str, max_postings: int | None = None):
        values = block.entries.field(field)
        weights = block.entries.field("weight").to_numpy()
        self._values = values.unique()
        self.size = len(self._values) + 1
        self.codes = self.codes_of(values)
        order = np.lexsort((-weights, self.codes) if max_postings else (self.codes,))
        self._vectors = np.arange(len(block.sizes)).repeat(block.sizes)[order]
        self._weights = weights[order]
        counts = np.bincount(self.codes, minlength=self.size)
        self._starts = counts.cumsum() - counts
        self._counts = counts.clip(0, max_postings)
        self._slots = np.empty_like(block.sizes)

    def codes_of(self, values: pa.Array) -> np.ndarray:
        """Return the code of each value. Values missing from the block all map to the last code."""
        return (
            pc.index_in(values, self._values)
            .fill_null(self.size - 1)
            .to_numpy()
            .astype(np.int64)
        )

    def products(
        self, codes: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors indexed under any of ``codes``, and their inner products with ``weights``."""
        counts = self._counts[codes]
        postings = concat_ranges(self._starts[codes], counts)
        vectors = self._vectors[postings]
        positions = np.arange(len(postings))
        # Accumulate each vector's sum at one of its postings, which avoids a sort or a full scan of the block.
        self._slots[vectors] = positions
        slots = self._slots[vectors]
        (unique_slots,) = (slots == positions).nonzero()
        return (
            vectors[unique_slots],
            np.bincount(slots, self._weights[postings] * weights.repeat(counts))[
                unique_slots
            ],
        )


Scorer = Callable[[VectorBlock, VectorBlock], Iterator[tuple[np.ndarray, np.ndarray]]]


def find_top_matches(
    queries: BlockedVectors, candidates: BlockedVectors, scorer: Scorer, count: int
) -> DataFrame:
    """Return up to ``count`` rows per query vector, with its keys, ``match``, ``score`` and rank (``place``).

    For each vector of a query block, in order, ``scorer`` yields indices into a candidate block and their scores.
    ``match`` is the candidate's first key. Ties are broken by the smaller ``match``.
    """

    def top_matches_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = (
            tile
            for batch in batches
            for tile in zip(batch["number"], batch["block"], batch["offered"])
        )
        for _, query_tiles in groupby(tiles, key=lambda tile: tile[0].as_py()):
            query_block, tile_matches = None, []
            for _, query_bytes, candidate_bytes in query_tiles:
                query_block = query_block or VectorBlock(query_bytes)
                tile_matches.append(
                    _top_matches_in_tile(
                        query_block, VectorBlock(candidate_bytes), scorer, count
                    )
                )
            sort_keys = [
                ("asker", "ascending"),
                ("score", "descending"),
                ("match", "ascending"),
            ]
            ranked = pa.concat_tables(tile_matches).sort_by(sort_keys)
            query_indices = ranked["asker"].to_numpy()
            top_k = ranked.filter(
                np.arange(len(query_indices))
                - query_indices.searchsorted(query_indices)
                < count
            )
            keys = query_block.keys.take(top_k["asker"])
            yield from keys.append_column("match", top_k["match"]).append_column(
                "score", top_k["score"]
            ).to_batches()

    parallelism = queries.rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(candidates.count / OFFERED_BLOCKS_PER_TASK),
        parallelism // queries.count,
    )
    candidate_blocks = (
        candidates.rows.selectExpr("block AS offered")
        .coalesce(num_partitions)
        .hint("shuffle_replicate_nl")
    )
    schema = (
        StructType([*queries.keys])
        .add("match", candidates.keys[0].dataType)
        .add("score", "double")
    )
    matches = queries.rows.crossJoin(candidate_blocks).mapInArrow(
        top_matches_in_partition, schema
    )
    return top_n_per_group(
        matches, queries.keys.names, [desc("score"), col("match")], count, "match"
    )


def top_k_indices(keys: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` highest scores in arbitrary order, breaking ties by the smaller key."""
    if len(scores) <= count:
        return np.arange(len(scores))
    (indices,) = (scores >= np.partition(scores, -count)[-count]).nonzero()
    return (
        indices
        if len(indices) == count
        else indices[np.lexsort((keys[indices], -scores[indices]))[:count]]
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate index ranges. For example, starts [7, 2] and sizes [2, 3] give [7, 8, 2, 3, 4]."""
    offsets = (starts + sizes - sizes.cumsum()).repeat(sizes)
    return offsets + np.arange(len(offsets))


def _top_matches_in_tile(
    queries: VectorBlock, candidates: VectorBlock, scorer: Scorer, count: int
) -> pa.Table:
    matches, scores = [], []
    for candidate_indices, candidate_scores in scorer(queries, candidates):
        top_k = top_k_indices(candidate_indices, candidate_scores, count)
        matches.append(candidate_indices[top_k])
        scores.append(candidate_scores[top_k])
    return pa.table(
        {
            "asker": np.arange(len(matches)).repeat(list(map(len, matches))),
            "match": candidates.keys.column(0).take(np.concatenate(matches)),
            "score": np.concatenate(scores, dtype=np.float64),
        }
    )


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink,
            batch_list[0].schema,
            options=pa.ipc.IpcWriteOptions(compression="zstd"),
        ) as writer:
            writer.write_table(pa.Table.from_batches(batch_list))
        yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})
