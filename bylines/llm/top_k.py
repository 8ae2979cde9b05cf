"""Exact top-k maximum inner product search, with pruning by norm and by partial inner products.

Candidates are sorted by descending L2 norm (the ``length`` column) and partitioned into blocks. A seed set with the
largest norms gives each query an initial lower bound on its k-th score. An inner product cannot exceed the product of
the norms, so a query is sent only to blocks that could meet this threshold, and stops scanning a block once the
remaining norms are too small.

Each inner product is bounded before it is computed. Vectors are rotated onto the candidates' singular vectors, which
concentrates most of their norm in the leading components. The partial inner product over those, plus the product of
the residual norms (Cauchy-Schwarz), prunes most pairs. The remaining pairs are scored in integer arithmetic, so
rounding never affects the ranking.

Queries are also partitioned into blocks: each task holds one block from each side, and neither side is broadcast.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    floor,
    forall,
    size,
    spark_partition_id,
    struct,
    transform,
    when,
)

from bylines.llm.arrays import expand_counts, map_column, iter_slices
from bylines.operators.ranking import top_n_per_group
from bylines.workspace import Workspace

# Number of vector components per block, and in the seed set of largest-norm candidates shared by all queries.
BLOCK_COMPONENTS = 2**21
SEED_COMPONENTS = 2**16

# Fraction of the sum of singular values covered by the partial inner products.
_HEAD_SHARE = 0.7
_STEP_ROWS = 512
# Bounds are widened by this fraction of the product of the norms, which far exceeds any rounding error.
_MARGIN = 1e-9


def quantise(embedding: Column, scale: int = 1024) -> Column:
    """Quantise each component x to floor(scale * x). Return null if any component is null or non-finite."""
    is_finite = forall(embedding, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(
        is_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. A candidate with the same id as the query is skipped, ties
    go to the smaller id, and all candidates are returned if there are fewer than ``k``. Shorter vectors, including
    empty ones, are zero-padded. Rows with a null id, vector or component are dropped, and rows are deduplicated by id,
    keeping the greatest vector. Empty input returns no rows, and extra columns are ignored. Raises ``OverflowError``
    if the norms are large enough that a score might overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = candidates.sparkSession
    workspace = Workspace(spark, "inner-products")
    (queries, query_stats), (candidates, candidate_stats) = _materialise_with_stats(
        queries, workspace
    ), _materialise_with_stats(candidates, workspace)
    if not query_stats["rows"] or not candidate_stats["rows"]:
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )
    if query_stats["longest"] * candidate_stats["longest"] >= 2**63:
        raise OverflowError(
            "the vectors are too long for scores of 64 bits; quantise them more coarsely"
        )
    width = max(query_stats["width"], candidate_stats["width"], 1)
    rows_per_block = max(BLOCK_COMPONENTS // width, 1)
    norm_order = [desc("length"), col("vec_id")]

    basis = _leading_singular_vectors(candidates, width)
    seeds = _Vectors.of(
        candidates.orderBy(*norm_order)
        .limit(max(SEED_COMPONENTS // width, k + 1))
        .toArrow(),
        basis,
    )
    num_partitions = max(
        math.ceil(candidate_stats["rows"] / rows_per_block),
        spark.sparkContext.defaultParallelism,
    )
    blocks = candidates.repartitionByRange(num_partitions, *norm_order).withColumn(
        "block", spark_partition_id()
    )
    blocks = workspace.keep(blocks, replacing=candidates)
    seeded_queries = _with_score_thresholds(queries, blocks, seeds, basis, k)
    queries, reach_stats = workspace.keep_measured(
        seeded_queries, replacing=queries, last=F.max("reach")
    )

    num_groups = math.ceil(query_stats["rows"] / rows_per_block)
    replicated_queries = queries.selectExpr(
        "*",
        f"int(pmod(hash(vec_id), {num_groups})) AS group",
        "explode(sequence(0, reach)) block",
    )
    replicated_blocks = blocks.filter(f"block <= {reach_stats['last']}").selectExpr(
        "*", f"explode(sequence(0, {num_groups - 1})) group"
    )

    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        candidate_vectors = _Vectors.of(
            candidate_block.sort_by([("length", "descending")]), basis
        )
        chunks = [
            query_block.slice(start, _STEP_ROWS)
            for start in range(0, len(query_block), _STEP_ROWS)
        ]
        results = [
            _search_top_k(
                _Vectors.of(chunk, basis),
                chunk["floor"].to_numpy().copy(),
                candidate_vectors,
                k,
            )
            for chunk in chunks
        ]
        return pa.table(
            list(np.hstack([np.empty((3, 0), np.int64), *results])),
            ["query_id", "vec_id", "score"],
        )

    tiles = replicated_queries.groupBy("group", "block").cogroup(
        replicated_blocks.groupBy("group", "block")
    )
    scored_pairs = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    top_k = top_n_per_group(
        scored_pairs,
        ["query_id"],
        [desc("score"), col("vec_id")],
        k,
        spread_by="vec_id",
    )
    return top_k.selectExpr("query_id", "place AS rank", "vec_id", "score")


class _Vectors(NamedTuple):
    ids: np.ndarray
    exact: np.ndarray
    lengths: np.ndarray
    # Leading rotated components, residual norm and margin. Inner products of these are upper bounds on the scores.
    bounding: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, basis: np.ndarray) -> "_Vectors":
        exact = _to_matrix(rows["vector"], len(basis))
        norms = rows["length"].to_numpy()
        projected = exact @ basis
        residual_norms = np.linalg.norm(exact - projected @ basis.T, axis=1)
        bounding = np.column_stack(
            [projected, residual_norms, math.sqrt(_MARGIN) * norms]
        )
        return cls(rows["vec_id"].to_numpy(), exact, norms * (1 + _MARGIN), bounding)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[expand_counts(pc.list_value_length(vectors).to_numpy())] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _materialise_with_stats(
    vectors: DataFrame, workspace: Workspace
) -> tuple[DataFrame, dict]:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    valid = typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    deduplicated = valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    rows = deduplicated.withColumn(
        "length", expr("sqrt(aggregate(vector, 0d, (sum, x) -> sum + double(x) * x))")
    )
    return workspace.keep_measured(
        rows, rows=count("*"), width=F.max(size("vector")), longest=F.max("length")
    )


def _leading_singular_vectors(candidates: DataFrame, width: int) -> np.ndarray:
    """Return the leading singular vectors as columns.

    They are computed from the Gram matrix, which is summed across tasks and whose size depends only on ``width``.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for chunk in (
            chunk for batch in batches for chunk in iter_slices(batch["vector"])
        ):
            matrix = _to_matrix(chunk, width).astype(float)
            gram += matrix.T @ matrix
        cells = np.flatnonzero(np.tril(gram))
        yield pa.record_batch([cells, gram.flat[cells]], ["cell", "value"])

    sums = (
        candidates.mapInArrow(compute_partial_gram, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    gram = np.zeros((width, width))
    gram.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    cumulative = np.cumsum(np.sqrt(np.maximum(eigenvalues[::-1], 0)))
    return eigenvectors[:, ::-1][
        :, : np.searchsorted(cumulative, _HEAD_SHARE * cumulative[-1]) + 1
    ].copy()


def _with_score_thresholds(
    queries: DataFrame, blocks: DataFrame, seeds: _Vectors, basis: np.ndarray, k: int
) -> DataFrame:
    """Add ``floor``, the score threshold from the seeds, and ``reach``, the last block whose norms could meet it."""
    block_stats = (
        blocks.groupBy("block")
        .agg(F.max("length").alias("longest"))
        .toArrow()
        .sort_by("block")
    )
    block_ids = block_stats["block"].to_numpy()
    max_norms = block_stats["longest"].to_numpy()
    result_type = pa.struct({"floor": pa.float64(), "reach": pa.int32()})

    def compute_thresholds(rows: pa.StructArray) -> pa.StructArray:
        query_vectors = _Vectors.of(pa.Table.from_struct_array(rows), basis)
        thresholds = np.full(len(rows), -np.inf)
        _search_top_k(query_vectors, thresholds, seeds, k)
        required_norms = thresholds / np.maximum(query_vectors.lengths, 1)
        last_block_ids = block_ids[
            np.searchsorted(-max_norms, -required_norms, side="right") - 1
        ]
        return pa.StructArray.from_arrays(
            [thresholds, last_block_ids], type=result_type
        )

    seeded_queries = queries.withColumn(
        "start", map_column(struct("*"), compute_thresholds, result_type)
    )
    return seeded_queries.select(*queries.columns, "start.*")


def _search_top_k(
    queries: _Vectors, thresholds: np.ndarray, candidates: _Vectors, k: int
) -> np.ndarray:
    """Find each query's top ``k`` candidates that score at or above its threshold.

    Returns an array with three rows: query ids, candidate ids and scores. ``thresholds`` is tightened in place.
    Candidates must be sorted by descending norm.
    """
    top_k = np.empty((3, 0), np.int64)
    for start in range(0, len(candidates.ids), _STEP_ROWS):
        active = np.flatnonzero(
            queries.lengths * candidates.lengths[start] >= thresholds
        )
        if not len(active):
            break
        upper_bounds = (
            queries.bounding[active] @ candidates.bounding[start : start + _STEP_ROWS].T
        )
        query_idx, candidate_idx = np.nonzero(upper_bounds >= thresholds[active, None])
        query_idx, candidate_idx = active[query_idx], candidate_idx + start
        scores = np.empty(len(query_idx), np.int64)
        for chunk in (
            slice(i, i + _STEP_ROWS) for i in range(0, len(query_idx), _STEP_ROWS)
        ):
            scores[chunk] = np.einsum(
                "ij,ij->i",
                queries.exact[query_idx[chunk]],
                candidates.exact[candidate_idx[chunk]],
            )
        is_eligible = (scores >= thresholds[query_idx]) & (
            queries.ids[query_idx] != candidates.ids[candidate_idx]
        )

        top_k = np.hstack(
            [
                top_k,
                np.array([query_idx, candidates.ids[candidate_idx], scores])[
                    :, is_eligible
                ],
            ]
        )
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        _, ranks = expand_counts(np.bincount(top_k[0]))
        thresholds[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1]
        top_k = top_k[:, ranks < k]
    top_k[0] = queries.ids[top_k[0]]
    return top_k
