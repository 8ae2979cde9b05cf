import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from bylines.llm import top_k
from bylines.llm.top_k import quantise, top_inner_products
from tests.llm.corpus import make_documents_df
from tests.support import make_df, collect_sorted_tuples

SCHEMA = "vec_id long, vector array<bigint>"


def reference_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def test_multi_block_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_COMPONENTS", 8 * 40)
    monkeypatch.setattr(top_k, "SEED_COMPONENTS", 8 * 30)
    monkeypatch.setattr(top_k, "_STEP_ROWS", 16)
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(600, 8)) * np.arange(1, 9) * rng.lognormal(size=(600, 1))
    ).astype(int)
    vectors[::3], vectors[1::50] = vectors[0], 0
    rows = list(enumerate(vectors.tolist()))
    result_df = top_inner_products(
        make_documents_df(spark, rows[1::5], SCHEMA),
        make_documents_df(spark, rows, SCHEMA),
        k=4,
    )
    assert collect_sorted_tuples(result_df) == reference_top_k(rows[1::5], rows, 4)


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [-3, -4]),
        (3, []),
        (4, [5, 0, 7]),
        (5, [2, 2]),
        (6, [2**30 + 1, 2**30]),
    ]
    vectors_df = make_documents_df(
        spark,
        [
            *valid_rows,
            (5, [2, 2]),
            (5, [1, 9]),
            (7, None),
            (8, [1, None]),
            (None, [9, 9]),
        ],
        SCHEMA,
    )
    assert collect_sorted_tuples(
        top_inner_products(vectors_df, vectors_df)
    ) == reference_top_k(valid_rows, valid_rows, 10)


def test_empty_inputs_and_inner_product_overflow(spark):
    empty_df = make_documents_df(spark, [], SCHEMA)
    large_norm_df = make_documents_df(spark, [(1, [2**40])], SCHEMA)
    assert (
        top_inner_products(empty_df, large_norm_df).isEmpty()
        and top_inner_products(large_norm_df, empty_df).isEmpty()
    )
    with pytest.raises(OverflowError):
        top_inner_products(large_norm_df, large_norm_df)


def test_quantise_rounds_down_and_rejects_null_or_non_finite_values(spark):
    embeddings = [[0.5, -0.0001, 0.9999], [1.0, None], [math.nan], [-math.inf], None]
    embeddings_df = make_df(
        spark, list(enumerate(embeddings)), "n int, embedding array<float>"
    )
    vectors = [
        vector
        for _, vector in collect_sorted_tuples(
            embeddings_df.select("n", quantise(col("embedding")))
        )
    ]
    assert vectors == [[512, -1, 1023], None, None, None, None]


def test_pruning_skips_most_inner_products(monkeypatch):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(20_000, 16)) * 1000 / np.arange(1, 17)).astype(int)
    table = pa.table(
        {
            "vec_id": range(20_000),
            "vector": list(vectors),
            "length": np.linalg.norm(vectors, axis=1),
        }
    )
    queries = top_k._Vectors.of(table[:20], np.eye(16, 4))
    candidates = top_k._Vectors.of(
        table.sort_by([("length", "descending")]), np.eye(16, 4)
    )
    product_counts, original_einsum = [], np.einsum
    monkeypatch.setattr(
        np,
        "einsum",
        lambda subscripts, a, b: product_counts.append(len(a))
        or original_einsum(subscripts, a, b),
    )
    top_matches = top_k._search_top_k(queries, np.full(20, -np.inf), candidates, k=1)
    products = vectors[:20] @ vectors.T
    np.fill_diagonal(products, 0)
    assert top_matches[2].tolist() == products.max(axis=1).tolist()
    assert sum(product_counts) < 0.05 * products.size
