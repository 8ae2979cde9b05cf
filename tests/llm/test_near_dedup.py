import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from bylines.llm import near_dedup
from bylines.llm.arrays import splitmix64
from bylines.llm.darts import signatures
from bylines.llm.near_dedup import drop_near_duplicates, near_duplicates
from bylines.llm.shingles import build_shingle_bags
from tests.llm.corpus import make_documents_df, replace_random_words, generate_text
from tests.support import collect_sorted_tuples


def weighted_shingles(text: str) -> Counter:
    words = text.lower().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def similarity(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def reference_near_dedup(texts: list[str]) -> list[tuple[int, int]]:
    cluster_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(
        enumerate(map(weighted_shingles, texts)), 2
    ):
        if cluster_ids[i] != cluster_ids[j] and similarity(left, right) >= 0.8:
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(enumerate(cluster_ids))


def test_large_groups_in_small_blocks_match_brute_force(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 4)
    original = generate_text("original", 100)
    passage = generate_text("passage", 70)
    texts = [
        replace_random_words(original, seed, edits=4 - seed // 20) for seed in range(70)
    ]
    texts += [
        f"{generate_text(seed, 1 + (40 - seed) // 2)} {passage}" for seed in range(40)
    ]
    texts += [
        " ".join(generate_text("chain", 200).split()[start : start + 100])
        for start in range(0, 100, 8)
    ]
    texts += [generate_text("copied")] * 20 + [
        generate_text(f"unique {seed}") for seed in range(10)
    ]
    expected = reference_near_dedup(texts)
    assert 40 < len({cluster_id for _, cluster_id in expected}) < 110
    assert (
        collect_sorted_tuples(
            near_duplicates(make_documents_df(spark, list(enumerate(texts)))),
            "doc_id",
            "class_id",
        )
        == expected
    )


LONG = generate_text("long", 100_000)
DRONE = " la di" * 500
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "two words"),
    (5, "Two\twords "),
    (6, "two words more"),
    (10, LONG),
    (11, replace_random_words(LONG, 1, 500)),
    (12, LONG[:200_000] + generate_text("another end", 60_000)),
    (20, generate_text(1) + DRONE),
    (21, generate_text(2) + DRONE),
    (30, generate_text(3)),
    (30, generate_text(3)),
    (31, generate_text(4)),
    (32, generate_text(4)),
    (32, generate_text(5)),
    (None, generate_text(3)),
    (40, "a b c d e f g h i"),
    (41, "a b c d e f g h"),
    (42, "c d e f g h i"),
]


def test_handles_edge_case_rows(spark):
    actual = collect_sorted_tuples(
        near_duplicates(make_documents_df(spark, EDGE_CASE_ROWS))
    )
    clusters = [
        [1, 2, 3],
        [4, 5],
        [6],
        [10, 11],
        [12],
        [20],
        [21],
        [30],
        [31, 32],
        [40, 41],
        [42],
    ]
    assert actual == [
        (doc_id, ids[0], len(ids), doc_id == ids[0])
        for ids in clusters
        for doc_id in ids
    ]


def test_dedup_keeps_one_row_per_cluster_and_preserves_schema(spark):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.dtypes == documents_df.dtypes
    assert [row[0] for row in collect_sorted_tuples(deduped_df)] == [
        None,
        1,
        4,
        6,
        10,
        12,
        20,
        21,
        30,
        31,
        40,
        42,
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_exact_similarities_match_reference():
    texts = [
        generate_text(1, 6000),
        replace_random_words(generate_text(1, 6000), 1, 50),
        generate_text(2) * 3,
        generate_text(2) * 5 + DRONE,
        DRONE,
        "",
        "one",
    ]
    expected = [
        [
            similarity(weighted_shingles(left), weighted_shingles(right))
            for right in texts
        ]
        for left in texts
    ]
    assert build_shingle_bags(pa.array(texts), 5).similarities() == pytest.approx(
        np.array(expected)
    )


@pytest.mark.parametrize(
    ("size", "scale"), [(1, 1.0), (30, 0.001), (30, 500.0), (3000, 1.0)]
)
def test_signature_collision_rate_approximates_weighted_jaccard(size, scale):
    weights = np.random.default_rng(size).exponential(scale, (2, size))
    left, right = signatures(
        np.repeat([0, 1], size),
        np.tile(splitmix64(np.arange(size)), 2),
        weights.ravel(),
        2,
        4000,
    )
    assert np.isfinite(left).all()
    assert (left == right).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )
