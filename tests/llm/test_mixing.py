from collections import Counter

import numpy as np
import pytest

from bylines.llm.draws import permute, sample_shard_counts
from bylines.llm.mixing import allocate_with_caps, mix_sources
from tests.llm.corpus import make_documents_df
from tests.support import collect_by_key, collect_records, collect_sorted_tuples

SCHEMA = "doc_id long, text string, source string"


def numbered_words(doc_id: int | None, num_words: int) -> str:
    return " \n".join(f"{doc_id}:{index}" for index in range(num_words))


ROWS = [
    *((n, numbered_words(n, 1 + n % 40), "big") for n in range(100)),
    (100, numbered_words(100, 3000), "big"),
    *((n, numbered_words(n, 25), "Tiny") for n in (200, 201)),
    *((n, numbered_words(n, 90), None) for n in range(300, 310)),
    (400, None, "big"),
    (401, " \t", "big"),
    (402, "", "void"),
    (None, numbered_words(None, 7), "big"),
]
ROWS.append(ROWS[101])


@pytest.fixture(scope="module")
def mixture(spark):
    return mix_sources(
        make_documents_df(spark, ROWS, SCHEMA),
        (5, 2, 1),
        block_length=16,
        shard_blocks=20,
    )


@pytest.fixture(scope="module")
def usage(mixture):
    return collect_by_key(mixture.usage(), "doc_id")


def test_sources_meet_targets_and_documents_are_sampled_evenly(usage):
    # The budget is 5,807 words. "Tiny" and the null source (both weight 5) are capped at three times their size.
    targets = {"Tiny": 150, "big": 2957, "void": 0, None: 2700}
    assert {row["source"]: row["target"] for row in usage.values()} == pytest.approx(
        targets
    )
    sampled_by_source = Counter()
    for row in usage.values():
        sampled_by_source[row["source"]] += row["taken"]
        assert (
            row["taken"] <= row["size"]
            if row["source"] == "big"
            else row["taken"] == 3 * row["size"]
        )
    assert sampled_by_source == targets
    assert len(usage) == len(ROWS) - 1
    assert [usage[doc_id]["size"] for doc_id in (100, 400, 401, None)] == [
        3000,
        0,
        0,
        7,
    ]


def test_passages_and_blocks_contain_sampled_words(mixture, usage):
    passages_df = mixture.passages()
    blocks = collect_records(mixture.blocks())
    assert passages_df.dtypes == mixture.documents.dtypes
    passage_rows = collect_sorted_tuples(passages_df, "doc_id", "text")
    word_counts = Counter(word for _, text in passage_rows for word in text.split())
    assert word_counts == Counter(word for block in blocks for word in block["tokens"])
    words_per_document = Counter(word.split(":")[0] for word in word_counts.elements())
    assert words_per_document == {
        str(doc_id): row["taken"] for doc_id, row in usage.items() if row["taken"]
    }
    assert passage_rows.count((200, numbered_words(200, 25))) == 3

    assert sorted(block["shard"] * 20 + block["slot"] for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(block["tokens"]) != 16 for block in blocks) <= 7


def test_sampling_depends_on_seed_but_not_partitioning(spark, usage, as_if_large):
    documents_df = make_documents_df(spark, ROWS[::-1], SCHEMA).repartition(5)
    for seed in (0, 1):
        remixed = mix_sources(
            documents_df, (5, 2, 1), block_length=16, shard_blocks=7, seed=seed
        )
        assert (collect_by_key(remixed.usage(), "doc_id") == usage) == (seed == 0)


def test_applies_named_weights_and_budget(spark):
    mixture = mix_sources(
        make_documents_df(spark, ROWS, SCHEMA), {"big": 3, None: 1}, budget=0.1
    )
    sampled_by_source = dict(
        collect_sorted_tuples(mixture.usage().groupBy("source").sum("taken"))
    )
    assert sampled_by_source == {"big": 436, None: 145, "Tiny": 0, "void": 0}


def test_handles_empty_input(spark):
    mixture = mix_sources(make_documents_df(spark, [], SCHEMA), (1,))
    assert mixture.usage().isEmpty() and mixture.passages().isEmpty()


def test_allocation_redistributes_excess_until_within_caps():
    assert allocate_with_caps(
        100, np.array([5.0, 2, 1]), np.array([10, 50, 99])
    ).tolist() == [10, 50, 40]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 64, 1000])
def test_permutation_covers_all_indices(size):
    perm_a, perm_b = (
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (1, 2)
    )
    assert sorted(perm_a) == list(range(size))
    assert size < 64 or (perm_a == perm_b).mean() < 0.1


def test_shards_meet_quotas_and_can_be_sampled_individually():
    quotas = np.array([20_000, 0, 9_000, 1_003])
    shards = list(sample_shard_counts(quotas, 100, range(301), seed=3))
    counts = np.array([shard_counts for _, _, shard_counts in shards])
    assert counts.sum(axis=0).tolist() == quotas.tolist()
    assert counts.sum(axis=1).tolist() == [100] * 300 + [3]
    assert counts[:300, 0].std() == pytest.approx((100 * 2 / 3 / 3) ** 0.5, rel=0.25)
    [(shard, offsets, shard_counts)] = sample_shard_counts(
        quotas, 100, range(200, 201), seed=3
    )
    assert (shard, offsets.tolist(), shard_counts.tolist()) == (
        200,
        counts[:200].sum(axis=0).tolist(),
        counts[200].tolist(),
    )
