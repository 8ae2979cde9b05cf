"""Tests for the graph jobs against direct NumPy solutions and on worst-case topologies."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from bylines import trust_scores
from bylines.graph.chains import compute_source_depths
from bylines.graph.citations import compute_citation_ranks
from bylines.graph.communities import detect_communities
from bylines.graph.components import find_coauthor_networks
from bylines.graph.propagation import compute_network_scores
from tests.odd_tables import make_edge_case_articles
from tests.support import (
    make_article,
    make_articles_df,
    collect_by_key,
    names_of,
    read_parquet_file,
    collect_sorted_tuples,
)

EXTERNAL_URL = "https://outside.example"


@pytest.fixture(params=["crawled", "odd with hot keys"])
def rows(request) -> list[dict]:
    if request.param == "crawled":
        return read_parquet_file(
            request.getfixturevalue("data_dir") / "articles.parquet"
        )
    request.getfixturevalue("as_if_large")
    return make_edge_case_articles()


def page(page_id: int) -> str:
    return f"https://herald.example/{page_id}"


def test_citation_ranks_match_numpy_pagerank(spark, rows):
    page_ids = {
        url: i for i, url in enumerate({row["long_url"] for row in rows} - {None})
    }
    indexed_rows = [
        (page_ids[row["long_url"]], row) for row in rows if row["long_url"] in page_ids
    ]
    adjacency = np.zeros((len(page_ids), len(page_ids)))
    for page_id, row in indexed_rows:
        adjacency[
            [
                page_ids[link]
                for link in row["links"] or []
                if page_ids.get(link, page_id) != page_id
            ],
            page_id,
        ] = 1
    out_degrees = adjacency.sum(axis=0)
    transition = np.where(
        out_degrees > 0, adjacency / np.maximum(out_degrees, 1), 1 / len(page_ids)
    )
    ranks = np.linalg.solve(
        np.eye(len(page_ids)) - 0.85 * transition, np.full(len(page_ids), 0.15)
    )

    actual = collect_by_key(compute_citation_ranks(make_articles_df(spark, rows)))
    assert set(actual) == {name for _, row in indexed_rows for name in names_of(row)}
    for name, result in actual.items():
        author_pages = list(
            {page_id for page_id, row in indexed_rows if name in names_of(row)}
        )
        assert (result["pages"], result["citations"]) == (
            len(author_pages),
            adjacency[author_pages].sum(),
        )
        assert result["influence"] == pytest.approx(ranks[author_pages].sum(), rel=5e-4)


def test_network_scores_match_numpy_solution(spark, rows):
    articles_df = make_articles_df(spark, rows)
    base_scores = {
        name: row["score"]
        for name, row in collect_by_key(trust_scores(articles_df)).items()
        if name is not None
    }
    author_ids = {name: i for i, name in enumerate(base_scores)}
    adjacency = np.zeros((len(base_scores), len(base_scores)))
    for row in rows:
        for src, dst in itertools.permutations(names_of(row), 2):
            adjacency[author_ids[src], author_ids[dst]] += 1
    # Add a self-loop for authors without coauthors so they keep their base score.
    weights = adjacency + np.diag(adjacency.sum(axis=1) == 0)
    coefficients = np.eye(len(base_scores)) - 0.5 * weights / weights.sum(
        axis=1, keepdims=True
    )
    solution = np.linalg.solve(coefficients, 0.5 * np.array(list(base_scores.values())))

    actual = collect_by_key(compute_network_scores(articles_df))
    assert set(actual) == set(base_scores)
    for name, result in actual.items():
        assert (result["score"], result["partners"]) == (
            base_scores[name],
            np.count_nonzero(adjacency[author_ids[name]]),
        )
        assert result["network_score"] == pytest.approx(
            solution[author_ids[name]], rel=1e-4
        )


def test_long_coauthor_chain_is_one_connected_component(spark):
    chain = [make_article([f"Writer {i:03}", f"Writer {i + 1:03}"]) for i in range(299)]
    networks_df = find_coauthor_networks(
        make_articles_df(
            spark,
            [*chain, make_article(["Ada", "Ada", None]), make_article(["Cy", "Bo"])],
        )
    )
    assert Counter(collect_sorted_tuples(networks_df, "network", "members")) == {
        ("Writer 000", 300): 300,
        ("Ada", 1): 1,
        ("Bo", 2): 2,
    }


def test_source_depths_resolve_long_chains_and_are_null_for_closed_cycles(spark):
    chain = [
        make_article(
            "Ada", long_url=page(i), links=[page(i - 1) if i else EXTERNAL_URL]
        )
        for i in range(300)
    ]
    cycle = [
        make_article("Ada", long_url=page(500 + i), links=[page(500 + (i + 1) % 3)])
        for i in range(3)
    ]
    depths = [
        depth
        for _, depth in collect_sorted_tuples(
            compute_source_depths(make_articles_df(spark, chain + cycle))
        )
    ]
    assert depths == [*range(300), None, None, None]


@pytest.mark.parametrize("seed", [1, 2])
def test_source_depths_match_breadth_first_search(spark, seed):
    rng, rows = random.Random(seed), []
    for page_id in [*range(400), *rng.sample(range(400), 40)]:
        links = [
            page((page_id + rng.randint(-3, 6)) % 400)
            for _ in range(rng.choice([1, 1, 1, 2, 3]))
        ]
        rows.append(
            make_article(
                "Ada",
                long_url=page(page_id),
                links=links + [EXTERNAL_URL] * (rng.random() < 0.04),
            )
        )

    expected, frontier = {}, {EXTERNAL_URL}
    for depth in range(len(rows)):
        level = [
            row
            for row in rows
            if row["_id"] not in expected and frontier & set(row["links"])
        ]
        expected |= {row["_id"]: depth for row in level}
        frontier = {row["long_url"] for row in level}
    assert collect_sorted_tuples(
        compute_source_depths(make_articles_df(spark, rows))
    ) == [(row["_id"], expected.get(row["_id"])) for row in rows]


def test_detects_communities_connected_by_agency_hub(spark, as_if_large):
    rng = random.Random(1)
    communities = [
        [f"Desk {community_id} writer {i}" for i in range(6)]
        for community_id in range(5)
    ]
    rows = [
        make_article(rng.sample(members, rng.choice([2, 3])))
        for members in communities
        for _ in range(40)
    ]
    rows += [
        make_article(["Wire", name])
        for members in communities
        for name in members
        for _ in range(5)
    ]
    rows += [
        make_article([communities[0][0], communities[1][0]]),
        make_article(["Alone", "Alone", None]),
        make_article(None),
    ]

    actual = collect_by_key(detect_communities(make_articles_df(spark, rows)))
    assert [
        {actual[name]["community"] for name in members} for members in communities
    ] == [{members[0]} for members in communities]
    assert actual["Alone"] == {"author": "Alone", "community": "Alone", "members": 1}
    assert len(actual) == 32


@pytest.mark.parametrize(
    ("agency_place", "articles_per_desk"), [(2, 3), (0, 3), (0, 20)]
)
def test_agency_on_every_byline_does_not_merge_communities(
    spark, agency_place, articles_per_desk
):
    communities = [
        [f"Desk {community_id} A", f"Desk {community_id} B"]
        for community_id in range(40)
    ]
    rows = [
        make_article([*members[:agency_place], "Wire", *members[agency_place:]])
        for members in communities * articles_per_desk
    ]
    expected = [
        (name, members[0], 2) for members in communities for name in members
    ] + [("Wire", "Wire", 1)]
    assert collect_sorted_tuples(
        detect_communities(make_articles_df(spark, rows))
    ) == sorted(expected)


def test_communities_have_high_modularity_and_ignore_byline_order(spark, data_dir):
    rows = read_parquet_file(data_dir / "articles.parquet")
    rng = random.Random(1)
    community_by_author = dict(
        collect_sorted_tuples(
            detect_communities(make_articles_df(spark, rows)), "author", "community"
        )
    )
    shuffled_rows = [
        make_article(rng.sample(sorted(names_of(row)), len(names_of(row))))
        for row in rows
    ]
    assert (
        dict(
            collect_sorted_tuples(
                detect_communities(make_articles_df(spark, shuffled_rows)),
                "author",
                "community",
            )
        )
        == community_by_author
    )

    internal_weight, strengths = 0, Counter()
    for names in map(names_of, rows):
        for src, dst in itertools.permutations(names, 2):
            strengths[community_by_author[src]] += 1 / (len(names) - 1)
            internal_weight += (
                community_by_author[src] == community_by_author[dst]
            ) / (len(names) - 1)
    modularity = internal_weight / strengths.total() - sum(
        (strength / strengths.total()) ** 2 for strength in strengths.values()
    )
    assert modularity > 0.5
