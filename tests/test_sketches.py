"""Tests that compare sketch estimates with exact results."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import pytest

from bylines.reports import sketches
from bylines.sources.schema import BYLINE_COLUMN
from tests.odd_tables import make_edge_case_articles
from tests.support import (
    make_article,
    make_articles_df,
    collect_by_key,
    count_words,
    names_of,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    """Return edge-case articles plus enough distinct links, word counts and authors to force approximation."""
    rng = random.Random(1)

    def make_random_article() -> dict:
        authors = [
            "Wire",
            f"Regular {int(rng.paretovariate(0.5))}",
            *(str(rng.random()) for _ in range(3)),
        ]
        links = [str(rng.randrange(30_000)) for _ in range(8)]
        return make_article(
            authors,
            f"2024-{rng.randint(1, 12):02}-01",
            links=links,
            text="a " * rng.randrange(900),
        )

    return make_edge_case_articles() + [make_random_article() for _ in range(5000)]


def test_distinct_sources(spark, tmp_path, rows):
    links_by_author = defaultdict(list)
    for row in rows:
        for author in names_of(row):
            links_by_author[author] += [
                link for link in row["links"] or [] if link is not None
            ]

    sketches_df = sketches.write_source_sketches(
        make_articles_df(spark, rows), str(tmp_path)
    )
    actual = collect_by_key(sketches.distinct_sources(sketches_df))
    assert set(actual) == set(links_by_author)
    for author, links in links_by_author.items():
        assert actual[author]["links"] == len(links)
        assert actual[author]["distinct_sources"] == pytest.approx(
            len(set(links)), rel=0.05
        )
    # A serialized sketch takes one byte per register, plus a header.
    assert sketches_df.selectExpr("max(length(sketch))").first()[0] == 2**13 + 40


def test_sketches_merge_over_any_month_range(spark, tmp_path):
    links_by_date = {
        "2024-01-31": ["a", "b"],
        "2024-02-01": ["b", "c"],
        "2024-03-01": ["c", "d"],
        None: ["e"],
    }
    articles_df = make_articles_df(
        spark,
        [make_article("Ada", day, links=links) for day, links in links_by_date.items()],
    )
    sketches_df = sketches.write_source_sketches(articles_df, str(tmp_path))
    assert collect_sorted_tuples(sketches.distinct_sources(sketches_df)) == [
        ("Ada", 7, 5)
    ]
    assert collect_sorted_tuples(
        sketches.distinct_sources(sketches_df, date(2024, 2, 20), date(2024, 3, 1))
    ) == [("Ada", 4, 3)]


def test_word_quantiles(spark, rows):
    word_counts_by_author = defaultdict(list)
    for row in rows:
        word_count = count_words(row["text"])
        for author in row[BYLINE_COLUMN] or []:
            if author is not None and word_count is not None:
                word_counts_by_author[author].append(word_count)

    actual = collect_by_key(sketches.word_quantiles(make_articles_df(spark, rows)))
    assert {author: row["articles"] for author, row in actual.items()} == {
        author: len(counts) for author, counts in word_counts_by_author.items()
    }
    for author, counts in word_counts_by_author.items():
        for percentile in (10, 50, 90):
            min_rank = math.floor((percentile - 1) * len(counts) / 100)
            max_rank = math.ceil((percentile + 1) * len(counts) / 100)
            assert (
                actual[author][f"p{percentile}"]
                in sorted(counts)[max(min_rank - 1, 0) : max_rank]
            )


def test_dominant_bylines(spark, rows):
    counts = Counter(
        author
        for row in rows
        for author in row[BYLINE_COLUMN] or []
        if author is not None
    )
    total = counts.total()
    actual = collect_by_key(sketches.dominant_bylines(make_articles_df(spark, rows)))
    assert {author for author in counts if counts[author] >= 0.005 * total} <= set(
        actual
    )
    for author, row in actual.items():
        assert counts[author] >= 0.004 * total
        assert (row["listings"], row["total_listings"]) == (
            pytest.approx(counts[author], abs=0.001 * total),
            total,
        )
