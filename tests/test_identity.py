"""Tests for author identity resolution. All names and their misspellings are synthetic."""

import random

import pytest

from bylines import build_profiles
from bylines.learning import identity
from bylines.sources.schema import BYLINE_COLUMN
from tests.odd_tables import make_edge_case_articles
from tests.support import (
    make_article,
    make_articles_df,
    assert_same_rows,
    collect_by_key,
    names_of,
    collect_sorted_tuples,
)

# (spelling, article count, site, department, expected canonical name)
SPELLINGS = [
    ("Ada Bergmann", 12, "herald", "Town", "Ada Bergmann"),
    ("ADA  BERGMANN", 1, "post", "Sport", "Ada Bergmann"),
    ("Von Ada Bergmann", 1, "herald", "Town", "Ada Bergmann"),
    ("Bergmann, Ada", 1, "herald", "Town", "Ada Bergmann"),
    ("Ada Bregmann", 1, "herald", "Town", "Ada Bergmann"),
    ("Dr. Ada Bergmann", 1, "herald", "Town", "Ada Bergmann"),
    ("Ada M. Bergmann", 1, "herald", "Town", "Ada Bergmann"),
    ("Bergmann Ada", 1, "herald", "Town", "Ada Bergmann"),
    ("Eva Roth", 12, "herald", "Town", "Eva Roth"),
    ("E.Roth", 1, "herald", "Town", "Eva Roth"),
    ("E Roth", 1, "herald", "Town", "Eva Roth"),
    ("Wire", 8, "herald", "World", "Wire"),
    ("By Wire", 1, "herald", "World", "Wire"),
    # The initial matches two authors; site and department disambiguate it.
    ("Arno Bergmann", 12, "post", "Sport", "Arno Bergmann"),
    ("A. Bergmann", 2, "post", "Sport", "Arno Bergmann"),
    # Both candidates share a site and department, so the initial stays unresolved.
    ("Cy Lindqvist", 9, "courier", "Arts", "Cy Lindqvist"),
    ("Cleo Lindqvist", 9, "courier", "Arts", "Cleo Lindqvist"),
    ("C. Lindqvist", 2, "courier", "Arts", "C. Lindqvist"),
    # Edit distance 1, but too frequent to be a typo or from a different site and department.
    ("Ida Bergmann", 10, "herald", "Town", "Ida Bergmann"),
    ("Arne Bergmann", 3, "gazette", "Money", "Arne Bergmann"),
    # Equally frequent, so neither is treated as a typo of the other.
    ("Jan Maier", 1, "post", "Sport", "Jan Maier"),
    ("Jan Meier", 1, "post", "Sport", "Jan Meier"),
    # Names of any length can match, but short names need the same site and department.
    ("Li Wei", 12, "gazette", "World", "Li Wei"),
    ("Li Wie", 1, "gazette", "World", "Li Wei"),
    ("Li Wen", 1, "post", "Arts", "Li Wen"),
    ("Our desk " * 30 + "team", 5, "post", "Town", "Our desk " * 30 + "team"),
    ("Our desk " * 30 + "taem", 1, "post", "Town", "Our desk " * 30 + "team"),
]


@pytest.fixture(scope="module")
def resolved(spark) -> dict[str, dict]:
    rows = [
        make_article(spelling, news_site=site, department=[department])
        for spelling, count, site, department, _ in SPELLINGS
        for _ in range(count)
    ]
    return collect_by_key(
        identity.resolve_identities(make_articles_df(spark, rows)), "spelling"
    )


@pytest.mark.parametrize(
    ("spelling", "writer"), [(case[0], case[-1]) for case in SPELLINGS]
)
def test_resolves_spelling_to_canonical_name(resolved, spelling, writer):
    assert resolved[spelling]["author"] == writer


def test_precision_and_recall_on_synthetic_variants(spark):
    rng = random.Random(1)

    def make_random_name() -> str:
        return "".join(
            rng.choice("bdgklmnrst") + rng.choice("aeiou") for _ in range(3)
        ).title()

    rows = []
    ground_truth = {}
    surnames = [make_random_name() for _ in range(100)]
    for first, last in sorted(
        {(make_random_name(), rng.choice(surnames)) for _ in range(200)}
    ):
        name = f"{first} {last}"
        typo_index = rng.randrange(5)
        variants = [
            f"{first[0]}. {last}",
            f"{last} {first}",
            f"{first} X. {last}",
            f"Prof. Dr. {name}",
        ]
        variants += [
            f"{first} {last[:typo_index]}{last[typo_index + 1 :]}",
            f"{last}, {first}",
        ]
        affiliation = {
            "news_site": f"site {rng.randrange(10)}",
            "department": [f"desk {rng.randrange(10)}"],
        }
        for spelling in [name] * rng.randint(4, 12) + rng.sample(variants, 2):
            rows.append(
                make_article(spelling, **(affiliation if rng.random() < 0.9 else {}))
            )
            ground_truth.setdefault(spelling, set()).add(name)

    actual = collect_sorted_tuples(
        identity.resolve_identities(make_articles_df(spark, rows)), "spelling", "author"
    )
    merge_is_correct = [
        author in ground_truth[spelling]
        for spelling, author in actual
        if spelling != author
    ]
    assert sum(merge_is_correct) >= 0.98 * len(merge_is_correct)
    assert sum(merge_is_correct) >= 0.93 * sum(
        spelling not in names for spelling, names in ground_truth.items()
    )


def test_merged_profiles_match_profiles_built_from_corrected_bylines(
    spark, as_if_large
):
    rows = make_edge_case_articles()
    articles_df = make_articles_df(spark, rows)
    identities_df = identity.resolve_identities(articles_df)
    canonical_names = {
        spelling: row["author"]
        for spelling, row in collect_by_key(identities_df, "spelling").items()
    }
    assert set(canonical_names) == set().union(*map(names_of, rows))
    assert canonical_names["ada berg"] == canonical_names["Ada Berg"]
    assert all(canonical_names[author] == author for author in canonical_names.values())

    corrected_rows = [
        row
        | {
            BYLINE_COLUMN: [
                canonical_names.get(name) for name in row[BYLINE_COLUMN] or []
            ]
        }
        for row in rows
    ]
    expected_df = build_profiles(make_articles_df(spark, corrected_rows))
    assert_same_rows(
        identity.build_merged_profiles(articles_df, identities_df), expected_df
    )
    scores_df = identity.compute_merged_scores(articles_df, identities_df)
    assert set(collect_sorted_tuples(scores_df, "author", "articles", "score")) == set(
        collect_sorted_tuples(expected_df, "_id", "articles", "score")
    )
