"""Tests for metrics and author profiles on datasets small enough to verify by hand."""

import pytest

from bylines.operators import metrics
from bylines.operators.listings import listings
from bylines.operators.profile import METRICS, build_profiles
from tests.odd_tables import make_edge_case_articles
from tests.support import (
    make_article,
    make_articles_df,
    assert_same_rows,
    parse_utc,
    collect_by_key,
    collect_records,
    collect_sorted_tuples,
)

# Ten articles from one site: (author, timestamp, word count, link count, departments, sentiment)
SAMPLE_ARTICLES = [
    ("Ada", "2020-12-08 19:45:14", 6, 2, ["Politik", "Gaming"], -1.2),
    ("Ada", "2020-12-08 19:45:14", 7, 0, ["Gaming"], 0.0),
    ("Ada", "2020-11-05 12:22:52", 9, 0, ["Unnützes Wissen"], -2.7),
    ("Ada", "2020-11-12 12:48:10", 16, 0, ["Unnützes Wissen"], 0.25),
    ("Bo", "2020-12-10 12:17:30", 8, 1, ["Wissen"], 3.2),
    ("Bo", "2020-12-10 12:14:30", 18, 1, ["Wissen"], 1.0),
    ("Cy", "2020-12-03 12:30:00", 11, 3, ["IT"], 0.0),
    ("Cy", "2020-12-03 12:30:00", 10, 3, ["IT"], 1.5),
    ("Di", "2020-12-07 17:00:42", 5, 1, ["IT"], -0.7),
    ("Bo", "2020-11-18 11:10:00", 17, 2, ["Politik", "Nice to know"], 1.8),
]

# Expected values for Ada, Bo, Cy and Di, in that order.
EXPECTED_METRICS = {
    "articles": [4, 3, 2, 1],
    "averageWords": [9.5, 43 / 3, 10.5, 5.0],
    "score": [70.0, 85.0, 100.0, 85.0],
    "daysPublished": [
        [("Tuesday", 2), ("Thursday", 2)],
        [("Wednesday", 1), ("Thursday", 2)],
        [("Thursday", 2)],
        [("Monday", 1)],
    ],
    "perWebsite": [{"herald": 4.0}, {"herald": 3.0}, {"herald": 2.0}, {"herald": 1.0}],
    "perDepartment": [
        [("Gaming", 2), ("Politik", 1), ("Unnützes Wissen", 2)],
        [("Nice to know", 1), ("Politik", 1), ("Wissen", 2)],
        [("IT", 2)],
        [("IT", 1)],
    ],
    "avgAmountOfSources": [0.5, 4 / 3, 3.0, 1.0],
    "lastTexts": [
        [("2020-11-05", 9), ("2020-11-12", 16), ("2020-12-08", 6), ("2020-12-08", 7)],
        [("2020-11-18", 17), ("2020-12-10", 18), ("2020-12-10", 8)],
        [("2020-12-03", 11), ("2020-12-03", 10)],
        [("2020-12-07", 5)],
    ],
    "sentimentPerDepartment": [
        [("Gaming", -0.6), ("Politik", -1.2), ("Unnützes Wissen", -1.225)],
        [("Nice to know", 1.8), ("Politik", 1.8), ("Wissen", 2.1)],
        [("IT", 0.75)],
        [("IT", -0.7)],
    ],
    "sentimentPerDay": [
        [("Tuesday", -0.6), ("Thursday", -1.225)],
        [("Wednesday", 1.8), ("Thursday", 2.1)],
        [("Thursday", 0.75)],
        [("Monday", -0.7)],
    ],
}


def collect_profiles(spark, rows: list[dict], **options) -> dict[str, dict]:
    """Build profiles and return them keyed by author, with arrays of structs as lists of tuples."""

    def convert_structs(value):
        return (
            [tuple(element.values()) for element in value]
            if isinstance(value, list)
            else value
        )

    profiles = collect_by_key(
        build_profiles(make_articles_df(spark, rows), **options), "_id"
    )
    return {
        name: {field: convert_structs(value) for field, value in profiles[name].items()}
        for name in sorted(profiles)
    }


@pytest.fixture(scope="module")
def newsroom(spark):
    rows = [
        make_article(
            author,
            timestamp,
            text=", ".join(["word"] * word_count),
            links=["link"] * link_count,
            department=departments,
            sentimens=sentiment,
        )
        for author, timestamp, word_count, link_count, departments, sentiment in SAMPLE_ARTICLES
    ]
    return collect_profiles(spark, rows)


@pytest.fixture(scope="module")
def odd_profiles(spark):
    return collect_records(
        build_profiles(make_articles_df(spark, make_edge_case_articles()))
    )


@pytest.mark.parametrize("metric", METRICS)
def test_metric_matches_expected_values(newsroom, metric):
    actual = [(name, profile[metric]) for name, profile in newsroom.items()]
    assert_same_rows(
        actual, list(zip(["Ada", "Bo", "Cy", "Di"], EXPECTED_METRICS[metric]))
    )


def test_counts_every_byline_entry_but_builds_no_profile_for_null_author(spark):
    rows = [
        make_article(["Ada", "Ada", None]),
        make_article(["ada", ""]),
        make_article([]),
        make_article(None),
    ]
    assert {
        name: row["articles"] for name, row in collect_profiles(spark, rows).items()
    } == {"": 1, "Ada": 2, "ada": 1}
    assert collect_sorted_tuples(
        metrics.count_articles(listings(make_articles_df(spark, rows)))
    )[0] == (None, 1)


def test_all_null_article_yields_profile_with_empty_arrays(spark):
    null_article = make_article(
        "Ada",
        None,
        text=None,
        news_site=None,
        links=None,
        department=None,
        sentimens=None,
    )
    array_metrics = (
        "daysPublished",
        "perDepartment",
        "lastTexts",
        "sentimentPerDepartment",
        "sentimentPerDay",
    )
    other_metrics = {
        "articles": 1,
        "averageWords": None,
        "score": 70.0,
        "perWebsite": {},
        "avgAmountOfSources": 0.0,
    }
    assert collect_profiles(spark, [null_article]) == {
        "Ada": {"_id": "Ada", **other_metrics, **{name: [] for name in array_metrics}}
    }


def test_empty_department_array_differs_from_null_department(spark):
    department_sentiments = [
        ([], 8.0),
        ([None], 2.0),
        (["Town", "Town"], 4.0),
        (["Town"], 1.0),
        (["Sport"], None),
    ]
    profile = collect_profiles(
        spark,
        [
            make_article("Ada", department=departments, sentimens=sentiment)
            for departments, sentiment in department_sentiments
        ],
    )["Ada"]
    assert profile["perDepartment"] == [(None, 1), ("Sport", 1), ("Town", 3)]
    assert profile["sentimentPerDepartment"] == [
        (None, 2.0),
        ("Sport", None),
        ("Town", 3.0),
    ]


def test_missing_publication_time_falls_back_to_crawl_time(spark):
    sunday = parse_utc("2024-03-10 23:59:59")
    rows = [
        make_article("Ada", "2024-03-04 00:00", crawl_time=sunday),
        make_article("Ada", None, crawl_time=sunday),
    ]
    profile = collect_profiles(spark, [*rows, make_article("Ada", None)])["Ada"]
    assert (profile["articles"], profile["daysPublished"]) == (
        3,
        [("Monday", 1), ("Sunday", 1)],
    )


@pytest.mark.parametrize(
    ("last_n", "lengths"), [(0, []), (1, [3]), (3, [2, 3, 3]), (5000, [1, 2, 3, 3])]
)
def test_last_texts_breaks_ties_by_id_and_keeps_duplicate_byline_entries(
    spark, last_n, lengths
):
    rows = [
        make_article("Ada", text="a"),
        make_article("Ada", text="a b"),
        make_article(["Ada", "Ada"], text="a b c"),
    ][::-1]
    assert [
        word_count
        for _, word_count in collect_profiles(spark, rows, last_n=last_n)["Ada"][
            "lastTexts"
        ]
    ] == lengths
    last_texts_df = metrics.last_texts(listings(make_articles_df(spark, rows)), last_n)
    assert collect_sorted_tuples(last_texts_df, "position", "words") == list(
        enumerate(lengths, 1)
    )


def test_null_author_affects_score_threshold(spark):
    rows = [
        make_article([None] * 30),
        make_article(["Ada"] * 20),
        make_article(["Bo"] * 12),
    ]
    assert {
        name: row["score"] for name, row in collect_profiles(spark, rows).items()
    } == {"Ada": 80.0, "Bo": 60.0}


@pytest.mark.parametrize("metric", METRICS)
def test_metric_is_independent_of_other_selected_metrics(spark, odd_profiles, metric):
    single_metric_df = build_profiles(
        make_articles_df(spark, make_edge_case_articles()), [metric]
    )
    assert_same_rows(
        single_metric_df,
        [{"_id": row["_id"], metric: row[metric]} for row in odd_profiles],
    )


def test_rejects_unknown_metric(spark):
    with pytest.raises(ValueError, match="averageword"):
        build_profiles(make_articles_df(spark, []), ["averageword"])
