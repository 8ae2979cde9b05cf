import pytest

from bylines.operators import scoring
from tests.support import make_df, collect_sorted_tuples

TOTALS_SCHEMA = "author string, articles bigint, avg_sources double"
SCORES_SCHEMA = "author string, score double"


def test_applies_source_then_volume_adjustment(spark):
    # (article count, average sources, initial score, source-adjusted score, final score). The threshold is 16.
    cases = {
        "capped": (30, 2.5, 100.0, 100.0, 100.0),
        "raised": (20, 0.5, 100.0, 70.0, 80.0),
        "lowered": (12, 1.0, 100.0, 85.0, 75.0),
        "level": (16, 0.99, 20.0, -10.0, -10.0),
        "floored": (3, 2.0, 5.0, 5.0, 0.0),
        "above the cap": (3, 2.0, 130.0, 130.0, 120.0),
        "below the floor": (30, 0.0, 0.0, -30.0, -20.0),
        "unscored": (3, 0.0, None, None, None),
    }
    totals_df = make_df(
        spark, [(author, *row[:2]) for author, row in cases.items()], TOTALS_SCHEMA
    )
    initial_scores_df = make_df(
        spark, [(author, row[2]) for author, row in cases.items()], SCORES_SCHEMA
    )
    final_scores_df = scoring.adjust_by_volume(
        scoring.adjust_by_sources(initial_scores_df, totals_df), totals_df
    )
    expected = sorted((author, *row[3:], 16.0) for author, row in cases.items())
    assert (
        collect_sorted_tuples(
            final_scores_df, "author", "start_score", "score", "threshold"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("counts", "threshold"),
    [
        ([3, 10], None),
        ([3, 50], None),
        ([50, 50, 10], None),
        ([50, 50, 11, 11, 14, 10], 12.0),
    ],
)
def test_threshold_excludes_authors_with_low_or_maximum_article_count(
    spark, counts, threshold
):
    totals_df = make_df(
        spark, [(str(i), count, 1.5) for i, count in enumerate(counts)], TOTALS_SCHEMA
    )
    actual = collect_sorted_tuples(
        scoring.score_authors(totals_df), "threshold", "score"
    )
    assert set(actual) == (
        {(threshold, 75.0), (threshold, 95.0)} if threshold else {(None, 85.0)}
    )


def test_source_adjustment_deduplicates_scores_and_uses_null_safe_join(spark):
    totals_df = make_df(
        spark, [("Ada", 1, 0.0), (None, 1, 1.0), ("Unscored", 1, 0.0)], TOTALS_SCHEMA
    )
    initial_scores_df = make_df(
        spark,
        [("Ada", 50.0), ("Ada", 50.0), ("Ada", 40.0), (None, 20.0), ("Unlisted", 1.0)],
        SCORES_SCHEMA,
    )
    adjusted_df = scoring.adjust_by_sources(initial_scores_df, totals_df)
    assert collect_sorted_tuples(adjusted_df, "author", "score") == [
        (None, 5.0),
        ("Ada", 10.0),
        ("Ada", 20.0),
    ]


def test_default_score_is_100_for_every_row(spark):
    authors_df = make_df(spark, [("Ada",), ("Ada",)], "author string")
    assert collect_sorted_tuples(scoring.default_scores(authors_df)) == [
        ("Ada", 100.0),
        ("Ada", 100.0),
    ]
