"""Incrementally refreshed profiles must match a full recompute for any change feed and any point of failure."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import lit

from bylines import ProfileRefresh, build_profiles
from bylines.state.ledger import ArticleLedger
from bylines.state.tallies import SPARE_ARTICLES
from tests.odd_tables import make_edge_case_articles, make_edge_case_changes
from tests.support import (
    applied,
    make_article,
    make_articles_df,
    assert_same_rows,
    make_change,
    make_changes_df,
    names_of,
    make_df,
    collect_sorted_tuples,
)


def initialize_refresh(spark, state_dir, articles: list[dict]) -> ProfileRefresh:
    refresh = ProfileRefresh(spark, str(state_dir))
    refresh.start(make_articles_df(spark, articles))
    return refresh


def assert_matches_full_run(
    spark, refresh: ProfileRefresh, articles: list[dict], changes: list[dict]
) -> None:
    assert_same_rows(
        refresh.profiles(),
        build_profiles(make_articles_df(spark, applied(articles, changes))),
    )


def test_daily_refresh_with_overlapping_feed_matches_full_run(spark, tmp_path):
    articles = make_edge_case_articles()
    changes = make_edge_case_changes(count=150, days=3)
    initialize_refresh(spark, tmp_path, articles)
    for day in (1, 2, 3):
        changes_to_date = [
            change for change in changes if change["received_at"].day <= day
        ]
        refresh = ProfileRefresh(spark, str(tmp_path))
        assert refresh.catch_up(make_changes_df(spark, changes_to_date)) == [
            date(2025, 1, day)
        ]
        assert_matches_full_run(spark, refresh, articles, changes_to_date)
    assert refresh.catch_up(make_changes_df(spark, changes)) == []


def test_last_texts_match_full_run_when_latest_articles_change_daily(spark, tmp_path):
    rng = random.Random(1)

    def make_random_article(author: str, **fields) -> dict:
        time = f"2024-03-{rng.randint(1, 9):02}"
        text = "word " * rng.randint(1, 99)
        return make_article(
            [author] * rng.choice([1, 1, 1, 2]),
            time,
            text=text,
            sentimens=rng.random(),
            **fields,
        )

    # Each author is an independent random trial.
    authors = [f"Writer {i}" for i in range(150)]
    articles = [
        make_random_article(author)
        for author in authors
        for _ in range(rng.randint(1, 25))
    ]
    changes = []
    refresh = initialize_refresh(spark, tmp_path, articles)
    for day in ("2025-01-01", "2025-01-02", "2025-01-03"):
        newest_first = sorted(
            applied(articles, changes),
            key=lambda row: row["published_time"],
            reverse=True,
        )
        for author in authors:
            for row in [row for row in newest_first if author in names_of(row)][
                : rng.randint(0, 8)
            ]:
                op = rng.choice(["delete", "delete", "replace"])
                changes.append(
                    make_change(
                        len(changes),
                        op,
                        make_random_article(author, _id=row["_id"]),
                        day,
                    )
                )
            for _ in range(rng.randint(0, 2)):
                changes.append(
                    make_change(
                        len(changes), "insert", make_random_article(author), day
                    )
                )
        refresh.catch_up(make_changes_df(spark, changes))
        assert_matches_full_run(spark, refresh, articles, changes)


@pytest.mark.parametrize("write", [1, 2, 3])
def test_restart_after_any_failed_write_applies_changes_exactly_once(
    spark, tmp_path, stopped_at_write, write
):
    articles = [
        make_article(["Ada"] * 30),
        make_article(["Bo"] * 14),
        make_article(["Cy"] * 12),
        make_article("Di"),
    ]
    changes = [
        make_change(1, "delete", articles[3]),
        make_change(2, "insert", make_article(["Cy"] * 4)),
    ]
    refresh = initialize_refresh(spark, tmp_path, articles)
    with stopped_at_write(write):
        refresh.catch_up(make_changes_df(spark, changes))

    resumed = ProfileRefresh(spark, str(tmp_path))
    resumed.catch_up(make_changes_df(spark, changes))
    assert_matches_full_run(spark, resumed, articles, changes)


def test_unchanged_authors_are_rescored_when_threshold_crosses_their_article_count(
    spark, tmp_path
):
    refresh = initialize_refresh(
        spark,
        tmp_path,
        [
            make_article(["Wire"] * 90),
            make_article(["Ada"] * 20),
            make_article(["Bo"] * 12),
        ],
    )
    assert ("Ada", 80.0) in collect_sorted_tuples(refresh.profiles(), "_id", "score")
    refresh.catch_up(
        make_changes_df(spark, [make_change(1, "insert", make_article(["Bo"] * 30))])
    )
    assert ("Ada", 60.0) in collect_sorted_tuples(refresh.profiles(), "_id", "score")


def test_non_invertible_aggregates_are_recomputed_after_deletes(spark, tmp_path):
    text_articles = [
        make_article("Ada", f"2024-03-{day:02}", text="word " * day)
        for day in range(1, 25)
    ]
    sentiment_articles = [
        make_article("Bo", sentimens=sentiment)
        for sentiment in (0.1, 1e300, float("nan"))
    ]
    deleted = [*text_articles[-SPARE_ARTICLES - 3 :], *sentiment_articles[1:]]
    changes = [
        make_change(change_id, "delete", row) for change_id, row in enumerate(deleted)
    ]
    changes.append(make_change(99, "insert", make_article("Ada", "2020-01-01")))

    refresh = initialize_refresh(spark, tmp_path, text_articles + sentiment_articles)
    refresh.catch_up(make_changes_df(spark, changes))
    assert_matches_full_run(spark, refresh, text_articles + sentiment_articles, changes)


def test_small_batch_skips_unaffected_ledger_files(
    spark, tmp_path, setting, monkeypatch
):
    monkeypatch.setattr("bylines.sources.tables.INDEX_ABOVE_BYTES", 0)
    setting("spark.sql.files.maxRecordsPerFile", 20)
    articles = [make_article(f"Writer {i % 90}", sentimens=i / 4) for i in range(200)]
    changes = [
        make_change(1, "delete", articles[50]),
        make_change(2, "insert", make_article(["Writer 7", "New", None])),
    ]
    refresh = initialize_refresh(spark, tmp_path, articles)

    ledger = ArticleLedger(spark, str(tmp_path / "ledger"))
    assert len(ledger.listings().inputFiles()) == 10
    assert (
        len(ledger.revisions(make_changes_df(spark, changes), lit(0)).inputFiles()) == 2
    )
    refresh.catch_up(make_changes_df(spark, changes))
    assert_matches_full_run(spark, refresh, articles, changes)


def test_recomputing_author_reads_only_their_ledger_files(
    spark, tmp_path, setting, monkeypatch
):
    monkeypatch.setattr("bylines.sources.tables.INDEX_ABOVE_BYTES", 0)
    monkeypatch.setattr("bylines.state.ledger.REGISTER_EVERY", 2)
    setting("spark.sql.files.maxRecordsPerFile", 10)
    author_articles = [
        make_article("Mia", f"2024-03-{day:02}", text="word " * day)
        for day in range(1, 31)
    ]
    articles = author_articles + [
        make_article(author) for author in ["Ada", None, "Zoe"] * 30
    ]
    changes = [
        make_change(
            day, "insert", make_article("Mia", f"2023-01-0{day}"), f"2025-01-0{day}"
        )
        for day in (1, 2, 3)
    ]
    changes += [
        make_change(10 + i, "delete", row, "2025-01-03")
        for i, row in enumerate(author_articles[-SPARE_ARTICLES - 3 :])
    ]
    refresh = initialize_refresh(spark, tmp_path, articles)
    refresh.catch_up(make_changes_df(spark, changes))
    assert_matches_full_run(spark, refresh, articles, changes)

    listings_df = ArticleLedger(spark, str(tmp_path / "ledger")).listings(
        make_df(spark, [("Mia",)], "author string")
    )
    assert (
        sum(
            "/snapshots/" in file
            for file in listings_df.inputFiles()
            if "/register/" not in file
        )
        == 4
    )
