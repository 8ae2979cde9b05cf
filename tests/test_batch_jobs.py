"""Tests for pre-run validation and the monthly backfill."""

from datetime import date

from bylines.plans.backfill import backfill_months
from bylines.plans.validation import check_sources, split_articles
from bylines.sources.schema import ARTICLE_SCHEMA, BYLINE_COLUMN
from tests.support import (
    make_article,
    make_articles_df,
    assert_same_rows,
    parse_utc,
    collect_sorted_tuples,
    write_parquet_file,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def test_validation_continues_after_invalid_source(spark, tmp_path, caplog):
    mistyped_schema = ARTICLE_SCHEMA.replace("sentimens double", "sentimens string")
    sources = {
        "absent": str(tmp_path / "absent.parquet"),
        "empty": write_parquet_file(tmp_path / "empty.parquet", []),
        "mistyped": write_parquet_file(
            tmp_path / "mistyped.parquet",
            [make_article("Ada", sentimens="1")],
            mistyped_schema,
        ),
        "sound": write_parquet_file(
            tmp_path / "sound.parquet",
            [make_article("Ada"), make_article("Bo", sentimens=None)],
        ),
    }
    report_df = (
        check_sources(spark, sources)
        .filter("column_name = 'sentimens'")
        .drop("column_name")
    )
    assert collect_sorted_tuples(report_df) == [
        ("absent", "missing", 0, None, False),
        ("empty", "ok", 0, 0, False),
        ("mistyped", "wrong_type", 1, None, False),
        ("sound", "ok", 2, 1, True),
    ]
    assert "EmptySourceError" in caplog.text and "SchemaError" in caplog.text


def test_split_accepts_or_quarantines_each_article_idempotently(spark, tmp_path):
    valid_rows = [
        make_article("Ada", title="kept"),
        make_article([], text="", news_site=None, links=[None], published_time=None),
    ]
    null_row = make_article(
        None, None, text=None, links=None, department=None, sentimens=None
    )
    articles_df = make_articles_df(
        spark, [*valid_rows, null_row, make_article("Bo", sentimens=None)]
    )
    for _ in range(2):
        quarantine_df = split_articles(
            articles_df, str(tmp_path / "accepted"), str(tmp_path / "quarantine")
        )

    assert_same_rows(
        spark.read.parquet(str(tmp_path / "accepted")),
        make_articles_df(spark, valid_rows),
    )
    reasons = [
        reasons for _, reasons in collect_sorted_tuples(quarantine_df, "_id", "reasons")
    ]
    assert reasons == [
        [BYLINE_COLUMN, "text", "time", "links", "department", "sentimens"],
        ["sentimens"],
    ]


def test_backfills_months_incrementally(spark, tmp_path):
    rows = [
        make_article("Ada", None),
        make_article("Ada", "2024-01-31 23:59:59", crawl_time=parse_utc("2024-03-01")),
        make_article("Ada", None, crawl_time=parse_utc("2024-02-01")),
    ]
    articles_df = make_articles_df(spark, rows)
    target = str(tmp_path / "months")
    assert collect_sorted_tuples(
        backfill_months(articles_df, target, first=FEBRUARY), "month"
    ) == [(FEBRUARY,)]
    for _ in range(2):
        backfilled_df = backfill_months(articles_df, target, last=date(2024, 1, 15))
        assert collect_sorted_tuples(backfilled_df, "month", "articles") == [
            (None, 1),
            (JANUARY, 1),
            (FEBRUARY, 1),
        ]


def test_backfill_overwrites_only_partitions_in_range(spark, tmp_path):
    target = tmp_path / "months"
    initial_rows = [make_article("Ada", f"2024-0{month}-10") for month in (1, 2, 3)]
    backfill_months(make_articles_df(spark, initial_rows), str(target))
    january_files = sorted((target / f"month={JANUARY}").iterdir())

    updated_rows = [make_article("Bo", "2024-01-10"), make_article("Bo", "2024-02-10")]
    backfilled_df = backfill_months(
        make_articles_df(spark, updated_rows), str(target), FEBRUARY, MARCH
    )
    assert collect_sorted_tuples(backfilled_df, "month", "author") == [
        (JANUARY, "Ada"),
        (FEBRUARY, "Bo"),
    ]
    assert sorted((target / f"month={JANUARY}").iterdir()) == january_files
