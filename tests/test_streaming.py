"""Tests that restart each streaming job after a mid-write failure, using late and duplicate records."""

import json
from datetime import date

import pytest

from bylines import build_profiles
from bylines.sources.schema import ARTICLE_SCHEMA, BYLINE_COLUMN, CHANGE_SCHEMA
from bylines.state.stores import MetricStore, ProfileStore
from bylines.streaming import alerts, ingest, profiles, windows
from bylines.streaming.runner import replay, start, read_parquet_stream
from tests.odd_tables import to_export_document, make_edge_case_articles
from tests.support import (
    make_article,
    make_articles_df,
    assert_same_rows,
    parse_utc,
    make_change,
    make_df,
    collect_sorted_tuples,
    write_parquet_file,
)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def run_with_a_stop(spark, tmp_path, stopped_at_write):
    """Return a function that writes input files, fails a job at its n-th write, then reruns it to completion."""

    def run(
        start_job, schema: str, batches: list[list[dict]], failing_write: int
    ) -> None:
        for i, rows in enumerate(batches):
            write_parquet_file(tmp_path / "inbox" / f"{i}.parquet", rows, schema)
        stream_df = read_parquet_stream(
            spark, str(tmp_path / "inbox"), schema, files_per_batch=1
        )
        with stopped_at_write(failing_write):
            start_job(stream_df).awaitTermination()
        start_job(stream_df).awaitTermination()

    return run


def test_streaming_profiles_match_batch_job(spark, folder, run_with_a_stop):
    rows = make_edge_case_articles()
    batches = [rows[160:], rows[:100], rows[100:160]]
    run_with_a_stop(
        lambda stream_df: profiles.start_profiles(stream_df, folder),
        ARTICLE_SCHEMA,
        batches,
        failing_write=4,
    )
    assert_same_rows(
        ProfileStore(spark, folder).read(),
        build_profiles(make_articles_df(spark, rows)),
    )


def test_out_of_order_change_does_not_overwrite_newer_change(
    spark, folder, run_with_a_stop
):
    unchanged = make_article("Ada", "2024-01-01")
    updated = make_article("Ada", "2024-06-01")
    deleted = make_article("Bo")
    inserted_then_deleted = make_article("Cy")
    initial_df = make_articles_df(spark, [unchanged, updated, deleted])
    update_event = make_change(7, "replace", updated | {BYLINE_COLUMN: ["Di"]})
    batches = [
        [
            update_event,
            make_change(8, "delete", deleted),
            make_change(9, "delete", inserted_then_deleted),
        ],
        [
            update_event,
            make_change(1, "insert", inserted_then_deleted),
            make_change(2, "replace", deleted),
            make_change(3, "replace", updated),
        ],
    ]
    run_with_a_stop(
        lambda stream_df: profiles.start_change_metrics(stream_df, initial_df, folder),
        CHANGE_SCHEMA,
        batches,
        4,
    )
    assert collect_sorted_tuples(
        MetricStore(spark, folder).read(), "author", "articles", "last_time"
    ) == [
        ("Ada", 1, parse_utc("2024-01-01")),
        ("Di", 1, parse_utc("2024-06-01")),
    ]


def test_late_article_updates_its_daily_window(spark, folder, run_with_a_stop):
    batches = [
        [
            make_article(None, "2020-01-01 23:59", sentimens=1.0),
            make_article("Ada", "2024-06-01"),
            make_article("Ada", None),
        ],
        [
            make_article(
                "Ada", "2020-01-01 00:00", sentimens=4.0, department=["Town", "Town"]
            )
        ],
        [make_article("Ada", "2020-01-01 12:00", sentimens=None)],
    ]
    run_with_a_stop(
        lambda stream_df: windows.start_department_days(stream_df, folder),
        ARTICLE_SCHEMA,
        batches,
        2,
    )
    assert collect_sorted_tuples(
        windows.get_department_days_table(spark, folder).read()
    ) == [
        (date(2020, 1, 1), "Town", 4, 3.0),
        (date(2024, 6, 1), "Town", 1, 0.0),
    ]


def test_listing_is_counted_in_four_sliding_windows_starting_on_mondays(
    spark, folder, run_with_a_stop
):
    batches = [
        [make_article("Ada", "2024-03-25 00:00", links=["a", "b"])],
        [make_article(["Ada", None], "2024-03-24 23:59:59")],
    ]
    run_with_a_stop(
        lambda stream_df: windows.start_activity_periods(stream_df, folder),
        ARTICLE_SCHEMA,
        batches,
        2,
    )
    assert collect_sorted_tuples(
        windows.get_activity_periods_table(spark, folder).read(),
        "period_start",
        "articles",
        "penalty",
    ) == [
        (parse_utc("2024-02-26"), 1, 30),
        *((parse_utc(f"2024-03-{day:02}"), 2, 15) for day in (4, 11, 18)),
        (parse_utc("2024-03-25"), 1, 0),
    ]


def test_late_article_merges_two_bursts(spark, folder, run_with_a_stop):
    times_by_batch = [
        ["09:30", "10:00", "12:00", "12:00", "13:00:00.000001"],
        ["11:00"],
    ]
    batches = [
        [make_article(["Wire", "Wire"], f"2024-03-04 {time}") for time in times]
        for times in times_by_batch
    ]
    run_with_a_stop(
        lambda stream_df: windows.start_bursts(stream_df, folder),
        ARTICLE_SCHEMA,
        batches,
        failing_write=2,
    )
    assert collect_sorted_tuples(windows.read_bursts(spark, folder)) == [
        ("Wire", parse_utc("2024-03-04 09:30"), parse_utc("2024-03-04 12:00"), 5)
    ]


def test_alerts_are_emitted_exactly_once(spark, folder, run_with_a_stop):
    scores_df = make_df(
        spark, [("Low", 75.0), ("High", 80.0)], "author string, score double"
    )
    insert_event = make_change(
        5, "insert", make_article(["Low", "Low", "High", "New", None])
    )
    batches = [
        [insert_event, insert_event],
        [insert_event, make_change(2, "insert", make_article("Low"))],
        [make_change(9, "replace", make_article("Low"))],
    ]
    run_with_a_stop(
        lambda stream_df: alerts.start_alerts(stream_df, scores_df, folder),
        CHANGE_SCHEMA,
        batches,
        failing_write=3,
    )
    alerts_df = alerts.get_alerts_table(spark, folder).read()
    assert collect_sorted_tuples(alerts_df, "change_id", "author", "score") == [
        (2, "Low", 75.0),
        (5, "Low", 75.0),
        (5, "New", None),
    ]


def test_export_lines_are_ingested_exactly_once(
    spark, tmp_path, folder, stopped_at_write
):
    # The malformed lines are synthetic test data.
    valid_line = json.dumps(to_export_document(make_article("Ada", "2024-03-04")))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.json").write_text(
        f"{valid_line}\n{valid_line[:-5]}\n{valid_line}\n"
    )
    (input_dir / "b.json").write_text("not a document\n")
    lines_df = ingest.read_export_stream(spark, str(input_dir), files_per_batch=1)
    with stopped_at_write(2):
        ingest.start_ingest(lines_df, folder).awaitTermination()
    ingest.start_ingest(lines_df, folder).awaitTermination()

    expected_summary = [
        ("a.json", 2, 1, 1, parse_utc("2024-03-04")),
        ("b.json", 0, 1, 0, None),
    ]
    assert (
        collect_sorted_tuples(ingest.summarize_ingested_files(spark, folder))
        == expected_summary
    )
    assert collect_sorted_tuples(
        ingest.get_quarantine_table(spark, folder).read(), "raw_json"
    ) == [("not a document",), (valid_line[:-5],)]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_delivers_all_rows_in_multiple_batches(spark, tmp_path, folder, files):
    spark.range(60, numPartitions=files).write.parquet(str(tmp_path / "table"))
    batches = []
    stream_df = replay(spark, str(tmp_path / "table"), "id bigint", batches=3)
    start(
        stream_df,
        folder,
        lambda batch_df, _: batches.append([row.id for row in batch_df.collect()]),
    ).awaitTermination()
    assert (len(batches), sorted(sum(batches, []))) == (3, list(range(60)))


def test_replay_of_large_table_limits_bytes_per_batch(
    spark, tmp_path, folder, monkeypatch
):
    monkeypatch.setattr("bylines.streaming.runner.REPLAY_BYTES_PER_CORE", 1)
    spark.range(60, numPartitions=6).write.parquet(str(tmp_path / "table"))
    batch_sizes = []
    stream_df = replay(spark, str(tmp_path / "table"), "id bigint", batches=3)
    start(
        stream_df, folder, lambda batch_df, _: batch_sizes.append(batch_df.count())
    ).awaitTermination()
    assert batch_sizes == [10] * 6


def test_aggregations_default_to_rocksdb_state_store(spark, tmp_path, folder, setting):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    setting(provider_key, "")
    spark.conf.unset(provider_key)
    write_parquet_file(tmp_path / "arrived" / "1.parquet", [make_article("Ada")])
    query = windows.start_department_days(
        read_parquet_stream(spark, str(tmp_path / "arrived"), ARTICLE_SCHEMA, 1), folder
    )
    query.awaitTermination()
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get(provider_key, None) is None
