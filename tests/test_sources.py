"""Tests for reading, validating and writing collections."""

import json
from datetime import datetime
from unittest.mock import patch

import pytest

from bylines import (
    DOCUMENTED_INPUT,
    DOCUMENTED_OUTPUT,
    DocumentCollection,
    EmptySourceError,
    Location,
    OverlapError,
    SchemaError,
    as_articles,
    build_profiles,
    mongodb_collection,
    read_articles,
    run_profile_job,
    save_profiles,
)
from bylines.plans.backfill import backfill_months
from bylines.plans.profile_job import run_export_job
from bylines.plans.validation import split_articles
from bylines.reports.sketches import write_source_sketches
from bylines.sources.readers import open_collection
from bylines.sources.schema import ARTICLE_SCHEMA, REQUIRED_COLUMNS
from tests.odd_tables import make_edge_case_articles
from tests.support import (
    make_article,
    make_articles_df,
    assert_same_rows,
    parse_utc,
    make_df,
    collect_sorted_tuples,
    write_parquet_file,
)

TARGET_SCHEMA = "_id string, score double, bio string"
UPDATE_SCHEMA = "_id string, articles int, score double"


@pytest.mark.parametrize("name", REQUIRED_COLUMNS)
def test_missing_required_column_raises_schema_error(spark, name):
    with pytest.raises(SchemaError, match=f"{name} is missing"):
        as_articles(make_articles_df(spark, []).drop(name))


def test_schema_error_reports_all_missing_and_mistyped_columns(spark):
    invalid_df = (
        make_articles_df(spark, [])
        .drop("text", "links")
        .withColumnRenamed("title", "links")
    )
    with pytest.raises(SchemaError) as exc_info:
        as_articles(invalid_df)
    assert (exc_info.value.missing, exc_info.value.mistyped) == (
        ["text"],
        {"links": "string"},
    )


def test_documented_schema_requires_column_mapping(spark):
    current_df = make_articles_df(spark, [make_article("Ada", sentimens=2.0)])
    archive_df = current_df.drop("department").withColumnRenamed(
        "sentimens", "sentiments"
    )
    with pytest.raises(
        SchemaError, match="department is missing, sentimens is missing"
    ):
        as_articles(archive_df)
    assert collect_sorted_tuples(
        as_articles(archive_df, DOCUMENTED_INPUT), "sentimens", "department"
    ) == [(2.0, None)]


def test_timestamp_ntz_is_read_as_utc(spark, tmp_path):
    schema = ARTICLE_SCHEMA.replace("timestamp", "timestamp_ntz")
    source = write_parquet_file(
        tmp_path / "articles.parquet", [make_article("Ada", "2024-03-03 23:30")], schema
    )
    assert collect_sorted_tuples(read_articles(spark, source), "published_time") == [
        (parse_utc("2024-03-03 23:30"),)
    ]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_round_trip_preserves_articles(spark, tmp_path, file_format):
    rows = make_edge_case_articles()
    if file_format == "orc":
        # ORC cannot distinguish the last second of 1969 from the first second of 1970.
        rows = [
            row
            for row in rows
            if parse_utc("1969-12-31 23:59:59.5") not in row.values()
        ]
    articles_df = make_articles_df(spark, rows).select("_id", *REQUIRED_COLUMNS)
    location = Location(str(tmp_path / "articles"), file_format)
    location.write(
        articles_df,
        "error",
        timeZone="UTC",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    )
    assert_same_rows(read_articles(spark, location), articles_df)


def test_profile_job_builds_same_profiles_from_json_lines(spark, tmp_path):
    rows = make_edge_case_articles()
    source = tmp_path / "articles.json"
    source.write_text(
        "\n".join(json.dumps(row, default=datetime.isoformat) for row in rows)
    )
    profiles_df = run_profile_job(
        spark, Location(str(source), "json"), str(tmp_path / "profiles")
    )
    assert_same_rows(profiles_df, build_profiles(make_articles_df(spark, rows)))


def test_field_absent_from_all_json_lines_raises_schema_error(spark, tmp_path):
    (tmp_path / "articles.json").write_text(
        json.dumps({column: None for column in REQUIRED_COLUMNS if column != "links"})
    )
    with pytest.raises(SchemaError, match="collection: links is missing$"):
        read_articles(spark, Location(str(tmp_path), "json"))


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_empty_directory_raises_empty_source_error(spark, tmp_path, file_format):
    with pytest.raises(EmptySourceError):
        read_articles(spark, Location(str(tmp_path), file_format))


def test_profile_job_overwrites_target_only_when_source_is_valid(spark, tmp_path):
    target = str(tmp_path / "profiles")
    save_profiles(make_df(spark, [("Gone", 1, 1.0)], UPDATE_SCHEMA), target)
    source = write_parquet_file(tmp_path / "articles.parquet", [make_article("Ada")])
    profiles_df = run_profile_job(
        spark,
        source,
        target,
        metrics=["score", "articles"],
        output_names=DOCUMENTED_OUTPUT,
    )
    assert profiles_df.columns == ["_id", "amountOfArticles", "score"]

    with pytest.raises(EmptySourceError):
        run_profile_job(
            spark, write_parquet_file(tmp_path / "empty.parquet", []), target
        )
    with pytest.raises(SchemaError):
        run_profile_job(
            spark,
            write_parquet_file(
                tmp_path / "other.parquet", [{"_id": "Bo"}], TARGET_SCHEMA
            ),
            target,
        )
    assert collect_sorted_tuples(spark.read.parquet(target)) == [("Ada", 1, 70.0)]


def test_profile_job_rejects_target_containing_source(spark, tmp_path):
    source = tmp_path / "crawl" / "articles.parquet"
    with pytest.raises(ValueError, match="would delete"):
        run_profile_job(
            spark,
            write_parquet_file(source, [make_article("Ada")]),
            f"file://{tmp_path}/",
        )
    assert source.exists()


def test_table_write_modes(spark, tmp_path):
    target = str(tmp_path / "profiles")
    updates_df = make_df(spark, [("Ada", 1, 70.0)], UPDATE_SCHEMA)
    counts = [
        save_profiles(updates_df, target, mode).count()
        for mode in ("error", "append", "ignore", "overwrite")
    ]
    assert counts == [1, 2, 2, 1]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        save_profiles(updates_df, target, "error")
    with pytest.raises(ValueError, match="unknown write mode"):
        save_profiles(updates_df, target, "merge")


def test_write_modes_can_be_mixed_on_same_parquet_table(spark, tmp_path):
    target = str(tmp_path / "profiles")
    writes = [
        ("overwrite", "Ada"),
        ("upsert", "Bo"),
        ("append", "Cy"),
        ("upsert", "Cy"),
        ("replace", "Bo"),
    ]
    for article_count, (mode, author) in enumerate(writes, 1):
        save_profiles(
            make_df(spark, [(author, article_count, 70.0)], UPDATE_SCHEMA), target, mode
        )
    assert collect_sorted_tuples(spark.read.parquet(target), "_id", "articles") == [
        ("Ada", 1),
        ("Bo", 5),
        ("Cy", 4),
    ]
    assert [entry.name for entry in tmp_path.iterdir()] == ["profiles"]


@pytest.mark.parametrize(("mode", "bio"), [("upsert", "about Ada"), ("replace", None)])
def test_document_writes_are_idempotent_and_recover_from_failure(
    spark, tmp_path, mode, bio
):
    target = str(tmp_path / "documents")
    existing_rows = [("Ada", 5.0, "about Ada"), ("Cy", 6.0, "about Cy")]
    DocumentCollection(spark, target).start_from(
        make_df(spark, existing_rows, TARGET_SCHEMA)
    )
    updates_df = make_df(spark, [("Ada", 2, None), ("Bo", 1, 70.0)], UPDATE_SCHEMA)
    expected = [
        ("Ada", 2, None, bio),
        ("Bo", 1, 70.0, None),
        ("Cy", None, 6.0, "about Cy"),
    ]

    failing_df = updates_df.repartition(2).filter(
        "assert_true(spark_partition_id() < 0, 'stopped while merging') IS NULL"
    )
    with pytest.raises(Exception, match="stopped while merging"):
        save_profiles(failing_df, target, mode)
    assert collect_sorted_tuples(spark.read.parquet(target)) == existing_rows

    def fail_during_copy(_, staged_df):
        staged_df.limit(1).write.mode("overwrite").parquet(target)
        raise InterruptedError

    with patch.object(
        DocumentCollection, "_copy_over", fail_during_copy
    ), pytest.raises(InterruptedError):
        save_profiles(updates_df, target, mode)
    assert collect_sorted_tuples(DocumentCollection(spark, target).read()) == expected

    for _ in range(2):
        assert (
            collect_sorted_tuples(save_profiles(updates_df, target, mode))
            == collect_sorted_tuples(spark.read.parquet(target))
            == expected
        )


@pytest.mark.parametrize(
    "job",
    [
        lambda df, source_path, other_path: split_articles(df, source_path, other_path),
        lambda df, source_path, other_path: split_articles(df, other_path, source_path),
        lambda df, source_path, other_path: split_articles(
            df, other_path, f"{other_path}/quarantine"
        ),
        lambda df, source_path, other_path: run_export_job(df, source_path, other_path),
        lambda df, source_path, other_path: run_export_job(df, other_path, source_path),
        lambda df, source_path, other_path: write_source_sketches(df, source_path),
        lambda df, source_path, other_path: backfill_months(df, source_path),
        lambda df, source_path, other_path: run_profile_job(
            df.sparkSession, source_path, f"{source_path}/profiles", "upsert"
        ),
    ],
)
def test_jobs_reject_target_overlapping_source_or_other_target(spark, tmp_path, job):
    source_dir = tmp_path / "the crawl"
    symlink = tmp_path / "link"
    write_parquet_file(source_dir / "part.parquet", [make_article("Ada")])
    symlink.symlink_to(source_dir)
    with pytest.raises(OverlapError):
        job(spark.read.parquet(str(source_dir)), str(symlink), str(tmp_path / "other"))
    assert [entry.name for entry in source_dir.iterdir()] == ["part.parquet"] and not (
        tmp_path / "other"
    ).exists()


@pytest.mark.parametrize(
    ("mode", "operation"), [("upsert", "update"), ("replace", "replace")]
)
def test_document_write_modes_are_passed_to_mongodb_connector(spark, mode, operation):
    target = mongodb_collection("db.example", "news", "profiles")
    updates_df = make_df(spark, [], UPDATE_SCHEMA)
    assert (
        target.options["connection.uri"]
        == "mongodb://db.example:27017/?readPreference=secondaryPreferred"
    )
    with patch.object(Location, "write") as mock_write, patch.object(Location, "read"):
        save_profiles(updates_df, target, mode)
    mock_write.assert_called_once_with(
        updates_df, "append", operationType=operation, upsertDocument="true"
    )


def test_declared_schema_is_passed_to_mongodb_connector(spark):
    inferred_df = make_df(spark, [], "_id string, sentiments int, title string")
    with patch.object(Location, "read", return_value=inferred_df) as mock_read:
        open_collection(
            spark,
            mongodb_collection("db.example", "news", "articles"),
            DOCUMENTED_INPUT,
        )
    assert (
        mock_read.call_args.args[1].simpleString()
        == "struct<_id:string,sentiments:double,title:string>"
    )
