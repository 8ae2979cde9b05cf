import json
import re
from pathlib import Path

import pytest

from bylines import DocumentCollection
from bylines.catalog import QUERIES
from bylines.cli import main
from bylines.sources.schema import CHANGE_SCHEMA
from bylines.streaming.alerts import get_alerts_table
from bylines.workspace import get_checkpoint_dir
from tests.odd_tables import SCHEMAS, to_export_document
from tests.support import (
    make_article,
    make_change,
    collect_sorted_tuples,
    write_parquet_file,
)


@pytest.fixture
def source(spark, tmp_path) -> str:
    return write_parquet_file(
        tmp_path / "articles.parquet",
        [make_article("Ada"), make_article(["Ada", "Bo"], "2024-05-01", text=None)],
    )


@pytest.fixture
def feed(spark, tmp_path) -> str:
    write_parquet_file(
        tmp_path / "feed" / "1.parquet",
        [make_change(1, "insert", make_article("Cy"))],
        CHANGE_SCHEMA,
    )
    return str(tmp_path / "feed")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


def test_profile_upserts_into_existing_documents(spark, tmp_path, source, target):
    existing_path = write_parquet_file(
        tmp_path / "stored.parquet",
        [{"_id": "Ada", "bio": "about"}],
        "_id string, bio string",
    )
    assert (
        main(
            [
                "profile",
                source,
                target,
                "--mode",
                "upsert",
                "--start-from",
                existing_path,
                "--metrics",
                "articles",
            ]
        )
        == 0
    )
    assert collect_sorted_tuples(DocumentCollection(spark, target).read()) == [
        ("Ada", 2, "about"),
        ("Bo", 1, None),
    ]


def test_profile_requires_column_mapping_for_different_schema(
    spark, tmp_path, target, capsys
):
    archive_path = write_parquet_file(
        tmp_path / "archive.parquet", [make_article("Ada")], SCHEMAS["archive_articles"]
    )
    command = [
        "profile",
        archive_path,
        target,
        "--target-format",
        "json",
        "--documented-output",
        "--metrics",
        "articles",
    ]
    assert main(command) == 1
    assert "sentimens is missing" in capsys.readouterr().err
    assert (
        main([*command, "--column", "sentimens=sentiments", "--column", "department="])
        == 0
    )
    assert collect_sorted_tuples(
        spark.read.json(target), "_id", "amountOfArticles"
    ) == [("Ada", 1)]


def test_profile_export(spark, tmp_path, target):
    (tmp_path / "export.json").write_text(
        json.dumps(to_export_document(make_article("Ada")))
    )
    assert (
        main(
            [
                "profile-export",
                str(tmp_path / "export.json"),
                target,
                str(tmp_path / "quarantine"),
            ]
        )
        == 0
    )
    assert collect_sorted_tuples(spark.read.json(target), "_id", "score") == [
        ("Ada", 70.0)
    ]


def test_check_fails_if_any_source_is_invalid(tmp_path, source, capsys):
    assert main(["check", source]) == 0
    assert f"{source}\ttext\tok\t2\t1\tTrue" in capsys.readouterr().out
    assert (
        main(["check", source, write_parquet_file(tmp_path / "empty.parquet", [])]) == 1
    )


def test_split(spark, tmp_path, source, target):
    assert main(["split", source, str(tmp_path / "accepted"), target]) == 0
    assert collect_sorted_tuples(spark.read.parquet(target), "reasons") == [(["text"],)]


def test_backfill(spark, source, target):
    assert (
        main(["backfill", source, target, "--first", "2024-03", "--last", "2024-04"])
        == 0
    )
    assert collect_sorted_tuples(spark.read.parquet(target), "author", "articles") == [
        ("Ada", 1)
    ]


def test_refresh(spark, tmp_path, source, feed, target, capsys):
    assert (
        main(["refresh", source, feed, str(tmp_path / "state"), "--publish", target])
        == 0
    )
    assert "days applied: 2025-01-01" in capsys.readouterr().out
    assert collect_sorted_tuples(spark.read.parquet(target), "_id", "articles") == [
        ("Ada", 2),
        ("Bo", 1),
        ("Cy", 1),
    ]


@pytest.mark.parametrize(
    "published", ["state", "state/ledger", "feed", "articles.parquet", "."]
)
def test_rejects_publish_path_overlapping_input_or_state(
    spark, tmp_path, source, feed, published
):
    assert (
        main(
            [
                "refresh",
                source,
                feed,
                str(tmp_path / "state"),
                "--publish",
                str(tmp_path / published),
            ]
        )
        == 2
    )
    assert sorted(file.name for file in tmp_path.rglob("*")) == [
        "1.parquet",
        "articles.parquet",
        "feed",
    ]


def test_command_cleans_up_workspace(spark, tmp_path, source, target):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    initial_workspaces = set(checkpoint_dir.glob("bylines/*"))
    assert main(["query", "author_scorecards", str(tmp_path), "--target", target]) == 0
    assert (
        set(checkpoint_dir.glob("bylines/*")) == initial_workspaces
        and spark.read.parquet(target).count() == 2
    )


def test_stream(spark, source, feed, target):
    assert main(["stream", "alerts", feed, target, "--articles", source]) == 0
    assert collect_sorted_tuples(
        get_alerts_table(spark, target).read(), "author", "score"
    ) == [("Cy", None)]


def test_query(spark, tmp_path, source, target):
    assert (
        main(["query", "articles_per_author", str(tmp_path), "--target", target]) == 0
    )
    assert collect_sorted_tuples(spark.read.parquet(target)) == [("Ada", 2), ("Bo", 1)]


def test_caller_config_overrides_spark_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "Pacific/Auckland"
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass").endswith(
        "RocksDBStateStoreProvider"
    )


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_docs_list_every_query():
    query_docs = (
        (Path(__file__).parent.parent / "docs" / "queries.md")
        .read_text()
        .split("\n## ", 1)[1]
    )
    assert sorted(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == sorted(
        QUERIES
    )


@pytest.mark.parametrize(
    "arguments",
    [
        "stream alerts a b",
        "profile a b --start-from c",
        "profile a b --column x=y",
        "backfill a b --last 3",
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2
