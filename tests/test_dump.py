"""Tests for reading JSON exports. All inline records, including the malformed ones, are synthetic."""

import json
from collections import Counter
from contextlib import suppress

import pytest

from bylines.errors import EmptySourceError
from bylines.operators.profile import METRICS
from bylines.plans.profile_job import run_export_job
from bylines.sources.discovery import discover_schema
from bylines.sources.dump import bad_lines, good_lines, parse_lines, read_export
from bylines.sources.schema import DUMP_SCHEMA, REQUIRED_COLUMNS
from tests.odd_tables import to_export_document, make_edge_case_articles
from tests.support import (
    make_article,
    make_articles_df,
    assert_same_rows,
    parse_utc,
    read_parquet_file,
    make_df,
    collect_sorted_tuples,
)


def make_json_line(fields: str = '"other":1') -> str:
    return '{"_id":{"$oid":"a1"},' + fields + "}"


VALID_LINES = [
    make_json_line(),
    f" {make_json_line()} ",
    make_json_line('"text":null,"links":null,"crawl_time":null,"sentimens":null'),
    make_json_line('"links":[],"department":[null],"sentimens":0'),
    make_json_line('"links":["\\u00e4",null],"sentimens":-1.5e3'),
    make_json_line('"title":7,"keywords":{"any":[1]},"Text":5'),
]
INVALID_LINES = [
    None,
    "",
    "null",
    "7",
    "{}",
    f"[{make_json_line()}]",
    make_json_line()[:-1],
    make_json_line() + " tail",
    make_json_line() + make_json_line(),
    make_json_line() + '],"x":[',
    make_json_line() + '],"closed":true} junk',
    make_json_line() + ",0] junk",
    f"{make_json_line()},{make_json_line()}",
    make_json_line().replace('"', "'"),
    '{"_id":"a1"}',
    '{"_id":{"$oid":1}}',
    '{"_id":{"$oid":null}}',
    make_json_line('"text":7'),
    make_json_line('"news_site":["herald"]'),
    make_json_line('"links":"one"'),
    make_json_line('"links":["one",2]'),
    make_json_line('"department":[["Town"]]'),
    make_json_line('"sentimens":"1.5"'),
    make_json_line('"sentimens":""'),
    make_json_line('"sentimens":"NaN"'),
    make_json_line('"sentimens":true'),
    make_json_line('"crawl_time":"2024-03-04T12:00:00Z"'),
    make_json_line('"crawl_time":""'),
    make_json_line('"crawl_time":{}'),
    make_json_line('"crawl_time":{"$date":1709553600000}'),
    make_json_line('"crawl_time":{"$date":"2024-02-30T12:00:00Z"}'),
    make_json_line('"crawl_time":{"$date":"today"}'),
]


def make_lines_df(spark, lines):
    return make_df(
        spark,
        [(line_id, "export.json", line) for line_id, line in enumerate(lines)],
        DUMP_SCHEMA,
    )


def test_quarantines_only_invalid_lines_and_preserves_raw_json(spark):
    parsed_df = parse_lines(make_lines_df(spark, INVALID_LINES + VALID_LINES))
    assert collect_sorted_tuples(bad_lines(parsed_df), "line_id", "raw_json") == list(
        enumerate(INVALID_LINES)
    )
    assert good_lines(parsed_df).count() == len(VALID_LINES)


def test_parses_timestamps_with_any_utc_offset(spark):
    timestamps = [
        "2024-03-04T12:00:00Z",
        "2024-03-04T12:00:00.000Z",
        "2024-03-04T13:30:00+01:30",
        "2024-03-04T12:00",
    ]
    timestamps += [
        "20240304T120000Z",
        "20240304T1330+0130",
        "2024-03-04T12Z",
        "2024-03-04T12:00:00,5Z",
    ]
    lines = [
        make_json_line(f'"crawl_time":{{"$date":"{timestamp}"}}')
        for timestamp in timestamps
    ]
    expected = [(parse_utc("2024-03-04 12:00"),)] * 7 + [
        (parse_utc("2024-03-04 12:00:00.5"),)
    ]
    assert (
        collect_sorted_tuples(
            good_lines(parse_lines(make_lines_df(spark, lines))), "crawl_time"
        )
        == expected
    )


def test_exported_articles_round_trip(spark):
    rows = make_edge_case_articles()
    columns = ["_id", *REQUIRED_COLUMNS]
    parsed_df = parse_lines(
        make_lines_df(spark, [json.dumps(to_export_document(row)) for row in rows])
    )
    assert_same_rows(
        good_lines(parsed_df).select(columns),
        make_articles_df(spark, rows).select(columns),
    )


def test_deduplication_keeps_last_valid_line_across_files_and_splits(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", 1000)
    versions = [
        json.dumps(to_export_document(make_article(f"Writer {i}", _id="same")))
        for i in range(30)
    ]
    export_dir, target_dir, quarantine_dir = (
        tmp_path / name for name in ("export", "profiles", "quarantine")
    )
    export_dir.mkdir()
    (export_dir / "1.json").write_text("\n".join(versions[:10]))
    (export_dir / "2.json").write_text("\n".join([*versions[10:], versions[0][:-1]]))

    run_export_job(
        read_export(spark, str(export_dir)), str(target_dir), str(quarantine_dir)
    )
    (profile,) = (
        json.loads(line)
        for file in target_dir.glob("*.json")
        for line in file.read_text().splitlines()
    )
    assert (profile["_id"], list(profile)) == ("Writer 29", ["_id", *METRICS])
    assert collect_sorted_tuples(
        spark.read.parquet(str(quarantine_dir)), "file_name", "raw_json"
    ) == [("2.json", versions[0][:-1])]


def test_writes_nothing_when_all_lines_are_invalid(spark, tmp_path):
    with pytest.raises(EmptySourceError):
        run_export_job(
            make_lines_df(spark, INVALID_LINES),
            str(tmp_path / "profiles"),
            str(tmp_path / "quarantine"),
        )
    assert not list(tmp_path.iterdir())


def test_schema_discovery_on_edge_case_lines(spark):
    lines = [
        '{"n": 1, "x": "7", "x": true, "e": null, "": {"$date": 1, "$oid": null}}',
        '{"n": 1.0, "\\u0078": "true", "": {"$date": "any"}}',
        '{"n": "many \\" quotes", "broken": [1], "": {"inner": {"$oid": 1}}}',
        '{"n": -' + "9" * 50 + ', "broken": 1e3}',
        " {} ",
        *(
            None,
            "[{}]",
            "{} {}",
            '{"n": 1',
            "{'n': 1}",
            '{"n": NaN}',
            '{"n": "a\tb"}',
            '{"n": 1}]',
        ),
    ]
    assert collect_sorted_tuples(discover_schema(make_lines_df(spark, lines))) == [
        ("", "date", 1, 0.2, 1, "date", True),
        ("", "object", 1, 0.2, 2, "date", False),
        ("", "objectId", 1, 0.2, 0, "date", False),
        ("broken", "array", 1, 0.2, 2, "array", True),
        ("broken", "double", 1, 0.2, 3, "array", False),
        ("e", "null", 1, 0.2, 0, "null", True),
        ("n", "double", 1, 0.2, 1, "double", True),
        ("n", "integer", 2, 0.4, 0, "double", True),
        ("n", "string", 1, 0.2, 2, "double", False),
        ("x", "boolean", 1, 0.2, 0, "boolean", True),
        ("x", "string", 1, 0.2, 1, "boolean", False),
    ]


def test_schema_discovery_counts_every_field_in_export(spark, data_dir):
    path = data_dir / "article_dump.parquet"
    expected = Counter()
    for row in read_parquet_file(path):
        with suppress(ValueError, TypeError, AttributeError):
            expected.update(json.loads(row["raw_json"]).keys())
    schema_df = discover_schema(spark.read.parquet(str(path)))
    assert (
        dict(collect_sorted_tuples(schema_df.groupBy("field").sum("documents")))
        == expected
    )
    inferred_types = dict(collect_sorted_tuples(schema_df, "field", "inferred"))
    assert [inferred_types[name] for name in ("_id", "crawl_time", "sentimens")] == [
        "objectId",
        "date",
        "double",
    ]
