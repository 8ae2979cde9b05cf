"""Helpers for building small tables and comparing results. All names, sites and texts in the tests are synthetic."""

import io
import itertools
import math
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bylines.graph import citations, teams
from bylines.operators import skew
from bylines.sources.schema import ARTICLE_SCHEMA, BYLINE_COLUMN, CHANGE_SCHEMA

FULL_SCHEMA = (
    f"{ARTICLE_SCHEMA}, long_url string, title string, lemmatizer array<string>, keywords array<string>, "
    "keywords_extracted array<string>, entities array<string>"
)

_id_counter = itertools.count()


def parse_utc(time: str | None) -> datetime | None:
    """Parse an ISO timestamp as UTC, passing None through."""
    return time and datetime.fromisoformat(time).replace(tzinfo=timezone.utc)


def make_article(authors, time: str | None = "2024-03-04 12:00", **fields) -> dict:
    """Build an article with defaults for all required fields and a monotonically increasing id."""
    return {
        "_id": f"id{next(_id_counter):07}",
        BYLINE_COLUMN: [authors] if isinstance(authors, str) else authors,
        "text": "some words",
        "published_time": parse_utc(time),
        "crawl_time": parse_utc(time),
        "news_site": "herald",
        "links": [],
        "department": ["Town"],
        "sentimens": 0.0,
        **fields,
    }


def make_change(
    change_id: int, op: str, article: dict, received_at: str = "2025-01-01 08:00"
) -> dict:
    """Build a change feed event. A delete includes only the id of ``article``."""
    fields = {"_id": article["_id"]} if op == "delete" else article
    return {
        "change_id": change_id,
        "op": op,
        "changed_at": parse_utc(received_at),
        "received_at": parse_utc(received_at),
        **fields,
    }


def count_words(text: str | None) -> int | None:
    """Count the words in a text (plain Python reference implementation)."""
    if text is None:
        return None
    tokens = text.replace(",", "").split(" ")
    if tokens == [""]:
        return 1
    while tokens and not tokens[-1]:
        tokens.pop()
    return len(tokens)


def make_articles_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, FULL_SCHEMA))


def make_changes_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, CHANGE_SCHEMA))


def names_of(row: dict) -> set[str]:
    """Return the distinct non-null author names of an article."""
    return set(row[BYLINE_COLUMN] or []) - {None}


def applied(articles: list[dict], changes: list[dict]) -> list[dict]:
    """Return the articles after applying upserts and deletes in ``change_id`` order."""
    latest_by_id = {row["_id"]: row for row in articles}
    for change in sorted(changes, key=lambda change: change["change_id"]):
        latest_by_id[change["_id"]] = change
    return [row for row in latest_by_id.values() if row.get("op") != "delete"]


def write_parquet_file(path: Path, rows: list[dict], schema: str = FULL_SCHEMA) -> str:
    """Write one Parquet file without running a Spark job."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def read_parquet_file(path: Path) -> list[dict]:
    return pq.read_table(path).to_pylist()


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        _to_arrow_table([dict(zip(columns, row)) for row in rows], schema)
    )


def _to_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


@contextmanager
def paths_for_large_data(spark: SparkSession):
    """Force large-data code paths on small inputs: disable broadcast joins and set the hot-key threshold to 3 rows."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(skew, "BROADCAST_BYTES", -1)
            patch.setattr(skew, "ROWS_PER_SHARD", 3)
            patch.setattr(citations, "PRUNE_ABOVE", 0)
            patch.setattr(teams, "PAIR_BLOCK", 4)
            yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as Python dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def collect_by_key(df: DataFrame, key: str = "author") -> dict:
    rows = collect_records(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted ascending with nulls first."""
    rows = [
        tuple(row.values())
        for row in collect_records(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert equality ignoring row order. Array order must match; doubles are compared with a tolerance of 1e-9."""
    actual, expected = (
        sorted(
            collect_records(rows) if isinstance(rows, DataFrame) else rows,
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _approx_equal(
            actual_row, expected_row
        ), f"\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, dict):
        return (1, [(key, _sort_key(item)) for key, item in value.items()])
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 6))
    return (1, value)


def _approx_equal(found, expected) -> bool:
    if isinstance(expected, dict):
        return isinstance(found, dict) and _approx_equal(
            list(found.items()), list(expected.items())
        )
    if isinstance(expected, (list, tuple)):
        return (
            type(found) is type(expected)
            and len(found) == len(expected)
            and all(map(_approx_equal, found, expected))
        )
    if isinstance(expected, float) and isinstance(found, float):
        return (
            math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(found)
            and math.isnan(expected)
        )
    if isinstance(expected, datetime) and isinstance(found, datetime):
        return found.astimezone(timezone.utc) == expected.astimezone(timezone.utc)
    return found == expected and (
        type(found) is type(expected) or isinstance(expected, date)
    )
