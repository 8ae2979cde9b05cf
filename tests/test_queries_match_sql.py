"""Compare every query that has an exact result with its reference SQL run in DuckDB."""

import importlib
import importlib.util
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

from bylines.catalog import QUERIES
from bylines.errors import EmptySourceError
from tests.odd_tables import make_edge_case_tables, write_data_dir
from tests.support import assert_same_rows, paths_for_large_data, collect_records


def get_reference_sql(query_name: str) -> str | None:
    module_name = QUERIES[query_name].__module__.replace(".queries", ".duckdb_sql")
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), query_name.upper(), None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]

# These queries must fail on an empty source, since continuing would wipe the stored profiles.
QUERIES_REJECTING_EMPTY_SOURCES = [
    f"author_profile_{job}"
    for job in (
        "job",
        "selected_metrics",
        "documented_layout",
        "upsert",
        "replace",
        "existing_target",
        "from_dump",
    )
]


def run_sql(sql: str, data_dir: Path) -> list[dict]:
    with duckdb.connect() as conn:
        for table_path in data_dir.glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        return conn.sql(sql).to_arrow_table().to_pylist(maps_as_pydicts="strict")


def run_selected_queries(request, spark, data_dir: Path) -> dict[str, Future]:
    """Run each query whose test uses the requesting fixture and return the futures keyed by query name.

    Small queries spend most of their time in single-threaded planning, so several are run concurrently.
    """
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(
                lambda query: collect_records(query(spark, str(data_dir))),
                QUERIES[name],
            )
            for name in query_names
        }


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> Path:
    return write_data_dir(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> Path:
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def crawled_results(request, spark, data_dir) -> dict[str, Future]:
    return run_selected_queries(request, spark, data_dir)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir) -> dict[str, Future]:
    with paths_for_large_data(spark):
        return run_selected_queries(request, spark, odd_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir) -> dict[str, Future]:
    return run_selected_queries(request, spark, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_crawled_data(crawled_results, data_dir, name):
    expected = run_sql(get_reference_sql(name), data_dir)
    assert expected
    assert_same_rows(crawled_results[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_hot_keys(odd_results, odd_dir, name):
    expected = run_sql(get_reference_sql(name), odd_dir)
    assert expected
    assert_same_rows(odd_results[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(empty_results, empty_dir, name):
    if name in QUERIES_REJECTING_EMPTY_SOURCES:
        with pytest.raises(EmptySourceError):
            empty_results[name].result()
    else:
        assert_same_rows(
            empty_results[name].result(),
            (
                run_sql(get_reference_sql(name), empty_dir)
                if name in QUERIES_WITH_SQL
                else []
            ),
        )
