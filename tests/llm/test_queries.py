import zlib
from collections import Counter

import duckdb
import pytest

from bylines.llm import duckdb_sql, queries
from bylines.llm.__main__ import main
from tests.support import (
    assert_same_rows,
    collect_by_key,
    read_parquet_file,
    collect_records,
    write_parquet_file,
)


@pytest.mark.parametrize(
    "name", ["archived_pages", "exact_copies", "nearest_embeddings"]
)
def test_exact_queries_match_duckdb_reference(spark, data_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "pages", "embeddings"):
            conn.read_parquet(str(data_dir / f"{table}.parquet")).create_view(table)
        result = conn.sql(getattr(duckdb_sql, name.upper()))
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert expected
    assert_same_rows(getattr(queries, name)(spark, str(data_dir)), expected)


def test_cli_writes_query_result(spark, data_dir, tmp_path):
    main(["document_tokens", str(data_dir), str(tmp_path / "tokens")])
    output_rows = read_parquet_file(tmp_path / "tokens")
    assert len(output_rows) == len(read_parquet_file(data_dir / "documents.parquet"))
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"])
        for row in output_rows
    )


def test_source_mixture_meets_targets(spark, data_dir):
    rows = collect_records(queries.source_mixture(spark, str(data_dir)))
    sampled_by_source = Counter()
    word_counts = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_parquet_file(data_dir / "documents.parquet")
    }
    assert {row["doc_id"]: row["size"] for row in rows} == word_counts
    for row in rows:
        sampled_by_source[row["source"]] += row["taken"]
        assert row["taken"] <= 3 * row["size"]
    targets = {row["source"]: row["target"] for row in rows}
    assert sampled_by_source == pytest.approx(targets, abs=0.5) and sum(
        targets.values()
    ) == pytest.approx(sum(word_counts.values()))


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifiers_are_accurate_on_held_out_set_without_label_leakage(
    spark, data_dir, tmp_path, query, label
):
    scores = collect_by_key(query(spark, str(data_dir)), "doc_id")
    labels = read_parquet_file(data_dir / "labels.parquet")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    held_out = [row for row in labels if scores[row["doc_id"]]["held_out"]]
    errors = sum(scores[row["doc_id"]]["predicted"] != row[label] for row in held_out)
    majority_baseline_errors = min(Counter(row[label] for row in held_out).values())
    assert errors <= majority_baseline_errors / 2

    for row in held_out:
        row[label] = 1 - row[label]
    write_parquet_file(tmp_path / "labels.parquet", labels, f"doc_id long, {label} int")
    write_parquet_file(
        tmp_path / "documents.parquet",
        read_parquet_file(data_dir / "documents.parquet"),
        "doc_id long, text string",
    )
    assert collect_by_key(query(spark, str(tmp_path)), "doc_id") == scores
