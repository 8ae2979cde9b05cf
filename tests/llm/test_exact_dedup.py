import hashlib
import re

import pytest
from pyspark.sql.functions import length

from bylines.llm import exact_dedup
from bylines.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import assert_same_rows, collect_sorted_tuples

LONG_TEXT = generate_text("long", 200_000)
COMMON_PREFIX = "the same opening " * 10

EDGE_CASE_ROWS = [
    (5, "a b"),
    (3, "a \t\r\n\x0b\x0cb"),
    (4, "a\nb"),
    (6, " a b"),
    (7, "a b"),
    (8, "A b"),
    (10, None),
    (9, ""),
    (11, " "),
    (12, "\n\n"),
    (20, LONG_TEXT),
    (21, LONG_TEXT + "."),
    (22, LONG_TEXT.replace(" ", "  ")),
    (30, "twice"),
    (30, "twice"),
    (31, "one text"),
    (31, "another"),
    (None, "a b"),
    (None, "nameless"),
]


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(
            doc_id
        )
    expected = []
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return expected


def test_handles_edge_case_rows(spark):
    assert_same_rows(
        collect_sorted_tuples(
            exact_duplicates(make_documents_df(spark, EDGE_CASE_ROWS))
        ),
        reference_exact_dedup(EDGE_CASE_ROWS),
    )


@pytest.mark.parametrize("checksums_collide", [False, True])
def test_merges_duplicate_groups_across_range_partitions(
    spark, setting, monkeypatch, checksums_collide
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", 7)
    if checksums_collide:
        monkeypatch.setattr(
            exact_dedup, "_checksum", lambda content: length(content) * 0
        )
    rows = [
        (n, COMMON_PREFIX + ("hot" if n % 2 else "warm" if n % 3 else str(n % 50)))
        for n in range(600)
    ]
    assert_same_rows(
        collect_sorted_tuples(exact_duplicates(make_documents_df(spark, rows))),
        reference_exact_dedup(rows),
    )


def test_dedup_keeps_one_row_per_text_and_preserves_schema(spark, as_if_large):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(documents_df)
    assert deduped_df.dtypes == documents_df.dtypes
    assert [row[0] for row in collect_sorted_tuples(deduped_df)] == [
        None,
        3,
        6,
        7,
        8,
        9,
        11,
        20,
        21,
        30,
        31,
        31,
    ]


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()
