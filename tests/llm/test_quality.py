"""Tests for quality scoring. All low-quality texts are synthetic."""

import pytest

from bylines.llm.quality import fit_quality, score_quality
from bylines.llm.supervision import sample_labelled_documents
from bylines.workspace import Workspace
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import get_physical_plan, collect_sorted_tuples

LABEL_SCHEMA = "doc_id long, label int"


def generate_junk_text(seed: object, num_words: int = 60) -> str:
    return " | ".join(
        f"{word.upper()}$$$" for word in generate_text(seed, num_words).split()
    )


def test_scores_edge_case_rows_without_shuffle(spark):
    training_rows = [
        (n, generate_text(n) if n % 3 else generate_junk_text(n)) for n in range(150)
    ] + [(150, None), (151, generate_text(151, 100_000))]
    labels = [(n, int(n % 3 > 0)) for n in range(152)]
    model = fit_quality(
        make_documents_df(spark, training_rows),
        make_documents_df(spark, labels, LABEL_SCHEMA),
        max_bytes=100_000,
    )
    rows = [
        (1, generate_text("new")),
        (1, generate_text("new")),
        (2, generate_text("long", 200_000)),
        (None, generate_junk_text("new")),
        (3, f"{generate_text('opening', 2_000)} {generate_junk_text('long', 100_000)}"),
        (4, None),
        (5, ""),
    ]
    scored_df = score_quality(make_documents_df(spark, rows), model)
    assert "Exchange" not in get_physical_plan(scored_df)
    junk, clean, duplicate, long_clean, mostly_junk, null, empty = (
        score for _, score in collect_sorted_tuples(scored_df)
    )
    assert (
        clean == duplicate > 0.9
        and long_clean > 0.9
        and max(junk, mostly_junk) < 0.1
        and 0 <= null == empty <= 1
    )


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([(1, 1), (2, 1)], 0.6, 0.9)]
)
def test_handles_insufficient_labels(spark, labels, low, high):
    documents_df = make_documents_df(
        spark, [(1, generate_text(1)), (2, generate_text(2))]
    )
    model = fit_quality(documents_df, make_documents_df(spark, labels, LABEL_SCHEMA))
    assert (
        low
        <= score_quality(make_documents_df(spark, [(3, generate_text(3))]), model)
        .first()
        .score
        <= high
    )
    assert score_quality(make_documents_df(spark, []), model).isEmpty()


def test_sample_is_bounded_and_excludes_duplicates_and_invalid_labels(spark):
    documents_df = make_documents_df(
        spark,
        [(n, generate_text(min(n, 50))) for n in range(100)] + [(3, generate_text(3))],
    )
    labels_df = make_documents_df(
        spark,
        [(n, 1) for n in range(2, 200)] + [(0, None), (1, 7), (2, 0), (3, 1)],
        LABEL_SCHEMA,
    )
    workspace = Workspace(spark, "test")
    texts = collect_sorted_tuples(
        sample_labelled_documents(documents_df, labels_df, 1000, workspace), "text"
    )
    assert texts == sorted((generate_text(n),) for n in range(3, 51))
    assert (
        0
        < sample_labelled_documents(documents_df, labels_df, 10, workspace).count()
        <= 10
    )
