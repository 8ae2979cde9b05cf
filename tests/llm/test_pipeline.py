"""Tests for the corpus pipeline. All documents, including the toxic one, are synthetic."""

import corpus_pipeline
from bylines.workspace import Workspace
from tests.llm.corpus import make_documents_df, replace_random_words, generate_text
from tests.support import collect_sorted_tuples, write_parquet_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_empty_data_dir(path) -> str:
    write_parquet_file(path / "documents.parquet", [], SCHEMA)
    write_parquet_file(path / "labels.parquet", [], "doc_id long, toxic int")
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [
        (1, f"{generate_text(1)} you idiot", "en", "a"),
        (2, generate_text(2), "en", "a"),
        (2, generate_text(2), "en", "a"),
        (3, generate_text(2).replace(" ", "\n"), "en", "b"),
        (4, generate_text(4, 200), "en", "a"),
        (5, replace_random_words(generate_text(4, 200), 1, 2), "en", "b"),
        (6, generate_text(6, 50_000), None, "b"),
        (7, None, None, None),
        (8, "", "en", "b"),
        (None, generate_text(9), "en", None),
    ]
    input_df = df = make_documents_df(spark, rows, SCHEMA)
    workspace = Workspace(spark, "test")
    sf_dir = make_empty_data_dir(tmp_path)
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_df.dtypes
        previous_df, df = df, workspace.keep(stage(spark, df, sf_dir))
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id")
        ]
    assert ids_by_stage == {
        "toxicity": [None, 2, 2, 3, 4, 5, 6, 7, 8],
        "exact_dedup": [None, 2, 4, 5, 6, 7],
        "near_dedup": [None, 2, 4, 6, 7],
        "mixing": [None, None, None, 2, 2, 2, 4, 4, 4, 6],
        "sentencepiece": [None, None, None, 2, 2, 2, 4, 4, 4, 6],
    }
    assert (
        sum(
            len(text.split())
            for text, n_chars in collect_sorted_tuples(previous_df, "text", "n_chars")
            if len(text) == n_chars
        )
        == 50_320
    )
    assert df.filter("NOT round_trip").isEmpty()


def test_handles_empty_input(spark, tmp_path):
    tokens_df = corpus_pipeline.run(spark, make_empty_data_dir(tmp_path))
    assert tokens_df.isEmpty() and "token_ids" in tokens_df.columns
