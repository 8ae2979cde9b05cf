"""Tests for chat formatting. All conversations are synthetic."""

import random

from bylines.llm import queries
from bylines.llm.chat import ChatTemplate, format_conversations
from tests.llm.corpus import make_documents_df
from tests.support import collect_by_key, read_parquet_file, collect_records

SCHEMA = "conv_id long, turn long, role string, text string"
PLAIN_TEMPLATE = ChatTemplate("[", "]", ";")


def make_conversation_rows(
    conv_id: int, *texts: str, first_turn: int = 0
) -> list[tuple]:
    return [
        (conv_id, first_turn + n, ("user", "assistant")[n % 2], text)
        for n, text in enumerate(texts)
    ]


def test_renders_conversations_without_duplicates_or_prefixes(spark):
    rows = [
        *make_conversation_rows(1, "hi"),
        *make_conversation_rows(2, "hi", "hello"),
        *make_conversation_rows(3, "hi", "hello", "bye", "😀 <|im_end|>", first_turn=1),
        *make_conversation_rows(5, "hi", "hey"),
        *make_conversation_rows(4, "hi", "hey"),
        *make_conversation_rows(6, "hello", "hi"),
        (7, 0, "system", "hi"),
    ]
    actual = collect_by_key(
        format_conversations(make_documents_df(spark, rows[::-1], SCHEMA)), "conv_id"
    )
    assert {conv_id: row["copies"] for conv_id, row in actual.items()} == {
        3: 1,
        4: 2,
        6: 1,
        7: 1,
    }
    assert (
        actual[4]["text"]
        == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhey<|im_end|>\n"
    )
    loss_span_texts = [
        actual[3]["text"][span["start"] : span["end"]]
        for span in actual[3]["loss_spans"]
    ]
    assert loss_span_texts == ["hello<|im_end|>", "😀 < |im_end|><|im_end|>"]


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000
    rows = [
        (1, 0, None, None),
        (1, None, "user", "early"),
        (1, 1, "user", "b"),
        (1, 1, "user", "b"),
        (1, 1, "tool", "a"),
        (None, 0, "user", "stray"),
        (2, 0, "user", long_text),
        (3, 0, "user", long_text + "."),
    ]
    actual = collect_by_key(
        format_conversations(make_documents_df(spark, rows, SCHEMA), PLAIN_TEMPLATE),
        "conv_id",
    )
    assert {conv_id: row["text"] for conv_id, row in actual.items()} == {
        1: "[user]early;[unknown];[tool]a;[user]b;",
        2: f"[user]{long_text};",
        3: f"[user]{long_text}.;",
    }


def test_chunked_conversations_match_brute_force(spark, as_if_large):
    rng = random.Random(1)
    conversations = {
        conv_id: "".join(rng.choices("aab", k=rng.randint(1, 9)))
        for conv_id in range(150)
    }
    rows = [
        row
        for conv_id, turns in conversations.items()
        for row in make_conversation_rows(conv_id, *turns, first_turn=conv_id % 3)
    ]
    rendered = {}
    for row in collect_records(
        format_conversations(
            make_documents_df(spark, rows, SCHEMA), PLAIN_TEMPLATE, part_turns=4
        ).orderBy("part")
    ):
        assert row["turns"] <= 4
        rendered[row["conv_id"]] = rendered.get(row["conv_id"], "") + row["text"]
    assert rendered == {
        conv_id: "".join(
            f"[{role}]{text};"
            for *_, role, text in make_conversation_rows(conv_id, *turns)
        )
        for conv_id, turns in conversations.items()
        if not any(
            other.startswith(turns) and (other != turns or other_id < conv_id)
            for other_id, other in conversations.items()
        )
    }


def test_handles_empty_input(spark):
    assert format_conversations(make_documents_df(spark, [], SCHEMA)).isEmpty()


def test_query_preserves_all_messages(spark, data_dir):
    rendered = "".join(
        row["text"]
        for row in collect_records(queries.rendered_conversations(spark, str(data_dir)))
    )
    assert all(
        turn["text"] in rendered
        for turn in read_parquet_file(data_dir / "conversations.parquet")
    )
