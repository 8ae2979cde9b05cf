import functools
import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from bylines.llm.double_array import DoubleArrayTrie
from bylines.llm.piece_model import BYTE, Piece, read_model
from bylines.llm.queries import TOKENIZER_FILE, default_tokenizer
from bylines.llm.tokens import UnigramTokenizer, decode_documents, encode_documents
from tests.llm.corpus import add_conflicting_columns, make_documents_df, generate_text
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    read_parquet_file,
    make_df,
    collect_sorted_tuples,
)

BYTE_PIECES = [Piece(f"<0x{byte:02X}>", kind=BYTE) for byte in range(256)]


@pytest.fixture(scope="module")
def tokenizer():
    return default_tokenizer()


def build_unigram_model(pieces: list[Piece]) -> bytes:
    """The pieces as a model file of the unigram type, with byte fallback and without normalisation."""

    def encode_field(tag: int, content: bytes) -> bytes:
        return bytes([tag, len(content)]) + content

    entries = (
        encode_field(0x0A, piece.text.encode())
        + struct.pack("<BfBB", 0x15, piece.score, 0x18, piece.kind)
        for piece in pieces
    )
    return (
        b"".join(encode_field(0x0A, entry) for entry in entries)
        + encode_field(0x12, b"\x98\x02\x01")
        + encode_field(0x1A, b"\x20\x00")
    )


def test_encoding_scores_at_least_as_high_as_sentencepiece(data_dir, tmp_path):
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(
        build_unigram_model(
            read_model(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))[0]
        )
    )
    texts = [
        row["text"] for row in read_parquet_file(data_dir / "documents.parquet")
    ] + ["  a\t\U0001f9ff梦  ", "<s>"]
    reference = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    scores = np.array(
        [reference.get_score(token_id) for token_id in range(len(reference))]
    )
    pairs = list(
        zip(
            UnigramTokenizer.load(model_path).encode(pa.array(texts)).to_pylist(),
            reference.encode(texts),
        )
    )
    # SentencePiece sums scores in float32, so rounding errors can make it miss the best path in a long text.
    assert all(
        -1e-6 < scores[actual].sum() - scores[expected].sum() < 0.1
        for actual, expected in pairs
    )
    assert sum(actual == expected for actual, expected in pairs) > 0.9 * len(pairs)


@pytest.mark.parametrize("more", [[], ["a▁b"]])
def test_viterbi_finds_optimal_segmentation(more):
    rng = random.Random(1)
    vocabulary = [
        "a",
        "b",
        "▁",
        "ab",
        "ba",
        "aa",
        "▁a",
        "▁▁",
        "aba",
        "▁abb",
        "bbbb",
        *more,
    ]
    pieces = [Piece(text, -rng.uniform(1, 5)) for text in vocabulary]

    @functools.cache
    def compute_best_score(text: str) -> float:
        return max(
            (
                piece.score + compute_best_score(text[len(piece.text) :])
                for piece in pieces
                if text.startswith(piece.text)
            ),
            default=0,
        )

    texts = ["".join(rng.choices("aabb ", k=rng.randint(1, 30))) for _ in range(300)]
    for text, token_ids in zip(
        texts,
        UnigramTokenizer(pieces + BYTE_PIECES).encode(pa.array(texts)).to_pylist(),
    ):
        escaped_text = f" {text}".replace(" ", "▁")
        assert "".join(pieces[token_id].text for token_id in token_ids) == escaped_text
        assert sum(pieces[token_id].score for token_id in token_ids) == pytest.approx(
            compute_best_score(escaped_text)
        )


@settings(max_examples=100, deadline=None, derandomize=True)
@given(texts=st.lists(st.text() | st.text(" ▁\n\0a<s>"), min_size=1))
def test_encode_decode_round_trip(tokenizer, texts):
    assert tokenizer.decode(tokenizer.encode(pa.array(texts))).to_pylist() == texts


def test_encodes_and_decodes_edge_case_rows(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, generate_text(1, 300_000)),
        (5, "a" * 20_000),
        (None, "x"),
        (6, "é"),
        (6, "é"),
    ]
    encoded_df = encode_documents(make_documents_df(spark, rows), tokenizer)
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert collect_sorted_tuples(
        encoded_df.filter("n_tokens = 0 OR NOT round_trip"), "doc_id", "token_ids"
    ) == [(1, []), (2, [])]
    decoded_df = decode_documents(add_conflicting_columns(encoded_df), tokenizer)
    assert_same_rows(
        collect_sorted_tuples(decoded_df),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert encode_documents(make_documents_df(spark, []), tokenizer).isEmpty()


def test_decodes_null_control_and_invalid_token_ids(spark, tokenizer):
    rows = [
        (1, None),
        (2, [1, 3 + ord("a"), 2]),
        (3, [3 + 0xFF]),
        (4, [3 + ord("a"), -1, None, 10**6]),
    ]
    decoded_df = decode_documents(
        make_df(spark, rows, "doc_id long, token_ids array<int>"), tokenizer
    )
    assert collect_sorted_tuples(decoded_df) == [
        (1, ""),
        (2, "a"),
        (3, "�"),
        (4, "a" + " ⁇ " * 3),
    ]


def test_trie_finds_every_key_within_bounds():
    keys = {b"a": 0, b"ab": 1, b"abc": 2, b"\x00\xff": 3, b"bc": 4}
    matches = DoubleArrayTrie(keys).matches(
        np.frombuffer(b"abcabc\x00\xff", np.uint8), np.array([5] * 5 + [8] * 3)
    )
    actual = {
        (int(start), int(value))
        for starts, values in matches
        for start, value in zip(starts, values)
    }
    assert actual == {(0, 0), (0, 1), (0, 2), (1, 4), (3, 0), (3, 1), (6, 3)}


def test_rejects_vocabulary_without_byte_fallback():
    with pytest.raises(ValueError, match="byte fallback"):
        UnigramTokenizer([Piece("a")])
