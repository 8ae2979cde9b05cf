"""SentencePiece encoding and decoding with the unigram model.

Each text is encoded as the piece sequence with the highest total log score, found by running the Viterbi algorithm
over double-array trie matches. Out-of-vocabulary characters fall back to their UTF-8 bytes. Pieces represent a space
with the marker U+2581, which is decoded back to a space. A literal marker in the input is encoded as bytes, so the
round trip is lossless. Neither encoding nor decoding requires a shuffle.
"""

from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bylines.llm.arrays import map_column, lengths_to_offsets, iter_slices
from bylines.llm.documents import text_or_empty
from bylines.llm.double_array import DoubleArrayTrie
from bylines.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    WHITESPACE_MARKER,
    Piece,
    read_model,
)

# As in SentencePiece: the penalty for an out-of-vocabulary character, relative to the lowest piece score, and the
# text that an unknown id decodes to.
_FALLBACK_PENALTY = 10.0
_UNKNOWN_TEXT = " ⁇ "

# Each distinct word is segmented once per slice, so larger slices save work. The lattice is built in smaller chunks.
_MAX_SLICE_BYTES = 2**22
_LATTICE_BYTES = 2**17


class UnigramTokenizer:
    """Unigram tokenizer for Arrow arrays. The vocabulary must have a fallback piece for each of the 256 bytes."""

    def __init__(self, pieces: Sequence[Piece], add_dummy_prefix: bool = True):
        surfaces = [_decode_piece(piece) for piece in pieces]
        byte_ids = {
            surfaces[i][0]: i for i, piece in enumerate(pieces) if piece.kind == BYTE
        }
        if len(byte_ids) < 256:
            raise ValueError("the vocabulary has no byte fallback")
        vocab = {
            surfaces[i]: i
            for i, piece in enumerate(pieces)
            if piece.kind in (NORMAL, USER_DEFINED)
        }
        self._trie = DoubleArrayTrie(vocab)
        self._prefix = " " if add_dummy_prefix else ""
        # A byte pair that occurs in no piece is always a token boundary, so texts can be split into words there.
        self._is_gap = np.ones(256 * 256, bool)
        self._is_gap[
            [
                first * 256 + second
                for surface in vocab
                for first, second in pairwise(surface)
            ]
        ] = False
        self._byte_ids = np.array([byte_ids[byte] for byte in range(256)], np.int32)
        # The extra entry after the last id is a sentinel for a missing piece.
        self._surfaces = pa.array(
            [*surfaces, _UNKNOWN_TEXT.encode()], pa.large_binary()
        )
        self._lengths = np.array([*map(len, surfaces), 0])
        self._scores = np.array([*(piece.score for piece in pieces), -np.inf])
        # Apply the fallback penalty once per character, on its leading byte.
        self._scores[self._byte_ids] = (
            self._scores[list(vocab.values())].min(initial=0) - _FALLBACK_PENALTY
        )
        self._scores[self._byte_ids[0x80:0xC0]] = 0

    @classmethod
    def load(cls, model_path: str | Path) -> "UnigramTokenizer":
        """Load a tokenizer from a ``.model`` file, which only needs to exist on the machine that launches the job."""
        return cls(*read_model(model_path))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be non-null. Ties go to the shortest first piece."""
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, self._prefix)
        )
        data, offsets = _strings_to_buffers(prefixed)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = self._is_gap[data[:-1] * np.uint16(256) + data[1:]]
        is_start[offsets] = True
        word_offsets = np.flatnonzero(is_start)
        words = _buffers_to_strings(data, word_offsets).dictionary_encode()
        segmented = [
            self._viterbi(*_strings_to_buffers(chunk))
            for chunk in iter_slices(words.dictionary, _LATTICE_BYTES)
        ]
        ids = (
            pa.chunked_array(segmented, pa.list_(pa.int32()))
            .combine_chunks()
            .take(words.indices)
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, offsets)), ids.values
        )

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        unk_id = len(self._surfaces) - 1
        ids = sequences.flatten().fill_null(unk_id).to_numpy()
        data, offsets = _strings_to_buffers(
            self._surfaces.take(np.where(ids < 0, unk_id, np.minimum(ids, unk_id)))
        )
        token_counts = pc.list_value_length(sequences).fill_null(0).to_numpy()
        joined = _buffers_to_strings(
            data, offsets[lengths_to_offsets(token_counts)]
        ).to_pylist()
        return pa.array(
            [
                text.decode(errors="replace").removeprefix(self._prefix)
                for text in joined
            ],
            pa.string(),
        )

    def _viterbi(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Segment a batch of words. Splitting the lattice at positions that no piece spans keeps the loops short."""
        lattice, max_ends = self._lattice(data, offsets)
        ends = (
            np.flatnonzero(
                np.maximum.accumulate(max_ends) == np.arange(1, len(data) + 1)
            )
            + 1
        )
        sizes = np.diff(ends, prepend=0)
        best_scores = np.zeros(len(data) + 1)
        best_ids = np.zeros(len(data), np.int32)
        active = np.arange(len(ends))
        for distance in range(1, sizes.max() + 1):
            active = active[sizes[active] >= distance]
            positions = ends[active] - distance
            candidate_ids = lattice[positions]
            lengths = self._lengths[candidate_ids]
            path_scores = self._scores[candidate_ids] + best_scores[
                positions[:, None] + lengths
            ] * (lengths < distance)
            best_idx = np.arange(len(positions)), path_scores.argmax(axis=1)
            best_scores[positions], best_ids[positions] = (
                path_scores[best_idx],
                candidate_ids[best_idx],
            )

        is_token_start = np.zeros(len(data), bool)
        positions = ends - sizes
        while len(positions):
            is_token_start[positions] = True
            positions = positions + self._lengths[best_ids[positions]]
            positions, ends = positions[positions < ends], ends[positions < ends]
        token_starts = np.flatnonzero(is_token_start)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_starts, offsets).astype(np.int32),
            best_ids[token_starts],
        )

    def _lattice(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of the pieces starting at each byte, padded with -1, and the end offset of the longest."""
        entries = []
        piece_counts = np.ones(len(data), np.int64)
        max_ends = np.arange(1, len(data) + 1)
        for starts, ids in self._trie.matches(
            data, np.repeat(offsets[1:], np.diff(offsets))
        ):
            entries.append((starts, piece_counts[starts], ids))
            piece_counts[starts] += 1
            max_ends[starts] = starts + self._lengths[ids]
        lattice = np.full((len(data), piece_counts.max()), -1, np.int32)
        lattice[:, 0] = self._byte_ids[data]
        for starts, columns, ids in entries:
            lattice[starts, columns] = ids
        return lattice, max_ends


def encode_documents(documents: DataFrame, tokenizer: UnigramTokenizer) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to the original text. Texts are never truncated, and special token names
    are treated as plain text. Null and empty texts produce no tokens. Null and duplicate document ids pass through.
    Empty input returns no rows, and extra columns are ignored.
    """
    result_type = pa.struct(
        {
            "n_tokens": pa.int32(),
            "token_ids": pa.list_(pa.int32()),
            "round_trip": pa.bool_(),
        }
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        round_trip = pc.equal(tokenizer.decode(ids), texts)
        return pa.StructArray.from_arrays(
            [ids.value_lengths(), ids, round_trip], type=result_type
        )

    tokens = map_column(text_or_empty(), encode_batch, result_type, _MAX_SLICE_BYTES)
    return documents.select("doc_id", tokens.alias("tokens")).select(
        "doc_id", "tokens.*"
    )


def decode_documents(encoded: DataFrame, tokenizer: UnigramTokenizer) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    Null lists and control tokens decode to the empty string. A null or unknown token id decodes to U+2047 surrounded
    by spaces, and invalid UTF-8 bytes decode to U+FFFD.
    """
    text = map_column(
        col("token_ids").cast("array<bigint>"),
        lambda ids: tokenizer.decode(ids),
        pa.string(),
    )
    return encoded.select("doc_id", text.alias("text"))


def _decode_piece(piece: Piece) -> bytes:
    if piece.kind == BYTE:
        return bytes([int(piece.text.strip("<>"), 16)])
    return (
        {CONTROL: "", UNKNOWN: _UNKNOWN_TEXT}
        .get(piece.kind, piece.text)
        .replace(WHITESPACE_MARKER, " ")
        .encode()
    )


def _strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
