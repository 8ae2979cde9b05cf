"""Read the vocabulary from a SentencePiece model file."""

import math
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _UNIGRAM = 3, 1
_CHARACTER_MAP, _ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES = 2, 3, 4
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

WHITESPACE_MARKER = "▁"


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry. Its index in the vocabulary is its token id, and ``score`` is a log probability."""

    text: str
    score: float = 0.0
    kind: int = NORMAL


def read_model(path: str | Path) -> tuple[list[Piece], bool]:
    """Return a model's pieces and whether it adds a whitespace marker (dummy prefix) before the first word.

    Unigram models store log probabilities. Other models store merge ranks, which follow frequency, so their log
    probabilities are estimated with Zipf's law. Raises ``ValueError`` if the model normalises its input.
    """
    fields = list(_fields(Path(path).read_bytes()))
    trainer, normalizer = (
        dict(_fields(dict(fields).get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALIZER)
    )
    if normalizer.get(_CHARACTER_MAP) or normalizer.get(
        _REMOVE_EXTRA_WHITESPACES, True
    ):
        raise ValueError(f"{path} normalises texts, which decoding could not undo")
    raw_pieces = [
        dict(_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    scores = [piece.get(_SCORE, 0.0) for piece in raw_pieces]
    kinds = [piece.get(_KIND, NORMAL) for piece in raw_pieces]
    if trainer.get(_MODEL_TYPE, _UNIGRAM) != _UNIGRAM:
        ranked_ids = sorted(
            (piece_id for piece_id, kind in enumerate(kinds) if kind == NORMAL),
            key=lambda i: -scores[i],
        )
        harmonic_sum = sum(1 / rank for rank in range(1, len(ranked_ids) + 1))
        for rank, piece_id in enumerate(ranked_ids, 1):
            scores[piece_id] = -math.log(rank * harmonic_sum)
    pieces = [
        Piece(piece[_TEXT].decode(), score, kind)
        for piece, score, kind in zip(raw_pieces, scores, kinds)
    ]
    return pieces, bool(normalizer.get(_ADD_DUMMY_PREFIX, True))


def _fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield protobuf (field number, value) pairs. The schema has only varint, length-delimited and float32 fields."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        byte, offset = message[offset], offset + 1
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
            continue
        size = read_varint() if wire_type == 2 else 4
        value, offset = message[offset : offset + size], offset + size
        yield field_number, value if wire_type == 2 else struct.unpack("<f", value)[0]
