"""Parse SentencePiece model files."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

# Enum values for piece types and model types in the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2

# The symbol that represents a space within a piece.
SPACE_SYMBOL = "▁"


class PieceModel(NamedTuple):
    """A vocabulary indexed by piece id, along with its normalizer settings."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    adds_prefix: bool
    squeezes_spaces: bool


def parse_model(model_bytes: bytes) -> PieceModel:
    """Parse a unigram or BPE model that uses byte fallback and normalizes only spaces.

    Raises ``ValueError`` for other models, rather than tokenizing differently from SentencePiece.
    """
    messages: dict[int, list[bytes]] = {1: [], 2: [], 3: []}
    for field_number, value in _fields(model_bytes):
        messages.get(field_number, []).append(value)
    entries = [dict(_fields(entry)) for entry in messages[1]]
    trainer_spec, normalizer_spec = (
        dict(_fields(b"".join(messages[field]))) for field in (2, 3)
    )
    piece_types = [entry.get(3, NORMAL) for entry in entries]
    checks = {
        "is neither a unigram nor a BPE model": trainer_spec.get(3, UNIGRAM)
        not in (UNIGRAM, BPE),
        "has no byte fallback": piece_types.count(BYTE) != 256,
        "has user-defined or unused pieces": set(piece_types)
        - {NORMAL, UNKNOWN, CONTROL, BYTE},
        "marks the ends of words": trainer_spec.get(24),
        "has a character map": normalizer_spec.get(2),
        "does not mark spaces": not normalizer_spec.get(5, True),
    }
    if errors := [reason for reason, failed in checks.items() if failed]:
        raise ValueError(f"cannot use a model that {' and '.join(errors)}")
    return PieceModel(
        pieces=[entry[1].decode() for entry in entries],
        scores=[struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries],
        kinds=piece_types,
        is_bpe=trainer_spec.get(3) == BPE,
        adds_prefix=bool(normalizer_spec.get(3, True)),
        squeezes_spaces=bool(normalizer_spec.get(4, True)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a Protocol Buffers message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            if wire_type == 2:
                size, offset = _read_varint(message, offset)
            else:
                size = 8 if wire_type == 1 else 4
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << (7 * index)
        if byte < 0x80:
            return value, offset + index + 1
    raise ValueError("not a SentencePiece model")
