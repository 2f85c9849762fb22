"""Reading a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Field numbers and enum values for the model file, which is a single protobuf message.
PIECE, TRAINER, NORMALISER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_TYPE = 1, 2, 3
MODEL_TYPE = 3
SPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
CHARACTER_MAP = 2
ADD_PREFIX = 3
SQUEEZE_SPACES = 4
ESCAPE_SPACES = 5
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
UNIGRAM, BPE = 1, 2

SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """The text, score and type of each piece, indexed by id, plus the encoding and normalisation settings."""

    pieces: list[str]
    scores: list[float]
    types: list[int]
    is_bpe: bool
    adds_prefix: bool
    squeezes_spaces: bool
    character_map: bytes


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (data[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
        if data[offset - 1] < 0x80:
            return value, offset


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + length]
            offset = offset + length
        yield field_number, value


def _parse_section(
    fields: list[tuple[int, int | bytes]], section: int
) -> dict[int, int | bytes]:
    """Parse an embedded message that may be split into several parts, keeping the last value of each field."""
    return dict(
        _iter_protobuf_fields(
            b"".join(value for field_number, value in fields if field_number == section)
        )
    )


def read_piece_model(path: str | Path) -> PieceModel:
    """Read a BPE or unigram model with byte fallback. Raise ``ValueError`` if its exact encoding is unsupported."""
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    pieces = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == PIECE
    ]
    trainer = _parse_section(fields, TRAINER)
    normaliser = _parse_section(fields, NORMALISER)
    types = [piece.get(PIECE_TYPE, NORMAL) for piece in pieces]
    unsupported = {
        "is neither BPE nor unigram": trainer.get(MODEL_TYPE, UNIGRAM)
        not in (UNIGRAM, BPE),
        "has no byte fallback": not trainer.get(BYTE_FALLBACK),
        "has user-defined or unused pieces": USER_DEFINED in types or UNUSED in types,
        "does not mark spaces before words": trainer.get(SPACE_AS_SUFFIX)
        or not normaliser.get(ESCAPE_SPACES, True),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"cannot use {path}: it {' and '.join(reasons)}")
    return PieceModel(
        pieces=[piece[PIECE_TEXT].decode() for piece in pieces],
        scores=[
            struct.unpack("<f", piece.get(PIECE_SCORE, bytes(4)))[0] for piece in pieces
        ],
        types=types,
        is_bpe=trainer.get(MODEL_TYPE) == BPE,
        adds_prefix=bool(normaliser.get(ADD_PREFIX, True)),
        squeezes_spaces=bool(normaliser.get(SQUEEZE_SPACES, True)),
        character_map=normaliser.get(CHARACTER_MAP, b""),
    )
