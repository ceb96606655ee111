"""Parse the fields needed for encoding from a SentencePiece model file (protobuf)."""

import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

SPACE_MARK = "▁"

# Enum values and field numbers from the published sentencepiece_model.proto.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
_UNIGRAM, _BPE = 1, 2
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

# Protobuf wire types: varint, and the two fixed-width types mapped to their size in bytes.
_VARINT, _FIXED_SIZES = 0, {1: 8, 5: 4}


class Piece(NamedTuple):
    text: str
    score: float
    kind: int = NORMAL


class PieceModel(NamedTuple):
    pieces: list[Piece]
    """Vocabulary pieces, ordered by token id."""

    merges: bool
    """True if scores are BPE merge priorities, False if they are unigram log probabilities."""

    dummy_prefix: bool
    """Whether a space is prepended to each text."""

    squeeze_spaces: bool
    """Whether leading and trailing spaces are trimmed and consecutive spaces are collapsed."""


def read_piece_model(path: str) -> PieceModel:
    """Read a BPE or unigram model with byte fallback. Raise ``ValueError`` if it can't be reproduced exactly."""
    fields = list(_fields(Path(path).read_bytes()))
    trainer = dict(_fields(dict(fields).get(_TRAINER, b"")))
    normalizer = dict(_fields(dict(fields).get(_NORMALIZER, b"")))
    pieces = [
        _parse_piece(dict(_fields(value)))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
    unsupported = {
        "a word or character vocabulary": model_type not in (_UNIGRAM, _BPE),
        "no byte fallback": sum(piece.kind == BYTE for piece in pieces) != 256,
        "user-defined or unused pieces": any(
            piece.kind in (USER_DEFINED, UNUSED) for piece in pieces
        ),
        "pieces that span words": any(
            SPACE_MARK in piece.text.lstrip(SPACE_MARK) for piece in pieces
        ),
        "a character map": normalizer.get(_CHARACTER_MAP),
        "unusual spaces": trainer.get(_SPACE_AS_SUFFIX)
        or not normalizer.get(_ESCAPE_SPACES, 1),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"{path} can't be compiled: it has {' and '.join(reasons)}")
    options = [
        bool(normalizer.get(option, 1)) for option in (_DUMMY_PREFIX, _SQUEEZE_SPACES)
    ]
    return PieceModel(pieces, model_type == _BPE, *options)


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(fields[_TEXT].decode(), score, fields.get(_KIND, NORMAL))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type in _FIXED_SIZES:
            value = _FIXED_SIZES[wire_type]
        else:
            value, position = _read_varint(message, position)
        if wire_type != _VARINT:
            value, position = message[position : position + value], position + value
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value = value | (message[position] & 0x7F) << shift
        shift = shift + 7
        position = position + 1
    return value | message[position] << shift, position + 1
