"""Parser for SentencePiece model files."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path

# The symbol SentencePiece uses to escape spaces.
SPACE_MARKER = "▁"

# Field numbers and model type enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    """Supported piece types."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    BYTE = 6


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry, with space markers in its text replaced by spaces."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class SentencePieceModel:
    """A vocabulary ordered by token id, with its normalisation and segmentation settings."""

    pieces: tuple[Piece, ...]
    is_bpe: bool
    dummy_prefix: bool
    squeeze_spaces: bool
    unknown_surface: str

    def ids_of(self, piece_type: PieceType) -> dict[str, int]:
        """Map text to token id for all pieces of the given type."""
        return {
            piece.text: token_id
            for token_id, piece in enumerate(self.pieces)
            if piece.kind == piece_type
        }

    @classmethod
    def read(cls, path: str) -> SentencePieceModel:
        """Load a BPE or unigram model with byte fallback. Raise ``ValueError`` if unsupported."""
        fields = list(_fields(Path(path).read_bytes()))
        entries = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer_spec = dict(_fields(dict(fields).get(_TRAINER, b"")))
        normaliser_spec = dict(_fields(dict(fields).get(_NORMALISER, b"")))
        unsupported = {
            "word or character segmentation": trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
            > _BPE,
            "no byte fallback": not trainer_spec.get(_BYTE_FALLBACK),
            "spaces as suffixes": trainer_spec.get(_SPACE_AS_SUFFIX),
            "unescaped spaces": not normaliser_spec.get(_ESCAPE_SPACES, True),
            "a character map": normaliser_spec.get(_CHARACTER_MAP),
            "user-defined or unused pieces": {
                e.get(_KIND, PieceType.NORMAL) for e in entries
            }
            - {*PieceType},
        }
        if found := [
            feature for feature, is_present in unsupported.items() if is_present
        ]:
            raise ValueError(
                f"{path} isn't supported, because it has {' and '.join(found)}"
            )
        return cls(
            pieces=tuple(_parse_piece(entry) for entry in entries),
            is_bpe=trainer_spec.get(_MODEL_TYPE) == _BPE,
            dummy_prefix=bool(normaliser_spec.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normaliser_spec.get(_SQUEEZE_SPACES, True)),
            unknown_surface=trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        )


def _parse_piece(entry: dict) -> Piece:
    (score,) = struct.unpack("<f", entry.get(_SCORE, bytes(4)))
    text = entry[_TEXT].decode().replace(SPACE_MARKER, " ")
    return Piece(text, score, PieceType(entry.get(_KIND, PieceType.NORMAL)))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
