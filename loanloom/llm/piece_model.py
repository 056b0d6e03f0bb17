"""Parser for SentencePiece model files, which are serialized protobuf messages."""

import struct
from collections.abc import Iterator
from enum import IntEnum
from pathlib import Path
from typing import NamedTuple

# The meta symbol that SentencePiece uses to escape spaces in pieces.
SPACE_MARK = "▁"

# Field numbers from the SentencePiece protobuf schema, one line per message type.
_PIECE = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

_UNIGRAM, _BPE = 1, 2
_VARINT, _FIXED_64, _SIZED, _FIXED_32 = 0, 1, 2, 5
_FIXED_BYTES = {_FIXED_32: 4, _FIXED_64: 8}


class PieceType(IntEnum):
    """Piece types defined by the SentencePiece schema."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry with spaces unescaped. Its id is its index in the vocabulary."""

    text: str
    score: float
    kind: PieceType


class PieceModel(NamedTuple):
    """A model's vocabulary, algorithm (BPE if `by_merges`, else unigram) and normalizer config."""

    pieces: list[Piece]
    by_merges: bool
    dummy_prefix: bool
    squeeze_spaces: bool
    character_map: bytes

    def ids(self, piece_type: PieceType) -> dict[str, int]:
        """Return a text-to-id mapping for pieces of the given type."""
        return {
            piece.text: i
            for i, piece in enumerate(self.pieces)
            if piece.kind == piece_type
        }


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire = divmod(tag, 8)
        if wire == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire == _SIZED
                else (_FIXED_BYTES[wire], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_iter_protobuf_fields(message))
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    text = fields[_TEXT].decode().replace(SPACE_MARK, " ")
    return Piece(text, score, PieceType(fields.get(_KIND, PieceType.NORMAL)))


def read_piece_model(path: str) -> PieceModel:
    """Read a unigram or BPE model with byte fallback. Raises ValueError for unsupported models."""
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    pieces = [_parse_piece(value) for number, value in fields if number == _PIECE]
    trainer_spec, normalizer_spec, denormalizer_spec = (
        dict(
            _iter_protobuf_fields(
                b"".join(value for number, value in fields if number == spec)
            )
        )
        for spec in (_TRAINER, _NORMALISER, _DENORMALISER)
    )
    algorithm = trainer_spec.get(_ALGORITHM, _UNIGRAM)
    feature_checks = {
        "an algorithm other than unigram or BPE": algorithm not in (_UNIGRAM, _BPE),
        "no byte fallback": not trainer_spec.get(_BYTE_FALLBACK),
        "spaces as suffixes": trainer_spec.get(_SPACE_AS_SUFFIX),
        "unescaped spaces": not normalizer_spec.get(_ESCAPE_SPACES, True),
        "rules for decoding": denormalizer_spec.get(_CHARACTER_MAP),
        "pieces that span words": any(
            " " in piece.text.lstrip(" ")
            for piece in pieces
            if piece.kind == PieceType.NORMAL
        ),
        "disabled pieces": any(piece.kind == PieceType.UNUSED for piece in pieces),
    }
    if unsupported := [
        feature for feature, present in feature_checks.items() if present
    ]:
        raise ValueError(
            f"{path} can't be compiled, since it has {' and '.join(unsupported)}"
        )
    return PieceModel(
        pieces,
        by_merges=algorithm == _BPE,
        dummy_prefix=bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
        squeeze_spaces=bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
        character_map=normalizer_spec.get(_CHARACTER_MAP, b""),
    )
