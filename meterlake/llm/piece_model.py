"""Parse the vocabulary from a SentencePiece model's protobuf file."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

# Field numbers and enum values of the public sentencepiece_model.proto.
_MODEL_PIECES = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_END_ID = 42
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_COLLAPSE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE = 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

SPACE_MARK = "▁"

_VARINT, _DELIMITED = 0, 2
_FIXED_WIRE_TYPE_SIZES = {1: 8, 5: 4}


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary indexed by token id: each piece's text (with space markers unescaped), merge score and type."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    end_id: int
    leading_space: bool
    unknown_surface: str

    @classmethod
    def read(cls, path: str | Path) -> "PieceModel":
        """Read a local model file. Only BPE models with byte fallback and no input normalisation are supported."""
        model = _fields(Path(path).read_bytes())
        trainer, normalizer = (
            _parse_last_field_values(b"".join(model[field]))
            for field in (_MODEL_TRAINER, _MODEL_NORMALIZER)
        )
        pieces = [_parse_last_field_values(piece) for piece in model[_MODEL_PIECES]]
        piece_types = tuple(piece.get(_PIECE_TYPE, NORMAL) for piece in pieces)
        unsupported = {
            "is not a merge (BPE) model": trainer.get(_MODEL_TYPE) != _BPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "marks spaces in another way": trainer.get(_SPACE_AS_SUFFIX)
            or not normalizer.get(_ESCAPE_SPACES, 1),
            "normalises its input": normalizer.get(_CHARACTER_MAP)
            or normalizer.get(_COLLAPSE_SPACES, 1),
            "has user-defined or unused pieces": set(piece_types)
            - {NORMAL, UNKNOWN, CONTROL, BYTE},
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(f"{path} {' and '.join(reasons)}")
        return cls(
            pieces=tuple(
                piece[_PIECE_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces
            ),
            scores=tuple(
                struct.unpack("<f", piece.get(_PIECE_SCORE, bytes(4)))[0]
                for piece in pieces
            ),
            kinds=piece_types,
            end_id=trainer.get(_END_ID, 2),
            leading_space=bool(normalizer.get(_DUMMY_PREFIX, 1)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        )


def _parse_last_field_values(message: bytes) -> dict:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values by field number: integers for varints, otherwise raw bytes."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == _DELIMITED
                else (_FIXED_WIRE_TYPE_SIZES[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] >= 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
