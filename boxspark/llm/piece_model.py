"""Reader for the vocabulary (pieces and log scores) of a SentencePiece model file."""

import math
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

SPACE_MARKER = "▁"

# Piece types, the unigram model type and field numbers of the SentencePiece file format.
_NORMAL = 1
_UNKNOWN = 2
_USER_DEFINED = 4
_BYTE = 6
_UNIGRAM = 1
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_MODEL_TYPE, _MARKER_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4


@dataclass(frozen=True)
class Vocabulary:
    """Piece ``surfaces`` and ``scores`` indexed by ID, with space markers decoded to spaces."""

    surfaces: list[bytes]
    scores: list[float]
    matchable: dict[bytes, int]
    byte_ids: list[int]
    dummy_prefix: bool


def read_vocabulary(path: str) -> Vocabulary:
    """Read the vocabulary of a lossless model (byte fallback and no input normalisation).

    A unigram model stores log-probabilities. A BPE model stores only piece ranks, so probabilities
    are estimated with Zipf's law: the piece of rank r has probability proportional to 1 / r.
    """
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    trainer, normalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(n, b"")))
        for n in (_TRAINER, _NORMALIZER)
    )
    surfaces = []
    scores = []
    surface_to_id = {}
    byte_to_id = {}
    pieces = (
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    )
    for piece_id, piece in enumerate(pieces):
        text = piece[_PIECE_TEXT].decode()
        piece_type = piece.get(_PIECE_TYPE, _NORMAL)
        surface = b""
        if piece_type in (_NORMAL, _USER_DEFINED):
            surface = text.replace(SPACE_MARKER, " ").encode()
            surface_to_id[surface] = piece_id
        elif piece_type == _BYTE:
            surface = bytes([int(text.strip("<>"), 16)])
            byte_to_id[surface[0]] = piece_id
        elif piece_type == _UNKNOWN:
            surface = " ⁇ ".encode()
        surfaces.append(surface)
        scores.append(struct.unpack("<f", piece.get(_PIECE_SCORE, bytes(4)))[0])

    if len(byte_to_id) < 256:
        raise ValueError(f"{path} has no byte fallback")
    if normalizer.get(_CHARACTER_MAP) or normalizer.get(_SQUEEZE_SPACES, True):
        raise ValueError(f"{path} normalises its input")
    if trainer.get(_MARKER_AS_SUFFIX):
        raise ValueError(f"{path} puts the white-space marker after words")
    if trainer.get(_MODEL_TYPE, _UNIGRAM) != _UNIGRAM:
        ranked_ids = sorted(
            surface_to_id.values(), key=lambda piece_id: (-scores[piece_id], piece_id)
        )
        harmonic_sum = sum(1 / rank for rank in range(1, len(ranked_ids) + 1))
        for rank, piece_id in enumerate(ranked_ids, 1):
            scores[piece_id] = -math.log(rank * harmonic_sum)
    byte_ids = [byte_to_id[byte] for byte in range(256)]
    return Vocabulary(
        surfaces,
        scores,
        surface_to_id,
        byte_ids,
        bool(normalizer.get(_DUMMY_PREFIX, 1)),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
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
