"""A static range asymmetric numeral system (rANS) codec for blocks of token ids.

All blocks share one frequency table and are otherwise independent. Within a block, id i belongs to
lane ``i % lanes``. Lanes are interleaved coders that advance in lockstep and write to one stream of
32-bit words, so each step is a few vectorised operations. Frame layout (little-endian):

    header       magic, CRC-32 of the table, number of ids, lanes, steps per segment
    checkpoints  per segment: offset into the words, CRC-32 of its ids, state of every lane
    words        the encoded stream
    trailer      CRC-32 of all the above

Checkpoints allow random access: a segment can be decoded without decoding earlier segments.
"""

import struct
import zlib
from collections.abc import Sequence

import numpy as np

SCALE_BITS = 20
LANES = 1024
SEGMENT_STEPS = 256

_MAGIC = b"rAN1"
_HEADER_FORMAT = "<4sIQII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
# Renormalisation keeps states between this bound and 2**63.
_STATE_LOWER_BOUND = np.uint64(1 << 31)


class CorruptBlockError(ValueError):
    """Raised when a frame is corrupt or was encoded with a different frequency table."""


def checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of ``ids`` as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Quantise ``counts`` to frequencies summing to 2**SCALE_BITS. Nonzero counts stay nonzero."""
    is_present = counts > 0
    free_slots = (1 << SCALE_BITS) - int(is_present.sum())
    if free_slots < 0:
        raise ValueError(f"at most {1 << SCALE_BITS} different ids can be coded")
    frequencies = (counts * (free_slots / max(counts.sum(), 1))).astype(
        np.int64
    ) + is_present
    frequencies[counts.argmax()] += (1 << SCALE_BITS) - frequencies.sum()
    return frequencies


class Coder:
    """Encodes and decodes frames using a frequency table from ``scale_counts``."""

    def __init__(self, frequencies: Sequence[int] | np.ndarray):
        self.frequencies = np.asarray(frequencies, np.uint64)
        self.floors = np.cumsum(self.frequencies) - self.frequencies
        self.id_of_slot = np.repeat(
            np.arange(len(frequencies), dtype=np.int32), frequencies
        )
        self.table_checksum = checksum(self.frequencies)

    def encode(self, ids: np.ndarray) -> bytes:
        # Use fewer lanes for short blocks, because each lane costs eight bytes per checkpoint.
        lanes = min(LANES, len(ids) // SEGMENT_STEPS + 1)
        ids_by_step = np.append(ids, np.repeat(ids[-1:], -len(ids) % lanes)).reshape(
            -1, lanes
        )
        frequencies = self.frequencies[ids_by_step]
        cum_frequencies = self.floors[ids_by_step]
        if not frequencies.all():
            raise ValueError("an id is missing from the frequency table")
        checkpoints = np.zeros(
            -(-len(ids_by_step) // SEGMENT_STEPS), _checkpoint_dtype(lanes)
        )
        states = np.full(lanes, _STATE_LOWER_BOUND)
        words = []
        n_written = 0
        # Encode in reverse, because rANS decoding is last-in, first-out.
        for step in reversed(range(len(ids_by_step))):
            renorm_lanes = np.flatnonzero(
                states >= frequencies[step] << (63 - SCALE_BITS)
            )
            words.append(states[renorm_lanes].astype("<u4").tobytes())
            n_written += len(renorm_lanes)
            states[renorm_lanes] >>= 32
            quotients, remainders = np.divmod(states, frequencies[step])
            states = (quotients << SCALE_BITS) + remainders + cum_frequencies[step]
            if step % SEGMENT_STEPS == 0:
                segment = ids_by_step[step : step + SEGMENT_STEPS]
                checkpoints[step // SEGMENT_STEPS] = (
                    n_written,
                    checksum(segment),
                    states,
                )
        checkpoints["offset"] = n_written - checkpoints["offset"]
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, self.table_checksum, len(ids), lanes, SEGMENT_STEPS
        )
        body = b"".join([header, checkpoints.tobytes(), *reversed(words)])
        return body + _crc_trailer(body)

    def decode(
        self, frame: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return the ids at positions ``[start, stop)``, decoding only the segments needed."""
        body, trailer = frame[:-4], frame[-4:]
        if len(body) < _HEADER_BYTES or _crc_trailer(body) != trailer:
            raise CorruptBlockError("the frame does not match its checksum")
        magic, table_checksum, n_ids, lanes, segment_steps = struct.unpack_from(
            _HEADER_FORMAT, body
        )
        if (magic, table_checksum) != (_MAGIC, self.table_checksum):
            raise CorruptBlockError("the frame has another format or frequency table")
        size = lanes * segment_steps
        checkpoints = np.frombuffer(
            body, _checkpoint_dtype(lanes), -(-n_ids // size), _HEADER_BYTES
        )
        words = np.frombuffer(body, "<u4", offset=_HEADER_BYTES + checkpoints.nbytes)
        stop = n_ids if stop is None else min(stop, n_ids)
        if start >= stop:
            return np.empty(0, np.int32)
        segments = [
            self._segment(
                checkpoints[i], words, -(-min(size, n_ids - i * size) // lanes)
            )
            for i in range(start // size, -(-stop // size))
        ]
        return np.concatenate(segments)[start % size :][: stop - start]

    def _segment(
        self, checkpoint: np.void, words: np.ndarray, n_steps: int
    ) -> np.ndarray:
        states = checkpoint["states"].copy()
        offset = int(checkpoint["offset"])
        ids_by_step = np.empty((n_steps, len(states)), np.int32)
        for ids in ids_by_step:
            slots = states & ((1 << SCALE_BITS) - 1)
            ids[:] = self.id_of_slot[slots]
            states = (
                self.frequencies[ids] * (states >> SCALE_BITS)
                + slots
                - self.floors[ids]
            )
            renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            states[renorm_lanes] = (
                states[renorm_lanes] << 32 | words[offset : offset + len(renorm_lanes)]
            )
            offset += len(renorm_lanes)
        if checksum(ids_by_step) != checkpoint["checksum"]:
            raise CorruptBlockError("the decoded ids do not match their checksum")
        return ids_by_step.ravel()


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype(
        [("offset", "<u4"), ("checksum", "<u4"), ("states", "<u8", (lanes,))]
    )


def _crc_trailer(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(4, "little")
