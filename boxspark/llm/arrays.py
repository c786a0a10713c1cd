"""Texts, words and hashes as flat NumPy arrays, for work inside tasks.

A ragged array is a pair of flat ``values`` and ``offsets``: entry i is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterator[pa.RecordBatch]
Ragged = tuple[np.ndarray, np.ndarray]

BATCH_BYTES = 1 << 20

# The multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def split_batch_by_size(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int = BATCH_BYTES
) -> Batches:
    """Cut a batch between rows, into pieces whose ``sizes`` add up to about ``limit``."""
    cuts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes + 1)[:-1] // limit, prepend=-1)
    )
    return (
        batch.slice(first, end - first) for first, end in pairwise([*cuts, len(batch)])
    )


def limit_batch_bytes(
    batches: Batches, column: str = "text", limit: int = BATCH_BYTES
) -> Batches:
    """The same rows in batches of about ``limit`` bytes of text, which bounds a task's memory."""
    for batch in batches:
        yield from split_batch_by_size(
            batch, pc.binary_length(batch[column]).to_numpy(), limit
        )


def iter_row_groups(batches: Batches, *keys: str) -> Iterator[Iterator[dict]]:
    """The rows of batches that are sorted by ``keys``, group by group, read as they are needed."""
    rows = (row for batch in limit_batch_bytes(batches) for row in batch.to_pylist())
    return (group for _, group in groupby(rows, itemgetter(*keys)))


def to_long_batches(rows: Iterable[Sequence[int]], names: Sequence[str]) -> Batches:
    """Rows of integers as batches of long columns."""
    for some in batched(rows, 10_000):
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*some)], list(names)
        )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its length says, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def text_bytes(texts: pa.Array) -> Ragged:
    """The UTF-8 bytes of texts without nulls."""
    _, offsets, data = (
        texts.cast(pa.large_binary()).take(np.arange(len(texts))).buffers()
    )
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def byte_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def encode_in_parts(
    texts: Ragged, cuts: np.ndarray, encode: Callable[[pa.Array], Ragged]
) -> Ragged:
    """The token ids of texts, from one ``encode`` of each distinct part of them.

    ``cuts`` tells for every byte whether a part begins there. No token may reach across a cut.
    """
    data, offsets = texts
    begins = np.append(cuts, True)
    begins[offsets] = True
    bounds = np.flatnonzero(begins)
    parts = byte_strings(data, bounds).dictionary_encode()
    ids, starts = encode(parts.dictionary)
    chosen = parts.indices.to_numpy()
    lengths = np.diff(starts)[chosen]
    return (
        ids[concat_ranges(starts[chosen], lengths)],
        lengths_to_offsets(lengths)[bounds.searchsorted(offsets)],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of two hashes in their order."""
    return mix64(left * _GOLDEN_GAMMA + right)


def sliding_reduce(
    values: np.ndarray, width: int, combine: Callable = chain
) -> np.ndarray:
    """Combine every ``width`` consecutive values, by doubling. The two halves may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


class Words:
    """The words of some texts: the runs between ASCII white space, numbered across all texts."""

    def __init__(self, texts: pa.Array):
        ended = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        self.data, self.text_offsets = text_bytes(ended)
        in_word = (self.data != 32) & (self.data - np.uint8(9) > 4)
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.offsets = self.starts.searchsorted(self.text_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, taken eight bytes at a time."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        octets = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        head = octets[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = chain(lengths.astype(np.uint64), head)
        longer = np.flatnonzero(lengths > 8)
        for done in range(8, _LONG_WORD_BYTES, 8):
            left = lengths[longer] - done
            more = (
                octets[self.starts[longer] + done]
                & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            )
            hashes[longer] = chain(hashes[longer], more)
            longer = longer[left > 8]
        for word in longer:
            hashes[word] = xxhash.xxh3_64_intdigest(self.passage(word, word + 1))
        return hashes

    def windows(self, width: int) -> Ragged:
        """For each text, the words at which ``width`` consecutive words of it begin."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)

    def passage(self, first: int, end: int) -> bytes:
        """The words from ``first`` up to ``end``, with the white space between them."""
        return self.data[self.starts[first] : self.ends[end - 1]].tobytes()
