"""Shingle sets and their parity sketches.

Every shingle flips one bit of a sketch. A shingle that two sets share flips the same bit in both,
so the Hamming distance of their sketches is at most the size of their symmetric difference.
"""

from bisect import bisect_left
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boxspark.llm import arrays
from boxspark.llm.arrays import Ragged

# Extra blocks, as a fraction of the number required by the pigeonhole principle. Each set can skip
# that many blocks, and skips those that are most frequent in the corpus.
SPARE_BLOCKS = 0.25
BITS_PER_SHINGLE = 4


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle, and a
    text with no words yields none.
    """
    words = arrays.Words(pc.ascii_lower(texts))
    hashes = words.hashes()
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    window_hashes = np.append(
        arrays.sliding_reduce(hashes, width), np.zeros(width, np.uint64)
    )
    for i in np.flatnonzero((words.counts > 0) & (words.counts < width)):
        word_hashes = hashes[words.offsets[i] : words.offsets[i + 1]]
        window_hashes[words.offsets[i]] = arrays.sliding_reduce(
            word_hashes, len(word_hashes)
        )[0] ^ np.uint64(len(word_hashes))
    shingles = window_hashes[arrays.concat_ranges(words.offsets[:-1], sizes)]
    offsets = arrays.lengths_to_offsets(sizes)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    distinct_mask = np.ones(len(shingles) + 1, bool)
    distinct_mask[1:-1] = shingles[1:] != shingles[:-1]
    distinct_mask[offsets] = True
    return (
        shingles[distinct_mask[:-1]],
        arrays.lengths_to_offsets(distinct_mask)[offsets],
    )


def set_digests(shingles: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Compute two 64-bit digests per set. Equal sets have equal digests."""
    prefix_sums = (
        _prefix_scan(np.add, values) for values in (shingles, arrays.mix64(shingles))
    )
    return [np.diff(sums[offsets]).view(np.int64) for sums in prefix_sums]


def dense_sketches(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack each set's sketch into a row of 64-bit words, with width based on the mean set size."""
    sizes = np.diff(offsets)
    width = 64 * (BITS_PER_SHINGLE * len(shingles) // (64 * len(sizes)) + 1)
    bits = np.repeat(np.arange(len(sizes)) * width, sizes) + (shingles % width).view(
        np.int64
    )
    parities = np.bincount(bits, minlength=len(sizes) * width).astype(np.uint8) & 1
    return np.packbits(parities).view(np.uint64).reshape(len(sizes), -1)


@dataclass(frozen=True)
class Similarity:
    """Match criterion: Jaccard similarity of at least ``threshold`` on ``width``-word shingles."""

    width: int
    threshold: Fraction

    def allows(self, difference, total_size):
        """Check if two sets are similar, given their symmetric difference and combined size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return difference * (denominator + numerator) <= total_size * (
            denominator - numerator
        )

    def slack(self, size):
        """Return the maximum symmetric difference between a set of ``size`` and any similar set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size * (denominator - numerator) // numerator

    @cached_property
    def band_tops(self) -> list[int]:
        """The maximum set size of each band. Similar sets fall in the same or adjacent bands."""
        upper_bounds = [1]
        growth = max(self.threshold**-2, Fraction(5, 4))
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append(int((upper_bounds[-1] + 1) * growth))
        return upper_bounds

    def bands(self, size: int) -> list[int]:
        """Return the bands a set is joined in. A pair is joined in the band of its smaller set."""
        band = bisect_left(self.band_tops, size)
        include_previous = (
            band > 0 and size * self.threshold <= self.band_tops[band - 1]
        )
        return [band - 1, band] if include_previous else [band] if size else []

    def block_keys(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[Ragged, np.ndarray]:
        """Return each set's join keys, one per sketch block, and how many of them can be skipped.

        Within a band, a sketch has more blocks than the maximum Hamming distance between similar
        sets, so some of their blocks must match. A block is 2**32 bits wide to avoid accidental
        collisions between unrelated sets, and is never materialized: its key is a hash of the band,
        the block index and the set bits.

        The lowest bit of a key is the parity of its band, and indexes the set's two spare block
        counts.
        """
        sizes = np.diff(offsets)
        set_bands = [
            (i, band)
            for i, size in enumerate(sizes.tolist())
            for band in self.bands(size)
        ]
        set_ids, bands = np.array(set_bands, np.int64).reshape(-1, 2).T
        upper_bounds = np.array(self.band_tops)[bands]
        counts = sizes[set_ids]
        n_blocks = (
            np.ceil((self.slack(upper_bounds) + 1) * (1 + SPARE_BLOCKS)).astype(
                np.int64
            )
            + 2
        )
        block_offsets = arrays.lengths_to_offsets(n_blocks)

        # The high 32 bits of a hash select the block, so sorted shingles are grouped by block.
        hashes = shingles[arrays.concat_ranges(offsets[set_ids], counts)]
        blocks = (hashes >> 32).view(np.int64) * np.repeat(n_blocks, counts) >> 32
        block_sizes = np.bincount(
            blocks + np.repeat(block_offsets[:-1], counts), minlength=block_offsets[-1]
        )
        prefix_xors = _prefix_scan(np.bitwise_xor, arrays.mix64(hashes << 32 | 1))[
            arrays.lengths_to_offsets(block_sizes)
        ]

        block_ids = arrays.concat_ranges(bands << 32, n_blocks).view(np.uint64)
        keys = (
            arrays.chain(block_ids, prefix_xors[1:] ^ prefix_xors[:-1]) << 1
            | block_ids >> 32 & 1
        )
        spare_counts = np.zeros((len(sizes), 2), np.int32)
        spare_counts[set_ids, bands & 1] = (
            n_blocks - self.slack(np.minimum(counts, upper_bounds)) - 1
        )
        return (
            keys.view(np.int64),
            block_offsets[set_ids.searchsorted(np.arange(len(offsets)))],
        ), spare_counts


def _prefix_scan(operation: np.ufunc, values: np.ndarray) -> np.ndarray:
    return np.append(np.uint64(0), operation.accumulate(values))
