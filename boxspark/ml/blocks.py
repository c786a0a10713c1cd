"""Cache feature vectors as NumPy blocks for iterative algorithms.

This is the only module that uses the RDD API, as Spark ML does internally. With a DataFrame, every
iteration would replan the query and convert all rows to arrays again.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from boxspark.operators.distribution import ensure_parallelism

Summary = TypeVar("Summary")

# Small enough that a block's distances to a few hundred points fit in the CPU cache.
BLOCK_ROWS = 1024

# Maximum number of partial results merged at each node of the tree reduction.
_FAN_IN = 64

# A block of rows: the row id hashes, which seed per-row random draws, and the feature vectors.
Block = tuple[np.ndarray, np.ndarray]


class Vectors:
    """Distributed vector blocks. Use as a context manager to cache them and unpersist on exit.

    Each pass sends a small function to the executors and merges small partial results, with no
    shuffle. Caching preserves lineage, so blocks on a lost executor are recomputed.
    """

    def __init__(self, blocks: RDD) -> None:
        self._blocks = blocks

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str], seed: int) -> "Vectors":
        """Build vectors from the given non-null double columns. ``df`` must have a ``row_id``."""
        hashed = ensure_parallelism(
            df.select(F.xxhash64("row_id", F.lit(seed)), *columns)
        )
        return cls(
            hashed.mapInArrow(_pack_blocks, "hashes binary, points binary").rdd.map(
                _unpack_block
            )
        )

    def __enter__(self) -> "Vectors":
        # Blocks are already bytes. Serialising them again would add decompression to every pass.
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        return self

    def __exit__(self, *exc_info) -> None:
        self._blocks.unpersist()

    def map(self, transform: Callable[[np.ndarray], np.ndarray]) -> "Vectors":
        """Apply ``transform`` to each block's vectors, preserving the row hashes."""
        return Vectors(self._blocks.mapValues(transform))

    def in_blocks_of(self, rows: int) -> "Vectors":
        """Rechunk into blocks of ``rows`` rows. Only a partition's last block may be shorter."""
        return Vectors(self._blocks.mapPartitions(partial(_rechunk_blocks, rows)))

    def evened_out(self) -> "Vectors":
        """Repartition blocks round-robin to balance the load across cores.

        Blocks are sorted within partitions so that sums are deterministic across runs.
        """
        cores = self._blocks.context.defaultParallelism
        n_partitions = cores * max(self._blocks.getNumPartitions() // cores, 1)
        indexed = self._blocks.mapPartitionsWithIndex(_index_blocks)
        return Vectors(
            indexed.repartitionAndSortWithinPartitions(n_partitions, sum).values()
        )

    def reduce(
        self,
        aggregate: Callable[[np.ndarray, np.ndarray], Summary],
        merge: Callable[[Summary, Summary], Summary] = np.add,
    ) -> Summary:
        """Aggregate all blocks in one pass. Raises ``ValueError`` if there are no rows."""
        depth = math.ceil(math.log(max(self._blocks.getNumPartitions(), 2), _FAN_IN))
        return self._blocks.map(lambda block: aggregate(*block)).treeReduce(
            merge, depth
        )


def pairwise_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the squared distance from every row of ``left`` to every row of ``right``."""
    # |a - b|^2 = -2 a.b + |a|^2 + |b|^2; adding two columns makes this a single matrix product.
    left_augmented = np.column_stack(
        [-2 * left, np.square(left).sum(axis=1), np.ones(len(left))]
    )
    right_augmented = np.column_stack(
        [right, np.ones(len(right)), np.square(right).sum(axis=1)]
    )
    squared_distances = left_augmented @ right_augmented.T
    return np.abs(squared_distances, out=squared_distances)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            rows = batch.slice(start, BLOCK_ROWS)
            hashes, *columns = (column.to_numpy() for column in rows.columns)
            yield pa.record_batch(
                {
                    "hashes": [hashes.tobytes()],
                    "points": [np.column_stack(columns).tobytes()],
                }
            )


def _rechunk_blocks(rows: int, blocks: Iterator[Block]) -> Iterator[Block]:
    remainder = None
    for block in blocks:
        hashes, points = (
            map(np.concatenate, zip(remainder, block)) if remainder else block
        )
        while len(hashes) >= rows:
            yield hashes[:rows], points[:rows]
            hashes, points = hashes[rows:], points[rows:]
        remainder = (hashes, points) if len(hashes) else None
    if remainder:
        yield remainder


def _index_blocks(
    partition: int, blocks: Iterator[Block]
) -> Iterator[tuple[tuple[int, int], Block]]:
    return (((partition, index), block) for index, block in enumerate(blocks))


def _unpack_block(row: Row) -> Block:
    hashes = np.frombuffer(row.hashes, np.uint64)
    return hashes, np.frombuffer(row.points).reshape(len(hashes), -1)
