"""A double-array trie over bytes."""

from collections import deque
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np

ROOT = 0
NONE = -1


class DoubleArray(NamedTuple):
    """A trie where node n transitions on byte b to ``base[n] + b`` if ``check[base[n] + b] == n``.

    ``value`` holds the value of the key that ends at a node, or ``NONE``. The arrays are padded so
    that looking up any byte from any node stays in bounds.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    def prefixes(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run a common prefix search in ``data`` from each of ``starts`` up to its limit.

        All searches advance one byte per step. Each step yields its matches' starts, ends and values.
        """
        nodes, ends = np.full(len(starts), ROOT), starts
        while len(starts):
            children = self.base[nodes] + data.take(ends, mode="clip")
            active = np.flatnonzero((self.check[children] == nodes) & (ends < limits))
            starts, limits = starts[active], limits[active]
            nodes, ends = children[active], ends[active] + 1
            matches = np.flatnonzero((values := self.value[nodes]) != NONE)
            yield starts[matches], ends[matches], values[matches]


def build_trie(values: Mapping[bytes, int]) -> DoubleArray:
    """Build the trie breadth-first, using first-fit allocation for each node's children."""
    capacity = 2 * sum(map(len, values)) + 1024
    base = [0] * capacity
    check = [NONE] * capacity
    value = [NONE] * capacity
    occupied, end = bytearray(capacity), 256
    # A single child fits any free slot. For multiple children, search only near the end.
    first_free = 256
    queue = deque([(ROOT, 0, sorted(values))])
    while queue:
        node, depth, keys = queue.popleft()
        if keys and len(keys[0]) == depth:
            value[node] = values[keys.pop(0)]
        if not keys:
            continue
        if len(occupied) < end + 768:
            for slots, fill_value in (
                (base, 0),
                (check, NONE),
                (value, NONE),
                (occupied, 0),
            ):
                slots.extend([fill_value] * len(slots))
        children = {
            byte: list(child_keys)
            for byte, child_keys in groupby(keys, lambda key: key[depth])
        }
        min_byte, *other_bytes = children
        first_free = occupied.find(0, first_free)
        slot = (
            occupied.find(0, max(first_free, end - 256)) if other_bytes else first_free
        )
        while any(occupied[slot - min_byte + byte] for byte in other_bytes):
            slot = occupied.find(0, slot + 1)
        base[node] = slot - min_byte
        for byte, child_keys in children.items():
            child = base[node] + byte
            occupied[child], check[child], end = 1, node, max(end, child + 1)
            queue.append((child, depth + 1, child_keys))
    return DoubleArray(
        *(np.array(slots[: end + 256], np.int32) for slots in (base, check, value))
    )
