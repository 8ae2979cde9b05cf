"""A double-array trie of byte strings (J. Aoe, 1989), with search vectorised over start positions."""

from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np


class DoubleArrayTrie:
    """A trie rooted at node 0, where ``child = base[node] + byte`` is a valid transition if ``check[child] == node``."""

    def __init__(self, keys: Mapping[bytes, int]):
        bases, parents, values = {}, {}, {}
        occupied = bytearray([1]) + bytes(512)
        stack = [(0, 0, sorted(keys))]
        while stack:
            node, depth, subtree_keys = stack.pop()
            if subtree_keys and len(subtree_keys[0]) == depth:
                values[node], subtree_keys = keys[subtree_keys[0]], subtree_keys[1:]
            branches = {
                byte: list(child_keys)
                for byte, child_keys in groupby(subtree_keys, lambda key: key[depth])
            }
            if branches:
                bases[node] = _allocate_base(occupied, list(branches))
                parents.update({bases[node] + byte: node for byte in branches})
                stack += [
                    (bases[node] + byte, depth + 1, child_keys)
                    for byte, child_keys in branches.items()
                ]

        def to_array(entries: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied), default, np.int32)
            array[list(entries)] = list(entries.values())
            return array

        self.base = to_array(bases, 0)
        self.check = to_array(parents, -1)
        self.value = to_array(values, -1)

    def matches(
        self, data: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and values of the keys found in ``data``, for each key length 1, 2, ...

        A match that starts at offset i cannot extend past ``ends[i]``.
        """
        starts = np.arange(len(data))
        nodes, length = np.zeros(len(data), np.int32), 0
        while len(starts):
            children = self.base[nodes] + data[starts + length]
            exists = self.check[children] == nodes
            starts = starts[exists]
            nodes = children[exists]
            length = length + 1
            values = self.value[nodes]
            yield starts[values >= 0], values[values >= 0]
            in_bounds = starts + length < ends[starts]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]


def _allocate_base(occupied: bytearray, branches: list[int]) -> int:
    """Allocate the first base with a free cell for every branch, and pad ``occupied`` with trailing free cells."""
    cell = occupied.find(0, branches[0])
    while any(occupied[cell - branches[0] + byte] for byte in branches):
        cell = occupied.find(0, cell + 1)
    base = cell - branches[0]
    for byte in branches:
        occupied[base + byte] = 1
    occupied.extend(bytes(max(base + 1024 - len(occupied), 0)))
    return base
