"""Hamming distance self-join of 64-bit keys using a binary trie, within a single task."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from tillhouse.llm.arrays import run_starts

KEY_BITS = 64

_PAIRS_PER_BATCH = 1 << 13
_PREFIX_MASKS = np.array(
    [((1 << depth) - 1) << (KEY_BITS - depth) for depth in range(KEY_BITS + 1)],
    np.uint64,
)


@dataclass(frozen=True)
class Trie:
    """A path-compressed binary trie. Leaves are stored first, in key order.

    Attributes:
        depth: Length in bits of the common prefix of all keys under each node.
        children: The two children of each internal node.
        first: The first leaf under each node.
        last: The last leaf under each node.
        ones: Mask of the bits that are set in all keys under each node.
        zeros: Mask of the bits that are unset in all keys under each node.
    """

    depth: np.ndarray
    children: np.ndarray
    first: np.ndarray
    last: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> Self:
        """Build a trie from sorted, distinct keys. Keys ``i`` and ``i + 1`` diverge at node ``len(keys) + i``."""
        n_leaves = len(keys)
        split_depth = KEY_BITS - np.searchsorted(
            ~_PREFIX_MASKS[::-1], keys[:-1] ^ keys[1:]
        )
        children = np.zeros((2 * n_leaves - 1, 2), np.int64)

        def find_ancestor(first: np.ndarray, last: np.ndarray) -> np.ndarray:
            prefix_len = KEY_BITS - np.searchsorted(
                ~_PREFIX_MASKS[::-1], keys[first] ^ keys[last]
            )
            right_start = np.searchsorted(
                keys, keys[last] & _PREFIX_MASKS[np.minimum(prefix_len + 1, KEY_BITS)]
            )
            return np.where(first == last, first, n_leaves + right_start - 1)

        splits = np.arange(n_leaves - 1)
        masks = _PREFIX_MASKS[split_depth]
        starts = np.searchsorted(keys, keys[:-1] & masks)
        stops = np.searchsorted(keys, keys[:-1] | ~masks, "right")
        children[n_leaves:, 0], children[n_leaves:, 1] = find_ancestor(
            starts, splits
        ), find_ancestor(splits + 1, stops - 1)

        first = np.append(np.arange(n_leaves), starts)
        last = np.append(np.arange(n_leaves), stops - 1)
        bounds = np.column_stack([first, last + 1]).ravel()
        padded = np.append(keys, keys[-1])
        ones, zeros = (
            np.bitwise_and.reduceat(bits, bounds)[::2].copy()
            for bits in (padded, ~padded)
        )
        return cls(
            np.append(np.full(n_leaves, KEY_BITS), split_depth),
            children,
            first,
            last,
            ones,
            zeros,
        )

    def close_pairs(
        self,
        max_distance: int,
        exact_bits: int = 0,
        predicate: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all leaf pairs within Hamming distance ``max_distance`` that match on the first ``exact_bits`` bits.

        Traverses both subtrees of each branch together, expanding the shallower node first. A node pair and its
        descendants are pruned as soon as their distance is certain to exceed the limit, or ``predicate`` is false.
        """
        stack = [
            tuple(self.children[(self.depth >= exact_bits) & (self.depth < KEY_BITS)].T)
        ]
        while stack:
            left, right = stack.pop()
            swap = self.depth[left] > self.depth[right]
            shallow = np.where(swap, right, left)
            deep = np.where(swap, left, right)
            depth = self.depth[shallow]
            is_close = (
                np.bitwise_count(
                    self.ones[left] & self.zeros[right]
                    | self.zeros[left] & self.ones[right]
                )
                <= max_distance
            )
            if predicate:
                is_close &= predicate(left, right)
            is_match = is_close & (depth == KEY_BITS)
            should_expand = is_close & (depth < KEY_BITS)
            if is_match.any():
                yield shallow[is_match], deep[is_match]
            left = self.children[shallow[should_expand]].ravel()
            right = np.repeat(deep[should_expand], 2)
            for start in range(0, len(left), _PAIRS_PER_BATCH):
                stack.append(
                    (
                        left[start : start + _PAIRS_PER_BATCH],
                        right[start : start + _PAIRS_PER_BATCH],
                    )
                )


def cluster_by_hamming_distance(
    keys: np.ndarray, max_distance: int, exact_bits: int = 0
) -> np.ndarray:
    """Return the index of the first key in each key's connected component. Keys must be sorted and distinct.

    Skips node pairs whose leaves are all connected already, to avoid enumerating every pair of near-duplicates.
    """
    trie, roots = Trie.of(keys), np.arange(len(keys))
    # A node's label is its leaves' union-find root if they all share one, or else its own index, which no leaf has.
    nodes = np.arange(len(trie.depth))
    labels = nodes.copy()
    for left, right in trie.close_pairs(
        max_distance, exact_bits, lambda left, right: labels[left] != labels[right]
    ):
        while (disjoint := roots[left] != roots[right]).any():
            left, right = roots[left[disjoint]], roots[right[disjoint]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((compressed := roots[roots]) != roots).any():
                roots = compressed
        run_ids = np.cumsum(run_starts(roots))
        labels[:] = np.where(
            run_ids[trie.first] == run_ids[trie.last], roots[trie.first], nodes
        )
    return roots
