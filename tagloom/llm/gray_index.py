"""A hierarchical index for Hamming search over one page of 64-bit codes in Gray order."""

from collections.abc import Iterator

import numpy as np

ALL_BITS = np.uint64(2**64 - 1)

_FAN_OUT = 4
_SEARCH_BATCH_SIZE = 65_536


class GrayIndex:
    """A tree in which each node stores the bits common to all codes in its subtree.

    Adjacent codes in Gray order share many bits, so the tree is built bottom-up by grouping
    consecutive codes, then consecutive nodes. A node covers only the bits not fixed by an ancestor,
    so a search compares each bit once per root-to-leaf path while accumulating the Hamming
    distance.

    A code's mask marks which of its bits are known. A masked code can summarize a whole page, so
    the same structure also serves as the top-level index over pages.
    """

    def __init__(self, codes: np.ndarray, masks: np.ndarray | np.uint64 = ALL_BITS):
        ones, zeros = codes & masks, ~codes & masks
        levels = []
        while len(ones) > 1:
            group_starts = np.arange(0, len(ones), _FAN_OUT)
            shared_ones = np.bitwise_and.reduceat(ones, group_starts)
            shared_zeros = np.bitwise_and.reduceat(zeros, group_starts)
            parent_masks = np.repeat(shared_ones | shared_zeros, _FAN_OUT)[: len(ones)]
            levels.append((ones, (ones | zeros) & ~parent_masks))
            ones, zeros = shared_ones, shared_zeros
        self._levels = [(ones, ones | zeros), *reversed(levels)]

    def search(
        self,
        codes: np.ndarray,
        max_distance: int,
        equal_bits: int = 0,
        masks: np.ndarray | np.uint64 = ALL_BITS,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query positions, indexed positions) of matching codes in batches of bounded size.

        Codes match if their Hamming distance is at most ``max_distance`` and they agree on every
        bit set in ``equal_bits``.
        """
        masks = np.broadcast_to(masks, codes.shape)
        all_queries = np.arange(len(codes))
        stack = [
            (0, all_queries, np.zeros_like(all_queries), np.zeros(len(codes), np.uint8))
        ]
        while stack:
            depth, queries, nodes, distances = stack.pop()
            node_codes, node_masks = self._levels[depth]
            diff_bits = (
                (codes[queries] ^ node_codes[nodes])
                & node_masks[nodes]
                & masks[queries]
            )
            distances = distances + np.bitwise_count(diff_bits)
            candidates = (distances <= max_distance) & (
                diff_bits & np.uint64(equal_bits) == 0
            )
            if depth + 1 == len(self._levels):
                yield queries[candidates], nodes[candidates]
                continue
            candidates = np.flatnonzero(candidates)
            n_children = len(self._levels[depth + 1][0])
            for start in range(0, len(candidates), _SEARCH_BATCH_SIZE):
                indices = np.repeat(
                    candidates[start : start + _SEARCH_BATCH_SIZE], _FAN_OUT
                )
                children = (
                    nodes[indices] * _FAN_OUT + np.arange(len(indices)) % _FAN_OUT
                )
                indices = indices[children < n_children]
                children = children[children < n_children]
                stack.append(
                    (depth + 1, queries[indices], children, distances[indices])
                )
