"""Find long token sequences repeated across pages, using a suffix array of their concatenation."""

import numpy as np


def suffix_array(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of non-negative tokens, sorted on at least ``depth`` leading tokens.

    Uses prefix doubling: each pass sorts only the suffixes that are still tied, by the rank of the
    suffix that follows their common prefix.
    """
    n = len(tokens)
    token_bits = int(tokens.max(initial=0) + 1).bit_length()
    prefix_len = 62 // token_bits
    padded = np.append(tokens + 1, np.zeros(prefix_len, np.int64))
    keys = sum(
        padded[i : i + n] << token_bits * (prefix_len - 1 - i)
        for i in range(prefix_len)
    )
    order = np.arange(n)
    tied = np.arange(n)
    ranks = np.zeros(n + 1, np.int64)
    while True:
        key_order = np.argsort(keys)
        order[tied] = order[tied][key_order]
        is_first = np.diff(keys[key_order], prepend=-1, append=-1) != 0
        if prefix_len >= depth or is_first.all():
            return order
        ranks[order[tied]] = np.maximum.accumulate(np.where(is_first[:-1], tied, 0)) + 1
        tied = tied[~(is_first[:-1] & is_first[1:])]
        keys = (
            ranks[order[tied]] * (n + 1)
            + ranks[np.minimum(order[tied] + prefix_len, n)]
        )
        prefix_len *= 2


def lcp_array(tokens: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor, capped at ``depth``."""
    padded = np.append(tokens, -1)
    lengths = np.zeros(len(order), np.int32)
    matching = np.arange(1, len(order))
    for offset in range(depth):
        matching = matching[
            padded[order[matching] + offset] == padded[order[matching - 1] + offset]
        ]
        lengths[matching] += 1
    return lengths


def find_shared_ngrams(
    tokens: np.ndarray, pages: np.ndarray, length: int, min_pages: int
) -> np.ndarray:
    """Return one start offset per n-gram of ``length`` tokens found in ``min_pages`` or more pages.

    ``pages`` gives each token's page, in ascending order. A longer repeat is the union of its
    n-grams, and suffixes that start with the same n-gram are adjacent in the suffix array.
    """
    order = suffix_array(tokens, length)
    intervals = np.cumsum(lcp_array(tokens, order, length) < length)
    is_frequent = np.bincount(intervals)[intervals] >= min_pages
    starts = order[is_frequent]
    intervals = intervals[is_frequent]
    within_page = (
        np.append(pages, np.full(length, -1))[starts + length - 1] == pages[starts]
    )
    starts = starts[within_page]
    intervals = intervals[within_page]
    n_pages = np.bincount(np.unique(intervals << 32 | pages[starts]) >> 32)
    return starts[
        (np.diff(intervals, prepend=-1) > 0) & (n_pages[intervals] >= min_pages)
    ]
