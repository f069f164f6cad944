"""Distances and nearest-neighbour search within one task, on matrices with one row per vector."""

from collections.abc import Iterator

import numpy as np

DISTANCE_BATCH_SIZE = 500_000
# Half squared distances that round to the same multiple of this value are treated as ties.
TIE_TOLERANCE = 1e-9

_SCREENING_BATCH_SIZE = 8_000_000
_SCREENING_GROUPS = 1_024


def pairwise_squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances. Rounding can make values slightly negative."""
    sq_dists = (-2 * points) @ others.T
    sq_dists += np.einsum("ij,ij->i", others, others)
    sq_dists += np.einsum("ij,ij->i", points, points)[:, None]
    return sq_dists


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return each point's nearest centroid index. Ties within rounding error go to the first."""
    return pairwise_squared_distances(points, centroids).round(12).argmin(axis=1)


def top_n_per_group(
    groups: np.ndarray, n: int, *sort_keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return indexes and ranks of the top ``n`` items per group. ``groups`` must be ascending."""
    ranks = np.arange(len(groups)) - np.searchsorted(groups, groups) + 1
    indexes = np.lexsort((*sort_keys[::-1], groups))
    return indexes[ranks <= n], ranks[ranks <= n].astype(np.int32)


def _generate_candidates(
    probes: np.ndarray, matches: np.ndarray, n: int
) -> Iterator[tuple]:
    """Yield probe indexes, match indexes and squared distances covering each probe's top ``n``.

    All pairs are screened in single precision. Only those that could be in the top ``n``, allowing
    for rounding error, are then recomputed in double precision.
    """
    mean = matches.mean(axis=0)
    probes, matches = probes - mean, matches - mean
    match_sq_norms = np.einsum("ij,ij->i", matches, matches)
    # The n-th smallest group minimum bounds the n-th smallest distance, which avoids a full sort.
    n_groups = min(len(matches), max(_SCREENING_GROUPS, 4 * n))
    kth = min(n, n_groups) - 1
    # One matmul gives each squared distance minus the probe's squared norm, preserving the ranking.
    right = np.zeros(
        (len(matches) + -len(matches) % n_groups, len(mean) + 1), np.float32
    )
    right[: len(matches), :-1], right[: len(matches), -1] = matches, match_sq_norms
    buffer = np.empty(
        (min(512, max(1, _SCREENING_BATCH_SIZE // len(right))), len(right)), np.float32
    )
    for start in range(0, len(probes), len(buffer)):
        batch = probes[start : start + len(buffer)]
        left = np.column_stack([-2 * batch, np.ones(len(batch))]).astype(np.float32)
        approx_dists = np.matmul(left, right.T, out=buffer[: len(batch)])
        approx_dists[:, len(matches) :] = np.inf
        approx_dists = approx_dists.reshape(len(batch), -1, n_groups)
        minima = approx_dists.min(axis=1)
        probe_sq_norms = np.einsum("ij,ij->i", batch, batch)
        max_error = (
            (len(mean) + 3)
            * np.finfo(np.float32).eps
            * (probe_sq_norms + 2 * match_sq_norms.max())
        )
        thresholds = np.partition(minima, kth)[:, kth] + max_error + 4 * TIE_TOLERANCE
        rows, groups = np.nonzero(minima <= thresholds[:, None])
        hits, members = np.nonzero(
            approx_dists[rows, :, groups] <= thresholds[rows, None]
        )
        rows = rows[hits]
        columns = members * n_groups + groups[hits]
        unique_columns, inverse = np.unique(columns, return_inverse=True)
        products = (batch @ matches[unique_columns].T)[rows, inverse]
        yield start + rows, columns, probe_sq_norms[rows] + match_sq_norms[
            columns
        ] - 2 * products


def find_nearest_neighbours(
    probe_ids: np.ndarray,
    probes: np.ndarray,
    match_ids: np.ndarray,
    matches: np.ndarray,
    k: int,
    skip_self: bool,
) -> Iterator[dict[str, np.ndarray]]:
    """Yield each probe's ``k`` nearest matches in columnar batches, ranked by ``tie_group``, id."""
    for rows, columns, sq_dists in _generate_candidates(probes, matches, k + skip_self):
        if skip_self:
            not_self = probe_ids[rows] != match_ids[columns]
            rows = rows[not_self]
            columns = columns[not_self]
            sq_dists = sq_dists[not_self]
        half_sq_dists = np.maximum(sq_dists, 0) / 2
        tie_groups = np.rint(half_sq_dists / TIE_TOLERANCE)
        top_k, ranks = top_n_per_group(rows, k, tie_groups, match_ids[columns])
        yield {
            "probe_id": probe_ids[rows[top_k]],
            "rank": ranks,
            "match_id": match_ids[columns[top_k]],
            "half_square": half_sq_dists[top_k],
            "tie_group": tie_groups[top_k],
        }
