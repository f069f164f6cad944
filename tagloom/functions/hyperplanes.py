"""Random-hyperplane LSH for unit vectors, with multi-probe bucket selection.

``projections`` holds, for each vector, table and bit, the dot product of the vector with a Gaussian
normal. A neighbour at angle t falls on the same side with probability Phi(|projection| / tan t),
independently for each plane. This gives the probability that a query's buckets contain any
neighbour closer than its current worst match. Multi-probing raises that probability by trying both
values of the query's least certain bits.
"""

import math

import numpy as np

CODE_BITS = 32

_Z_SCORES = np.linspace(0, 8, 801)
_NORMAL_CDF = np.array([(1 + math.erf(z / 2**0.5)) / 2 for z in _Z_SCORES])


def _bit_weights(n_bits: int) -> np.ndarray:
    """Return bit weights, most significant first, so a shorter code is a prefix of the full one."""
    return 1 << np.arange(n_bits, dtype=np.int64)[::-1]


def project_onto_planes(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    return np.tensordot(vectors, planes, (1, 2))


def to_hash_codes(projections: np.ndarray) -> np.ndarray:
    return (projections > 0) @ _bit_weights(projections.shape[-1])


def min_probe_bits(
    projections: np.ndarray, cosines: np.ndarray, recall: float
) -> np.ndarray:
    """Return the fewest bits each query must vary to reach ``recall`` at its cosine similarity."""
    cotangents = cosines / np.sqrt(np.maximum(1 - cosines**2, 1e-18))
    p_same_bit = np.interp(
        np.sort(np.abs(projections)) * cotangents[:, None, None], _Z_SCORES, _NORMAL_CDF
    )
    p_collision = np.cumprod(p_same_bit[..., ::-1], axis=-1)[..., ::-1]
    is_below_recall = np.prod(1 - p_collision, axis=1) > 1 - recall
    return np.where(cosines > 0, is_below_recall.sum(axis=1), projections.shape[-1])


def multiprobe_buckets(
    projections: np.ndarray, n_probe_bits: int, start: int, n_buckets: int
) -> np.ndarray:
    """Return a range of bucket codes per query and table, by flipping the least certain bits."""
    uncertain_bits = _bit_weights(projections.shape[-1])[
        np.argsort(np.abs(projections))[..., :n_probe_bits]
    ]
    flips = np.arange(start, start + n_buckets) >> np.arange(n_probe_bits)[:, None] & 1
    return to_hash_codes(projections)[..., None] ^ uncertain_bits @ flips
