"""Cross-polytope locality-sensitive hashing (LSH) for unit vectors, and its collision probabilities.

A vector is hashed to the cell of the random direction, or its negation, with the largest projection
(Andoni et al., 2015). With one direction this reduces to hyperplane LSH. One hash with many directions separates
similar vectors far less often than several hyperplanes giving the same number of cells. The directions are Gaussian,
so the collision probability depends only on cosine similarity, not on the dimension or the data distribution.
"""

import math
from functools import cache

import numpy as np

# One hash yields at most this many bits. Longer keys concatenate several hashes.
_BITS_PER_HASH = 10
_CHUNK_ROWS = 1_024

# Numerical integration grid. It cannot resolve higher cosines; clamping is safe because they only collide more often.
_STEP, _REACH, _GREATEST_COSINE = 0.01, 6, 0.999


def assign_lsh_cells(
    unit_vectors: np.ndarray, n_bits: int, n_bands: int, seed: int
) -> np.ndarray:
    """Return a cell id below ``2 ** n_bits`` for each row and band. Bands are hashed independently."""
    rng = np.random.default_rng([seed, unit_vectors.shape[1], n_bands])
    vectors = unit_vectors.astype(np.float32)
    cells = np.zeros((len(unit_vectors), n_bands), np.int64)
    for band in cells.T:
        for bits in _split_hash_bits(n_bits):
            directions = rng.standard_normal(
                (unit_vectors.shape[1], 2 ** (bits - 1)), np.float32
            )
            for start in range(0, len(vectors), _CHUNK_ROWS):
                chunk = slice(start, start + _CHUNK_ROWS)
                band[chunk] = band[chunk] << bits | _signed_argmax(
                    vectors[chunk] @ directions
                )
    return cells


def collision_probability(cosine: float, n_bits: int) -> float:
    """Return a lower bound on the per-band collision probability for vectors with similarity at least ``cosine``."""
    return math.prod(
        _hash_collision_probability(min(cosine, _GREATEST_COSINE), bits)
        for bits in _split_hash_bits(n_bits)
    )


def _split_hash_bits(n_bits: int) -> list[int]:
    return [
        min(_BITS_PER_HASH, n_bits - offset)
        for offset in range(0, n_bits, _BITS_PER_HASH)
    ]


def _signed_argmax(projections: np.ndarray) -> np.ndarray:
    direction = np.abs(projections).argmax(axis=1)
    return 2 * direction + (projections[np.arange(len(projections)), direction] > 0)


@cache
def _hash_collision_probability(cosine: float, bits: int) -> float:
    """Return the probability that two vectors' largest projections, ``x`` and ``y``, share a direction and sign."""
    if bits == 1:
        return 1 - math.acos(cosine) / math.pi
    x = np.arange(_STEP / 2, _REACH, _STEP)
    y = x[:, None]
    variance = 1 - cosine**2
    n_directions = 2 ** (bits - 1)
    scale = _STEP**2 / (math.pi * math.sqrt(variance))
    same_sign, opposite_sign = (
        scale * np.exp((2 * sign * cosine * x * y - x**2 - y**2) / (2 * variance))
        for sign in (1, -1)
    )
    joint_cdf = (same_sign + opposite_sign).cumsum(axis=0).cumsum(axis=1)[:-1, :-1]
    return float(
        n_directions * (same_sign[1:, 1:] * joint_cdf ** (n_directions - 1)).sum()
    )
