"""MinHash signatures, LSH banding, and odd sketches (Mitzenmacher, Pagh and Pham, 2014)."""

import math

import numpy as np

from matchmart.llm.arrays import hash_combine, mix64

SKETCH_BITS = 1024


def min_hashes(hashes: np.ndarray, starts: np.ndarray, num_perm: int) -> np.ndarray:
    """Compute a MinHash signature for each non-empty group of hashes delimited by ``starts``."""
    keys = (hashes >> 32).astype(np.uint32)
    permuted = np.empty_like(keys)
    minima = np.empty((num_perm, len(starts)), np.uint32)
    for row, multiplier in zip(
        minima, mix64(np.arange(1, num_perm + 1)).astype(np.uint32) | 1
    ):
        np.minimum.reduceat(
            np.multiply(keys, multiplier, out=permuted), starts, out=row
        )
    return minima.T


def trials_needed(probability: float, miss_rate: float) -> int:
    """Return the number of independent trials needed so that P(all fail) <= ``miss_rate``."""
    return (
        1
        if probability >= 1
        else math.ceil(math.log(miss_rate) / math.log1p(-probability))
    )


def band_shape(threshold: float, num_perm: int, miss_rate: float) -> tuple[int, int]:
    """Return the count and width of the widest LSH bands meeting ``miss_rate`` at ``threshold``."""
    for width in range(min(num_perm, 32), 0, -1):
        num_bands = trials_needed(threshold**width, miss_rate)
        if num_bands * width <= num_perm:
            return num_bands, width
    raise ValueError(f"{num_perm} samples are too few for a similarity of {threshold}")


def band_hashes(signatures: np.ndarray, num_bands: int, width: int) -> np.ndarray:
    """Hash each band of each signature, salting by position so different bands get distinct keys."""
    return (
        _hash_with_position(signatures[:, : num_bands * width])
        .reshape(-1, num_bands, width)
        .sum(axis=2)
    )


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Build one bitmap of 64-bit words per signature, flipping one bit for each MinHash value.

    Matching values cancel out when two bitmaps are XORed, so the result depends only on the few
    values that differ. This makes the estimate precise at high similarity.
    """
    bit_indices = (_hash_with_position(signatures) % SKETCH_BITS).astype(np.int64)
    word_indices = (
        np.arange(len(bit_indices))[:, None] * (SKETCH_BITS // 64) + bit_indices // 64
    )
    sketches = np.zeros(len(bit_indices) * SKETCH_BITS // 64, np.uint64)
    np.bitwise_xor.at(
        sketches,
        word_indices.ravel(),
        1 << (bit_indices % 64).astype(np.uint64).ravel(),
    )
    return sketches.reshape(-1, SKETCH_BITS // 64)


def estimate_similarity(
    sketch: np.ndarray, others: np.ndarray, num_perm: int
) -> np.ndarray:
    """Estimate the Jaccard similarity of ``sketch`` to each of ``others`` from Hamming distance."""
    hamming_distance = np.bitwise_count(others ^ sketch).sum(axis=-1)
    parity_bias = np.maximum(
        1 - 2 * hamming_distance / SKETCH_BITS, np.finfo(float).tiny
    )
    return np.maximum(1 + SKETCH_BITS / (4 * num_perm) * np.log(parity_bias), 0)


def similarity_stddev(similarity: float, num_perm: int) -> float:
    """Return the similarity estimate's standard deviation due to sampling and bit collisions."""
    load = 8 * num_perm * (1 - similarity) / SKETCH_BITS
    collision_variance = SKETCH_BITS * (math.expm1(load) - load) / (4 * num_perm) ** 2
    return math.sqrt(similarity * (1 - similarity) / num_perm + collision_variance)


def _hash_with_position(signatures: np.ndarray) -> np.ndarray:
    return hash_combine(
        np.ascontiguousarray(signatures), np.arange(signatures.shape[1])
    )
