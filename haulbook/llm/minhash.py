"""MinHash signatures for word sequences, and exact Jaccard verification of candidate pairs.

Words are passed in as 64-bit hashes. Shingles and windows are compared by 64-bit hashes of those word hashes.
"""

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Process long inputs in batches of this many shingles to bound the size of intermediate matrices.
_SHINGLES_PER_BATCH = 4096


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sets collide if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` for sets with exactly this ``similarity``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot give a recall of {recall} at a similarity of {similarity}"
        )

    def collision_chance(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band."""
        weights = _generate_odd_multipliers(self.bands * self.rows)
        permutations = weights.astype(np.uint32)[:, None]
        values = (shingles >> 32).astype(np.uint32)
        signature = (permutations * values[:_SHINGLES_PER_BATCH]).min(axis=1)
        for start in range(_SHINGLES_PER_BATCH, len(values), _SHINGLES_PER_BATCH):
            signature = np.minimum(
                signature,
                (permutations * values[start : start + _SHINGLES_PER_BATCH]).min(
                    axis=1
                ),
            )
        return (signature * weights).reshape(self.bands, self.rows).sum(axis=1)


def hash_word_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash every n-gram of ``n`` consecutive words."""
    return (
        np.correlate(words, _generate_odd_multipliers(n), "valid")
        if len(words) >= n
        else words[:0]
    )


def compute_window_anchors(words: np.ndarray, window_words: int) -> np.ndarray:
    """Compute each window's anchor: a single MinHash value over long shingles.

    Identical windows always share an anchor and adjacent windows usually do, so a text has few distinct anchors.
    """
    if len(words) < window_words:
        return words[:0]
    shingle_words = math.ceil(0.4 * window_words)
    return sliding_window_view(
        hash_word_ngrams(words, shingle_words), window_words - shingle_words + 1
    ).min(axis=1)


def jaccard_at_least(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Return a pairwise mask of exact Jaccard similarity >= ``similarity``. Each array must hold distinct values."""
    sizes = np.array([len(values) for values in sets])
    _, columns, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared[columns]]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]
    intersection_sizes = np.zeros((len(sets), len(sets)))
    n_shared = is_shared.sum()
    for start in range(0, n_shared, _SHINGLES_PER_BATCH):
        incidence = np.zeros(
            (len(sets), min(_SHINGLES_PER_BATCH, n_shared - start)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + _SHINGLES_PER_BATCH)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersection_sizes += incidence @ incidence.T
    np.fill_diagonal(intersection_sizes, sizes)
    return (
        intersection_sizes / (sizes[:, None] + sizes - intersection_sizes) >= similarity
    )


@cache
def _generate_odd_multipliers(count: int) -> np.ndarray:
    """Generate deterministic pseudorandom multipliers. Each is odd, so it permutes the integers of a fixed width."""
    return np.random.PCG64(count).random_raw(count).view(np.int64) | 1
