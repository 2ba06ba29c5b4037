"""Word shingles and their circulant MinHash signatures (Li and Li, 2022).

Classic MinHash needs one permutation per signature coordinate. Circulant MinHash needs only two:
the first maps shingles to positions on a ring, and the second ranks those positions, with a
circular shift of one for each coordinate.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

RING_BITS = 22
SHINGLES_PER_STEP = 1024

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    return ((hashes ^ hashes >> 29) + values) * _MULTIPLIER


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, similarity threshold and LSH banding settings.

    Texts are similar if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100. A pair with similarity s shares no band with probability
    ``(1 - s ** rows) ** bands``: by default 2e-5 at the threshold, and 1e-7 at 80 percent.
    """

    width: int = 5
    percent: int = 75
    bands: int = 40
    rows: int = 5

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the set of word n-grams, lowercasing ASCII letters only.

        A text with fewer than ``width`` words yields one shingle, or none if it has no words.
        """
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.width, len(words)))))
        )

    def hashed_shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of the `shingles`."""
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        hashes = word_hashes * _MULTIPLIER
        for offset in range(1, min(self.width, len(words))):
            hashes = _combine_hashes(hashes[:-1], word_hashes[offset:])
        hashes.sort()
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def holds(self, overlap, left_size, right_size):
        """Return whether two sets sharing ``overlap`` shingles meet the Jaccard threshold."""
        return (100 * overlap >= self.percent * (left_size + right_size - overlap)) & (
            overlap > 0
        )


class CirculantMinHash:
    """Computes MinHash signatures and LSH bucket keys, deterministically for given settings."""

    def __init__(self, bands: int, rows: int):
        self._bands = bands
        rng = np.random.default_rng(0)
        num_hashes = bands * rows
        self.scatter = rng.permutation(np.arange(1 << RING_BITS, dtype=np.uint32))
        self.ranking = rng.permutation(np.arange(1 << RING_BITS, dtype=np.uint32))
        # A position's ranks across all circular shifts form a contiguous slice of the ring.
        self._turns = sliding_window_view(
            np.append(self.ranking, self.ranking[: num_hashes - 1]), num_hashes
        )

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the set's minimum ``ranking[(scatter[shingle] + k) % ring]`` per coordinate k."""
        positions = self.scatter[hashes >> 64 - RING_BITS]
        chunk_starts = range(0, len(positions), SHINGLES_PER_STEP)
        minima = [
            self._turns[positions[i : i + SHINGLES_PER_STEP]].min(axis=0)
            for i in chunk_starts
        ]
        return np.minimum.reduce(minima)

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per signature band, or an empty array for an empty set."""
        if not len(hashes):
            return np.zeros(0, np.int64)
        keys = np.arange(1, self._bands + 1, dtype=np.uint64) * _MULTIPLIER
        for row in self.signature(hashes).reshape(len(keys), -1).T:
            keys = _combine_hashes(keys, row)
        return keys.view(np.int64)
