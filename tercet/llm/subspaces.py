"""Geometry for the subspace pigeonhole similarity join.

Unit vectors with cosine similarity at least t have a squared distance of at most 2 - 2t. If the
dimensions are split into blocks and this distance budget is allocated in proportion to block width,
a matching pair must be within budget in at least one block. Vectors are first rotated to spread
their energy across all blocks.

Rotated coordinates are quantised to integers, and the budget is widened to cover the rounding
error. Block distances are then exact in single precision, so all tasks agree on the first block
that matches a pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

from tercet.llm.batches import concatenated_ranges

QUANTISATION_SCALE = 1024
ROWS_PER_PANEL = 32
# Candidates within this tolerance of the threshold in float32 are verified in float64.
APPROXIMATION_TOLERANCE = 1e-2
# Above this candidate density, verifying pairs individually is slower than a matrix product.
DENSITY_THRESHOLD = 0.02


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale each row by a power of two to avoid overflow. Return float64 rows and their norms."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = vectors * np.ldexp(1.0, -np.maximum(exponents, -1000))
    return scaled, np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def rotate_and_quantise(vectors: np.ndarray) -> np.ndarray:
    """Normalise vectors, rotate them with random sign flips and Hartley transforms, and quantise.

    Returns integer coordinates in units of 1 / `QUANTISATION_SCALE`.
    """
    rotated = np.divide(*_rescale_vectors(vectors))
    for signs in np.random.default_rng(0).choice([-1, 1], (2, vectors.shape[1])):
        spectrum = np.fft.fft(rotated * signs, norm="ortho")
        rotated = spectrum.real - spectrum.imag
    return np.rint(QUANTISATION_SCALE * rotated).astype(np.int16)


def compute_grid_boundaries(sample: np.ndarray, min_cells: float) -> list[np.ndarray]:
    """Return per-axis quantiles that partition the sample into at least ``min_cells`` cells."""
    bins_per_axis = np.ones(sample.shape[1], np.int64)
    while bins_per_axis.prod() < min_cells:
        bins_per_axis[bins_per_axis.argmin()] += 1
    return [
        np.quantile(values, np.arange(1, n) / n)
        for values, n in zip(sample.T, bins_per_axis)
    ]


def find_cells_within_distance(
    points: np.ndarray, boundaries: list[np.ndarray], budget: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign points to grid cells, returning row indices, cell ids and replica (guest) flags.

    Each point has one primary cell and is replicated to higher-numbered cells within the squared
    distance ``budget``. Two nearby points therefore share exactly one cell that is the primary
    cell of at least one of them.
    """
    rows, remaining = np.arange(len(points)), np.full(len(points), budget + 1.0)
    cells, primary_cells = np.zeros((2, len(points)), np.int64)
    for values, bounds in zip(points.T, boundaries):
        primary_cells = primary_cells * (len(bounds) + 1) + np.searchsorted(
            bounds, values, "right"
        )
        first_bin = np.searchsorted(bounds, values[rows] - np.sqrt(remaining), "left")
        counts = (
            np.searchsorted(bounds, values[rows] + np.sqrt(remaining), "right")
            - first_bin
            + 1
        )
        bins = concatenated_ranges(first_bin, counts)
        rows, cells, remaining = (
            np.repeat(column, counts) for column in (rows, cells, remaining)
        )
        edges = np.concatenate([[-np.inf], bounds, [np.inf]])
        gaps = values[rows] - np.clip(values[rows], edges[bins], edges[bins + 1])
        cells, remaining = cells * (len(bounds) + 1) + bins, np.maximum(
            remaining - gaps**2, 0
        )
    mask = cells >= primary_cells[rows]
    return rows[mask], cells[mask], (cells > primary_cells[rows])[mask]


def _augment_for_distances(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two augmented matrices whose product is the pairwise squared distance matrix."""
    left, right = left.astype(np.float32), right.astype(np.float32)
    left_sq, right_sq = (
        np.square(side).sum(axis=1, keepdims=True) for side in (left, right)
    )
    left_aug = np.hstack([-2 * left, left_sq, np.ones_like(left_sq)])
    return left_aug, np.ascontiguousarray(
        np.hstack([right, np.ones_like(right_sq), right_sq]).T
    )


@dataclass(frozen=True)
class Subspaces:
    """A partition of ``dimensions`` coordinates into blocks at most ``block_width`` wide."""

    dimensions: int
    block_width: int
    threshold: float

    def __len__(self) -> int:
        return -(-self.dimensions // self.block_width)

    def axes(self, block: int) -> slice:
        return slice(
            *(edge * self.dimensions // len(self) for edge in (block, block + 1))
        )

    def budget(self, block: int) -> int:
        """Return the block's squared distance budget, allowing a rounding error of 1 per axis."""
        radius = (
            QUANTISATION_SCALE * (2 - 2 * self.threshold) ** 0.5 + self.dimensions**0.5
        )
        axes = self.axes(block)
        return int(radius**2 * (axes.stop - axes.start) / self.dimensions) + 1

    def links(
        self,
        block: int,
        left: tuple[np.ndarray, np.ndarray],
        right: tuple[np.ndarray, np.ndarray],
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield pairs that meet the similarity threshold and first match in this block.

        Each side is a tuple of `rotate_and_quantise` output and the original vectors. Results are
        batches of left row indices, right row indices and a boolean match matrix, which avoids
        enumerating every pair in a cluster of duplicates.
        """
        left_points, (left_vectors, left_norms) = left[0], _rescale_vectors(left[1])
        right_points, (right_vectors, right_norms) = right[0], _rescale_vectors(
            right[1]
        )
        left_approx = np.divide(left_vectors, left_norms, dtype=np.float32)
        right_approx = np.divide(right_vectors, right_norms, dtype=np.float32)

        @cache
        def augment_block(block: int) -> tuple[np.ndarray, np.ndarray]:
            return _augment_for_distances(
                left_points[:, self.axes(block)], right_points[:, self.axes(block)]
            )

        left_aug, right_aug = augment_block(block)
        for start in range(0, len(left_points), ROWS_PER_PANEL):
            matches = left_aug[
                start : start + ROWS_PER_PANEL
            ] @ right_aug <= self.budget(block)
            rows = np.arange(len(matches)) + start
            columns = np.arange(len(right_points))
            if np.count_nonzero(matches) < DENSITY_THRESHOLD * matches.size:
                left_idx, right_idx = np.divmod(np.flatnonzero(matches), len(columns))
                pairs = left_approx.take(left_idx + start, axis=0), right_approx.take(
                    right_idx, axis=0
                )
                is_near = (
                    np.einsum("ij,ij->i", *pairs)
                    >= self.threshold - APPROXIMATION_TOLERANCE
                )
                rows = rows[np.unique(left_idx[is_near])]
                columns = np.unique(right_idx[is_near])
                matches = matches[np.ix_(rows - start, columns)]
            for prev_block in range(block):
                if matches.any():
                    prev_left, prev_right = augment_block(prev_block)
                    matches &= prev_left[rows] @ prev_right.take(
                        columns, axis=1
                    ) > self.budget(prev_block)
            if matches.any():
                products = left_vectors[rows] @ right_vectors.take(columns, axis=0).T
                matches &= (
                    products / (left_norms[rows] * right_norms[columns].T)
                    >= self.threshold
                )
                yield rows, columns, matches
