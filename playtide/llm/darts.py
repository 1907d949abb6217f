"""DartMinHash (Christiani, 2020): weighted MinHash with a runtime that grows slowly with signature length.

Each element's hash seeds a unit-rate Poisson process of points ("darts") over the weight-rank quadrant.
A dart hits a set if it lies below the set's weight for that element. Each dart is assigned to one
signature coordinate, which keeps its minimum-rank hit. Two signatures then agree in a coordinate
with a probability equal to the sets' weighted Jaccard similarity.
"""

import math

import numpy as np

from playtide.llm.arrays import (
    derive_hashes,
    repeat_row_indices,
    concat_ranges,
    row_sums,
)

SETS_PER_BATCH = 64

# Poisson(1) inverse CDF table, mapping 16 random bits to the number of darts in a unit-area cell.
_POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


def dart_minhash(
    elements: np.ndarray, weights: np.ndarray, bounds: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Return a signature of `n_hashes` minimum ranks for each weighted set of distinct 64-bit elements.

    Darts are generated up to a rank limit that usually fills all coordinates. Incomplete sets are retried
    with twice the limit, so the result doesn't depend on it. Empty sets get infinite ranks.
    """
    total_weights = row_sums(weights, bounds, np.float64)
    signatures = np.full((len(total_weights), n_hashes), np.inf)
    non_empty = np.flatnonzero(total_weights > 0)
    for pending in np.array_split(non_empty, len(non_empty) // SETS_PER_BATCH + 1):
        expected_hits = n_hashes * (math.log(n_hashes) + 3)
        while len(pending):
            rank_limits = expected_hits / total_weights[pending]
            set_sizes = bounds[pending + 1] - bounds[pending]
            indices = concat_ranges(bounds[pending], set_sizes)
            element_idx, coord_bits, ranks = _generate_dart_hits(
                elements[indices], weights[indices], np.repeat(rank_limits, set_sizes)
            )
            np.minimum.at(
                signatures.ravel(),
                np.repeat(pending * n_hashes, set_sizes)[element_idx]
                + (coord_bits * n_hashes >> 16),
                ranks,
            )
            pending = pending[signatures[pending].max(axis=1) >= rank_limits]
            expected_hits = 2 * expected_hits
    return signatures


def _generate_dart_hits(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each hit's element index, 16 random bits and rank, covering at least all hits below the rank limits.

    The weight axis is split into regions 0-1, 1-2, 2-4 and so on, and each region is split by rank into
    unit-area cells. A cell's hash determines its darts, so they are consistent across sets.
    """
    regions_per_element = 1 + np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64)
    element_idx = repeat_row_indices(regions_per_element)
    level = concat_ranges(0, regions_per_element)
    lower_bounds = (1 << level) >> 1
    heights = np.maximum(lower_bounds, 1)
    coverage = (weights[element_idx] - lower_bounds) / heights

    cells_per_region = np.ceil(rank_limits[element_idx] * heights).astype(np.int64)
    region_idx = repeat_row_indices(cells_per_region)
    column_idx = concat_ranges(0, cells_per_region)
    cell_hashes = derive_hashes(
        derive_hashes(elements[element_idx], level)[region_idx], column_idx
    )
    darts_per_cell = _POISSON_DART_COUNTS[(cell_hashes >> 48).view(np.int64)]
    cell_idx = repeat_row_indices(darts_per_cell)

    # Dart hash layout: 36 bits for the rank, 12 for the weight and 16 for the signature coordinate.
    dart_hashes = derive_hashes(cell_hashes[cell_idx], concat_ranges(0, darts_per_cell))
    region_idx = region_idx[cell_idx]
    ranks = (
        column_idx[cell_idx] + (dart_hashes >> 28).view(np.int64) / (1 << 36)
    ) / heights[region_idx]
    dart_hashes = dart_hashes.view(np.int64)
    hit_idx = np.flatnonzero(
        (dart_hashes >> 16 & 0xFFF) < coverage[region_idx] * (1 << 12)
    )
    return (
        element_idx[region_idx[hit_idx]],
        dart_hashes[hit_idx] & 0xFFFF,
        ranks[hit_idx],
    )
