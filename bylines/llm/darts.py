"""DartMinHash signatures of weighted sets (T. Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).

For each element, hashing generates points ("darts") at unit density in a weight-by-rank plane. A dart hits a set if it
lies below the element's weight in that set. Each dart is also hashed to a signature coordinate, which stores the
minimum rank of its hits. Two sets then agree in a coordinate with probability equal to their weighted Jaccard
similarity.

A set of total weight w has t expected hits below rank t / w, so only that range is searched. The running time is
proportional to the sum of the set size and the signature size rather than their product.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np

from bylines.llm.arrays import expand_counts, splitmix64

# CDF of the number of darts in a unit area, which is Poisson with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_DARTS_BY_HASH = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)

_ENTRIES_PER_BATCH = 2**16
_HALF_HASH_BITS = np.uint64(32)


def signatures(
    set_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    num_sets: int,
    width: int,
) -> np.ndarray:
    """Return each set's minimum dart rank in each of ``width`` coordinates, or infinity for an empty set.

    Entry i means that set ``set_ids[i]`` contains the 64-bit hash ``elements[i]`` with positive weight ``weights[i]``.
    """
    min_ranks = np.full((num_sets, width), np.inf)
    totals = np.bincount(set_ids, weights, num_sets)
    # This many hits fill every coordinate about 95% of the time. The remaining sets are retried with more.
    target_hits = width * (math.log(width) + 3)
    while len(set_ids):
        for batch in (
            slice(start, start + _ENTRIES_PER_BATCH)
            for start in range(0, len(set_ids), _ENTRIES_PER_BATCH)
        ):
            for entries, darts, ranks in _generate_darts(
                elements[batch], weights[batch], target_hits / totals[set_ids[batch]]
            ):
                coordinates = (
                    (splitmix64(darts) >> _HALF_HASH_BITS) * np.uint64(width)
                    >> _HALF_HASH_BITS
                ).view(np.int64)
                np.minimum.at(
                    min_ranks.reshape(-1),
                    set_ids[batch][entries] * width + coordinates,
                    ranks,
                )
        retry = np.isinf(min_ranks).any(axis=1)[set_ids]
        set_ids, elements, weights, target_hits = (
            set_ids[retry],
            elements[retry],
            weights[retry],
            2 * target_hits,
        )
    return min_ranks


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (entry indexes, dart hashes, ranks) per region for the darts below each entry's weight and rank limit.

    Regions double in length along both axes. Each is split into unit areas that are narrower at high ranks and shorter
    at high weights, so that few of the visited areas extend past the limits.
    """
    candidates = np.arange(len(elements))
    for weight_level in count():
        weight_start = 2.0**weight_level - 1
        active = candidates = candidates[weights[candidates] > weight_start]
        if not len(candidates):
            return
        for rank_level in count():
            rank_start = 2.0**rank_level - 1
            active = active[rank_limits[active] > rank_start]
            if not len(active):
                break
            area_height = 2.0 ** (rank_level - weight_level)
            x_limits = np.minimum(
                (weights[active] - weight_start) * area_height, 2.0**rank_level
            )
            y_limits = np.minimum(
                (rank_limits[active] - rank_start) / area_height, 2.0**weight_level
            )
            regions = elements[active] ^ splitmix64(
                np.array([weight_level << 32 | rank_level])
            )
            entries, darts, heights = _generate_region_darts(
                regions, x_limits, y_limits
            )
            yield active[entries], darts, rank_start + heights * area_height


def _generate_region_darts(
    regions: np.ndarray, x_limits: np.ndarray, y_limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (region indexes, dart hashes, heights) for the darts within each region's limits, given in unit areas."""
    region, row = expand_counts(np.ceil(y_limits).astype(np.int64))
    strips = splitmix64(regions[region] + row.view(np.uint64))
    x_limits = x_limits[region]
    y_remaining = y_limits[region] - row
    strip, column = expand_counts(np.ceil(x_limits).astype(np.int64))
    areas = splitmix64(strips[strip] + column.view(np.uint64))
    area, dart_index = expand_counts(
        _DARTS_BY_HASH[(areas >> np.uint64(48)).view(np.int64)]
    )
    darts = splitmix64(areas[area] + dart_index.view(np.uint64))
    strip = strip[area]
    x_offsets, y_offsets = (darts.view("<u4") * 2.0**-32).reshape(-1, 2).T
    in_bounds = np.flatnonzero(
        (column[area] + x_offsets < x_limits[strip]) & (y_offsets < y_remaining[strip])
    )
    strip = strip[in_bounds]
    return region[strip], darts[in_bounds], row[strip] + y_offsets[in_bounds]
