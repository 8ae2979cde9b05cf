"""Random sampling for data mixtures. Every draw is determined by the seed, so any task can compute or reproduce it."""

from collections.abc import Iterator

import numpy as np

from bylines.llm.arrays import splitmix64

_FAN_OUT = 64
_FEISTEL_ROUNDS = 6


def sample_shard_counts(
    quotas: np.ndarray, slots_per_shard: int, shard_range: range, seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (shard id, per-source slot totals of earlier shards, per-source slot counts) over ``shard_range``.

    A shard's counts are a multinomial sample with probabilities proportional to the remaining ``quotas``, so the counts
    of all shards sum exactly to the quotas. Sampling is hierarchical: groups of shards are sampled the same way first,
    and a task recurses only into the groups that contain its shards.
    """

    def split_quotas(
        first_shard: int, group_size: int, offsets: np.ndarray, remaining: np.ndarray
    ) -> Iterator:
        if group_size == 1:
            yield first_shard, offsets, remaining
            return
        rng = np.random.default_rng([seed, first_shard, group_size])
        step = group_size // _FAN_OUT
        for start in range(
            first_shard, min(first_shard + group_size, shard_range.stop), step
        ):
            counts = _sample_capped_multinomial(
                rng, min(step * slots_per_shard, remaining.sum()), remaining
            )
            if start + step > shard_range.start:
                yield from split_quotas(start, step, offsets, counts)
            offsets = offsets + counts
            remaining = remaining - counts

    group_size = 1
    while group_size * slots_per_shard < quotas.sum():
        group_size *= _FAN_OUT
    return split_quotas(0, group_size, np.zeros_like(quotas), quotas)


def _sample_capped_multinomial(
    rng: np.random.Generator, trials: int, limits: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts, resampling any trials that would exceed a source's limit."""
    counts = np.zeros_like(limits)
    while remaining_trials := trials - counts.sum():
        capacity = limits - counts
        counts += np.minimum(
            rng.multinomial(remaining_trials, capacity / capacity.sum()), capacity
        )
    return counts


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` defined by its key.

    A Feistel network permutes the range up to the next power of four, and is reapplied until the value is below
    ``size`` (cycle walking).
    """
    values = indexes.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = splitmix64(key)
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
