"""Assign source blocks to the slots of a mixture. Each shard can be computed independently."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

_FEISTEL_ROUNDS = 6


def allocate_with_caps(
    total: float, weights: Sequence[float], caps: Sequence[float]
) -> list[float]:
    """Allocate a total by weight, redistributing any excess over a cap to the other entries."""
    weights, caps = [Fraction(weight) for weight in weights], [
        Fraction(cap) for cap in caps
    ]
    shares = [0.0] * len(caps)
    remaining = Fraction(total)
    remaining_weight = sum(weights)
    active_indices = (i for i, weight in enumerate(weights) if weight > 0)
    for i in sorted(active_indices, key=lambda i: caps[i] / weights[i]):
        share = min(caps[i], remaining * weights[i] / remaining_weight)
        shares[i], remaining, remaining_weight = (
            float(share),
            remaining - share,
            remaining_weight - weights[i],
        )
    return shares


@dataclass(frozen=True)
class SamplingSchedule:
    """Schedule for sampling ``wanted`` tokens from sources of the given ``sizes``.

    The output is split into shards of ``shard_blocks`` blocks. Each source is read in epochs. An
    epoch takes every full block once, in its own shuffled order, followed by the trailing partial
    block. The source's final draw is truncated to its remaining token budget.
    """

    sizes: np.ndarray
    wanted: np.ndarray
    block_length: int
    shard_blocks: int
    seed: int

    def n_blocks(self, n_tokens: np.ndarray) -> np.ndarray:
        return -(-n_tokens // self.block_length)

    def quotas(self) -> np.ndarray:
        """Return the number of blocks each source contributes across all shards."""
        epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return epochs * self.n_blocks(self.sizes) + self.n_blocks(remainder)

    def n_shards(self) -> int:
        return -(-int(self.quotas().sum()) // self.shard_blocks)

    def counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-source block counts for all earlier shards combined, and for this shard.

        The shard range is bisected down to this shard. At each step, a multinomial draw sets the
        lower half's counts and the upper half gets the remainder, so the quotas are met exactly.
        """
        counts = self.quotas()
        low = 0
        high = self.n_shards()
        offsets = np.zeros_like(counts)
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            lower_counts = _capped_multinomial(
                counts, (middle - low) * self.shard_blocks, rng
            )
            if shard < middle:
                counts, high = lower_counts, middle
            else:
                counts = counts - lower_counts
                low = middle
                offsets = offsets + lower_counts
        return offsets, counts

    def slots(self, shard: int) -> dict[str, np.ndarray]:
        """Return the source index, epoch, block and token count for each slot of a shard."""
        offsets, counts = self.counts(shard)
        source = np.repeat(np.arange(len(counts)), counts)
        draw_index = (
            np.arange(len(source)) + (offsets + counts - np.cumsum(counts))[source]
        )
        size = self.sizes[source]
        length = self.block_length
        epoch, position = np.divmod(draw_index, self.n_blocks(size))
        block = position.copy()
        is_full = position < size // length
        key = _splitmix64(
            _splitmix64(
                _splitmix64(np.full(len(source), self.seed)) ^ _splitmix64(source)
            )
            + _splitmix64(epoch)
        )
        block[is_full] = permute(
            position[is_full], size[is_full] // length, key[is_full]
        )
        remaining_tokens = self.wanted[source] - epoch * size - position * length
        return {
            "shard": np.full(len(source), shard),
            "slot": np.random.default_rng([self.seed, shard]).permutation(len(source)),
            "source": source,
            "epoch": epoch,
            "block": block,
            "n_tokens": np.minimum(
                np.minimum(size - block * length, length), remaining_tokens
            ),
        }


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``.

    A Feistel network permutes the range up to the next power of four, and is reapplied to
    out-of-range results (cycle walking). No lookup table is built, so large sizes cost no more.
    """
    half_bits = ((np.frexp(sizes - 1)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for step in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                _splitmix64(_splitmix64(keys[pending] + step) ^ right) & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _capped_multinomial(
    caps: np.ndarray, n: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample multinomial counts in proportion to the caps, resampling any excess over a cap."""
    counts = np.zeros_like(caps)
    while remaining := n - counts.sum():
        capacity = caps - counts
        counts += np.minimum(
            rng.multinomial(remaining, capacity / capacity.sum()), capacity
        )
    return counts


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each value with SplitMix64."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
