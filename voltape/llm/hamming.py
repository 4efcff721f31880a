"""Link 64-bit fingerprints within a Hamming distance using a meet-in-the-middle search.

Two fingerprints are within distance ``r`` if and only if some variant is within ``floor(r / 2)``
of one and ``ceil(r / 2)`` of the other. Each fingerprint therefore emits all variants in a Hamming
ball of half the radius. The variants are shuffled, and colliding fingerprints are verified.

A distance of 3 produces 2,081 variants per fingerprint, too many to shuffle as separate rows.
Variants are instead bucketed by bit prefix: those of a fingerprint that share a prefix are shuffled
as one row and expanded by the receiving task. Oversized buckets, such as those around a large group
of near duplicates, are split on longer prefixes until they fit.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    lit,
    shiftrightunsigned,
)

from voltape.llm.arrays import batch_slices
from voltape.llm.components import local_roots
from voltape.operators.groups import join_groups
from voltape.workspace.scratch import materialize

MAX_BUCKET_VARIANTS = 2_000_000

_FINGERPRINT_BITS = 64
_FEWEST_LEADING_BITS, _FURTHER_BITS = 12, 8
_HEADROOM = 8


def hamming_links(
    fingerprints: DataFrame,
    max_distance: int,
    max_bucket_variants: int = MAX_BUCKET_VARIANTS,
) -> DataFrame:
    """Return (node, parent) edges connecting fingerprints within ``max_distance`` bits.

    The edges form the same connected components as the full set of matching pairs.
    ``fingerprints`` must have distinct values in its ``fingerprint`` column.
    ``max_bucket_variants`` only bounds task memory and does not affect the components.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError(
            "max_distance must be from 0 to 6; beyond that the balls are too large"
        )
    radius = math.ceil(max_distance / 2)
    n_buckets = (
        _HEADROOM
        * fingerprints.count()
        * _hamming_ball_size(_FINGERPRINT_BITS, radius)
        // max_bucket_variants
    )
    depth = 0
    next_depth = min(
        max(_FEWEST_LEADING_BITS, n_buckets.bit_length()), _FINGERPRINT_BITS
    )
    variants_df = fingerprints.select("fingerprint", lit(0).cast("long").alias("flips"))
    edge_dfs = []
    while True:
        finder = _CollisionFinder(next_depth, max_distance)
        bucketed_df = _expand_variants(variants_df, depth, next_depth, radius)
        bucket_sizes_df = _count_bucket_variants(variants_df, depth, next_depth, radius)
        oversized_df = materialize(
            bucket_sizes_df.filter(col("load") > max_bucket_variants).select("bucket")
        )
        if next_depth == _FINGERPRINT_BITS or oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, edge_dfs, finder.links(bucketed_df))
        edge_dfs.append(
            finder.links(
                join_groups(bucketed_df, oversized_df, ["bucket"], "left_anti")
            )
        )
        variants_df = materialize(
            join_groups(bucketed_df, oversized_df, ["bucket"], "left_semi")
        )
        depth = next_depth
        next_depth = min(next_depth + _FURTHER_BITS, _FINGERPRINT_BITS)


def _expand_variants(
    variants_df: DataFrame, depth: int, next_depth: int, radius: int
) -> DataFrame:
    """Emit one row per combination of remaining bit flips between the two prefix depths."""
    bits = range(_FINGERPRINT_BITS - next_depth, _FINGERPRINT_BITS - depth)
    masks = [
        _flip_masks(bits, radius - n_flips).view(np.int64)
        for n_flips in range(radius + 1)
    ]
    flips = col("flips").bitwiseOR(col("more"))
    bucket = shiftrightunsigned(
        col("fingerprint").bitwiseXOR(flips), _FINGERPRINT_BITS - next_depth
    )
    exploded_df = variants_df.withColumn("more", explode(_lookup_by_flip_count(masks)))
    return exploded_df.withColumns({"flips": flips, "bucket": bucket}).drop("more")


def _count_bucket_variants(
    variants_df: DataFrame, depth: int, next_depth: int, radius: int
) -> DataFrame:
    """Count the variants per bucket, pre-aggregating fingerprints that share a prefix."""
    prefix = col("fingerprint").bitwiseAND(
        lit(-1 << _FINGERPRINT_BITS - next_depth).cast("long")
    )
    prefix_counts_df = variants_df.groupBy(prefix.alias("fingerprint"), "flips").count()
    ball_sizes = [
        _hamming_ball_size(_FINGERPRINT_BITS - next_depth, radius - n_flips)
        for n_flips in range(radius + 1)
    ]
    bucket_size = F.sum(col("count") * _lookup_by_flip_count(ball_sizes)).alias("load")
    return (
        _expand_variants(prefix_counts_df, depth, next_depth, radius)
        .groupBy("bucket")
        .agg(bucket_size)
    )


def _lookup_by_flip_count(values: list) -> Column:
    return array(*map(lit, values))[bit_count("flips")]


def _flip_masks(bits: range, max_flips: int) -> np.ndarray:
    """Return all bitmasks with at most ``max_flips`` of the given bits set."""
    combinations = (
        positions
        for n in range(max_flips + 1)
        for positions in itertools.combinations(bits, n)
    )
    return np.array(
        [sum(1 << bit for bit in positions) for positions in combinations], np.uint64
    )


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(math.comb(n_bits, n) for n in range(radius + 1))


@dataclass(frozen=True)
class _CollisionFinder:
    """Find collisions within buckets of variants that share a ``depth``-bit prefix."""

    depth: int
    max_distance: int

    def links(self, variants_df: DataFrame) -> DataFrame:
        partitioned_df = variants_df.repartition("bucket").sortWithinPartitions(
            "bucket"
        )
        return partitioned_df.mapInArrow(self._link_partition, "node long, parent long")

    def _link_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        max_radius = math.ceil(self.max_distance / 2)
        suffix_masks = [
            _flip_masks(range(_FINGERPRINT_BITS - self.depth), radius)
            for radius in range(max_radius + 1)
        ]
        ball_sizes = np.array([len(masks) for masks in reversed(suffix_masks)])
        for rows, offsets in _rebatch_by_bucket(batches):
            fingerprints = np.asarray(rows["fingerprint"])
            flips = np.asarray(rows["flips"])
            flips = flips.view(np.uint64)
            bucket_sizes = np.add.reduceat(
                ball_sizes[np.bitwise_count(flips)], offsets[:-1]
            )
            for bucket_slice in batch_slices(
                bucket_sizes, MAX_BUCKET_VARIANTS // _HEADROOM
            ):
                row_slice = slice(
                    offsets[bucket_slice.start], offsets[bucket_slice.stop]
                )
                yield self._link(
                    fingerprints[row_slice], flips[row_slice], suffix_masks
                )

    def _link(
        self,
        fingerprints: np.ndarray,
        flips: np.ndarray,
        suffix_masks: list[np.ndarray],
    ) -> pa.RecordBatch:
        """Link fingerprints sharing a variant to one hub within ``max_distance // 2`` of it.

        The hub is within ``max_distance`` of all the others, so a star graph replaces all pairs.
        """
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        base_variants = fingerprints.view(np.uint64) ^ flips
        flip_counts = np.bitwise_count(flips)

        def expand_hamming_ball(radius: int) -> tuple[np.ndarray, np.ndarray]:
            flip_groups = [
                (flip_counts == n, suffix_masks[radius - n]) for n in range(radius + 1)
            ]
            return (
                np.concatenate(
                    [
                        np.repeat(node_indices[rows], len(masks))
                        for rows, masks in flip_groups
                    ]
                ),
                np.concatenate(
                    [
                        (base_variants[rows, None] ^ masks).ravel()
                        for rows, masks in flip_groups
                    ]
                ),
            )

        hubs, hub_variants = expand_hamming_ball(self.max_distance // 2)
        members, variants = expand_hamming_ball(len(suffix_masks) - 1)
        match_indices = pc.index_in(variants, pa.array(hub_variants))
        pair_keys = (
            members[np.asarray(match_indices.is_valid())] * len(nodes)
            + hubs[match_indices.drop_null()]
        )
        left, right = np.divmod(np.asarray(pc.unique(pair_keys)), len(nodes))
        within_distance = (
            np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64))
            <= self.max_distance
        )
        parents = nodes[
            local_roots(left[within_distance], right[within_distance], len(nodes))
        ]
        return pa.record_batch({"node": nodes, "parent": parents}).filter(
            parents != nodes
        )


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign bucket-sorted batches so no bucket is split, yielding each with its bucket offsets."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        offsets = np.append(0, np.flatnonzero(np.diff(rows["bucket"])) + 1)
        pending = [rows[offsets[-1] :]]
        yield rows[: offsets[-1]], offsets
    for rows in pending:
        yield rows, np.array([0, len(rows)])
