"""Approximate nearest-neighbour search for analogue days, roughly linear in the number of days.

Each price curve keeps a short list of its nearest neighbours from the same or an earlier date,
initialised from random blocks of days. A neighbour of a neighbour is likely also a neighbour, so
each iteration compares curves that share one (NN-Descent; Dong, Charikar and Li, 2011).
Comparisons are limited to small blocks, regardless of how many days are similar.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    unix_date,
    xxhash64,
)

from voltape.kernels.cells import pairwise_distances
from voltape.names import AREA
from voltape.operators.groups import apply_to_groups, join_groups
from voltape.workspace.scratch import materialize

BLOCK_DAYS = 64

_EXTRA_CANDIDATES = 11
_CONVERGENCE_THRESHOLD = 0.03


def search_analogues(curves: DataFrame, k: int = 5) -> DataFrame:
    """Find each curve's ``k`` nearest neighbours in any area, on the same or an earlier date.

    Returns the area, ``price_date``, ``match_rank``, a ``match`` struct with the neighbour's area
    and date, and the exact ``distance``. A curve has fewer than ``k`` matches only if there are
    too few candidates. The search is approximate: it stops once an iteration replaces at most 3%
    of the matches, so a closer day can be missed.
    """
    key = struct(AREA, "price_date").alias("key")
    days = materialize(
        curves.select(key, unix_date("price_date").alias("day"), "curve")
    )
    n_blocks = days.count() // BLOCK_DAYS + 1
    length = k + _EXTRA_CANDIDATES
    matcher = _BlockMatcher(length, n_bundles=n_blocks)
    unbounded = days.withColumn("reach", lit(np.inf))
    graph = _top_matches(
        matcher.run(_random_blocks(days, n_blocks, k), unbounded), length
    )
    while not _has_converged(graph, k):
        farthest = graph.filter(col("match_rank") == length)
        search_radii = farthest.select("key", col("distance").alias("reach"))
        bounded = days.join(search_radii, "key", "left").fillna(np.inf, "reach")
        known = graph.select("key", "match", "distance", lit(False).alias("fresh"))
        graph = _top_matches(
            matcher.run(_neighbourhood_blocks(graph), bounded).union(known), length
        )
    top_k = graph.filter(col("match_rank") <= k)
    return top_k.select("key.*", "match_rank", "match", "distance")


def _random_blocks(days: DataFrame, n_blocks: int, k: int) -> DataFrame:
    """Hash days into blocks, replicating the earliest to every block to ensure enough matches."""
    hashed = days.select("key", pmod(xxhash64("key"), lit(n_blocks)).alias("block"))
    all_blocks = explode(sequence(lit(0), lit(n_blocks - 1)))
    earliest = days.orderBy("day", "key").limit(k + 1).select("key", all_blocks)
    return hashed.union(earliest).distinct().withColumn("fresh", lit(True))


def _neighbourhood_blocks(graph: DataFrame) -> DataFrame:
    """Split each hub's forward and reverse neighbours into blocks, unless none of them is new."""
    edge_structs = (
        struct(col(hub_col).alias("hub"), col(member_col).alias("key"), "fresh")
        for hub_col, member_col in (("key", "match"), ("match", "key"))
    )
    edges = graph.select(inline(array(*edge_structs)))
    members = edges.groupBy("hub", "key").agg(F.min("fresh").alias("fresh"))
    hubs = members.groupBy("hub").agg(
        ceil(count("*") / BLOCK_DAYS).alias("n_parts"), F.max("fresh").alias("changed")
    )
    block = xxhash64("hub", pmod(xxhash64("hub", "key"), "n_parts")).alias("block")
    return join_groups(members, hubs.filter("changed"), ["hub"]).select(
        "key", block, "fresh"
    )


@dataclass(frozen=True)
class _BlockMatcher:
    """Finds each day's top ``length`` matches per block, batching many blocks into each call."""

    length: int
    n_bundles: int

    def run(self, blocks: DataFrame, days: DataFrame) -> DataFrame:
        """Return matches closer than ``reach``, the distance to a day's last-ranked neighbour."""
        template = days.select(
            "key", col("key").alias("match"), col("reach").alias("distance")
        )
        bundle = pmod("block", lit(self.n_bundles))
        members = join_groups(blocks, days, ["key"]).withColumn("bundle", bundle)
        matches = apply_to_groups(members, ["bundle"], self._in_bundle, template.schema)
        return matches.withColumn("fresh", lit(True))

    def _in_bundle(self, table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(by, "ascending") for by in ("block", "day", pc.field("key", AREA))]
        )
        curves = np.asarray(pc.list_flatten(table["curve"])).reshape(table.num_rows, -1)
        columns = (
            np.arange(table.num_rows),
            curves,
            table["day"],
            table["reach"],
            table["fresh"],
        )
        starts = np.flatnonzero(np.diff(table["block"])) + 1
        matches = map(
            self._in_block,
            *(np.split(np.asarray(column), starts) for column in columns)
        )
        src, dst, distance = map(np.concatenate, zip(*matches))
        keys = table["key"]
        return pa.table(
            {"key": keys.take(src), "match": keys.take(dst), "distance": distance}
        )

    def _in_block(
        self, *columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Match days in one block, skipping pairs where both were already the hub's neighbours."""
        row_ids, curves, day, search_radii, is_new = columns
        distances = np.full((len(curves), len(curves)), np.inf)
        distances[is_new] = pairwise_distances(curves[is_new], curves)
        distances = np.minimum(distances, distances.T)
        distances[(day[:, None] < day) | (distances >= search_radii[:, None])] = np.inf
        np.fill_diagonal(distances, np.inf)
        nearest = np.argsort(distances, axis=1, kind="stable")[:, : self.length]
        src, rank = np.nonzero(
            np.isfinite(np.take_along_axis(distances, nearest, axis=1))
        )
        dst = nearest[src, rank]
        return row_ids[src], row_ids[dst], distances[src, dst]


def _top_matches(matches: DataFrame, length: int) -> DataFrame:
    """Deduplicate matches and keep the top ``length`` per day. New (``fresh``) ones lose ties."""
    deduped = matches.groupBy("key", "match").agg(
        F.min("distance").alias("distance"), F.min("fresh").alias("fresh")
    )
    rank = row_number().over(
        Window.partitionBy("key").orderBy("distance", "fresh", "match")
    )
    return materialize(
        deduped.withColumn("match_rank", rank).filter(col("match_rank") <= length)
    )


def _has_converged(graph: DataFrame, k: int) -> bool:
    top_k = graph.filter(col("match_rank") <= k)
    n_new, n_matches = top_k.agg(count_if("fresh"), count("*")).first()
    return n_new <= _CONVERGENCE_THRESHOLD * n_matches
