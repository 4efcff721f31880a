"""Exact k-nearest-neighbour search over earlier rows, without a cross join.

Rows are partitioned into Voronoi cells around a bounded number of pivots, and cells are split
into blocks of bounded size. A row's own block gives an upper bound on the distance to its k-th
neighbour. Other blocks are searched only if their cell could contain a point within that bound.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from voltape.kernels.batches import group_bounds, with_group_starts
from voltape.kernels.cells import VoronoiCells, pairwise_distances
from voltape.operators.groups import Ordering, apply_to_groups, join_groups
from voltape.operators.scanning import sort_within_groups
from voltape.workspace.scratch import materialize

MAX_PIVOTS = 2048
BLOCK_ROWS = 1024

Batches = Iterator[pa.RecordBatch]
ArrowData = pa.Table | pa.RecordBatch


def find_nearest_earlier_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    vector_col: str,
    k: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find each row's ``k`` nearest neighbours among other rows with the same or an earlier time.

    ``keys`` must uniquely identify a row, and ``time_col`` must hold integers. The result contains
    the keys, ``match_rank``, ``match`` (a struct of the neighbour's keys) and ``distance``.
    """
    points = materialize(
        df.select(
            monotonically_increasing_id().alias("id"),
            struct(*keys).alias("key"),
            col(time_col).cast("bigint").alias("time"),
            col(vector_col).alias("vector"),
        )
    )
    n_pivots = min(math.ceil(math.sqrt(points.count())), MAX_PIVOTS)
    pivots = np.array(
        [row.vector for row in points.orderBy(xxhash64("key")).take(n_pivots)]
    )
    indexed_points, cells = _build_index(points, pivots, block_rows)
    candidates = _search_blocks(
        indexed_points, _assign_candidate_blocks(indexed_points, cells, pivots, k), k
    )
    distance_window = Window.partitionBy("key").orderBy("distance", "match")
    ranked = candidates.withColumn("match_rank", row_number().over(distance_window))
    return ranked.filter(col("match_rank") <= k).select(
        "key.*", "match_rank", "match", "distance"
    )


def _build_index(
    points: DataFrame, pivots: np.ndarray, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the points with their ``cell`` and ``block``, and statistics per non-empty cell."""

    def assign_cells(batches: Batches) -> Batches:
        for batch in batches:
            pivot_distances = pairwise_distances(_extract_vectors(batch), pivots)
            assigned_batch = batch.append_column(
                "cell", pa.array(pivot_distances.argmin(axis=1))
            )
            yield assigned_batch.append_column(
                "offset", pa.array(pivot_distances.min(axis=1))
            )

    schema = points.withColumns(
        {"cell": lit(0).cast("bigint"), "offset": lit(0.0)}
    ).schema
    assigned_points = materialize(points.mapInArrow(assign_cells, schema))
    cells = assigned_points.groupBy("cell").agg(
        F.max("offset").alias("radius"),
        F.min("time").alias("earliest"),
        ceil(count("*") / block_rows).alias("n_blocks"),
    )
    points_with_stats = join_groups(assigned_points, cells, ["cell"])
    block = pmod(xxhash64("key"), "n_blocks").alias("block")
    return points_with_stats.select("cell", block, *points.columns), cells


def _assign_candidate_blocks(
    indexed_points: DataFrame, cells: DataFrame, pivots: np.ndarray, k: int
) -> DataFrame:
    """Emit each point for its own block and every block that may contain a nearer neighbour."""
    radii = np.zeros(len(pivots))
    min_times = np.full(len(pivots), np.inf)
    for cell in cells.take(MAX_PIVOTS):
        radii[cell.cell], min_times[cell.cell] = cell.radius, cell.earliest
    voronoi = VoronoiCells(pivots, radii)

    def find_candidate_cells(block: pa.Table) -> pa.Table:
        sorted_distances = np.sort(_compute_masked_distances(block, block), axis=1)
        search_radius = sorted_distances[:, [k - 1]] if block.num_rows >= k else np.inf
        is_candidate = (
            voronoi.least_distances(_extract_vectors(block), block["cell"][0].as_py())
            < search_radius
        )
        is_candidate &= np.asarray(block["time"])[:, None] >= min_times
        return block.append_column(
            "visits", pa.array([np.flatnonzero(row) for row in is_candidate])
        )

    schema = indexed_points.withColumn("visits", lit(None).cast("array<bigint>")).schema
    with_candidates = apply_to_groups(
        indexed_points, ["cell", "block"], find_candidate_cells, schema
    )
    with_source_block = with_candidates.withColumn("home", struct("cell", "block"))
    exploded = with_source_block.withColumn("cell", explode("visits"))
    return (
        join_groups(exploded, cells, ["cell"])
        .withColumn("block", explode(sequence(lit(0), col("n_blocks") - 1)))
        .filter(struct("cell", "block") != col("home"))
        .select(*indexed_points.columns)
        .union(indexed_points)
    )


def _search_blocks(indexed_points: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Find each query point's ``k`` nearest neighbours per block.

    A block's indexed points are buffered in memory, while its query points are streamed.
    """
    ordering = Ordering(["cell", "block"], ["is_visitor"])

    def search_partition(batches: Batches) -> Batches:
        block = None
        for batch, is_group_start in with_group_starts(batches, ["cell", "block"]):
            for start, end in group_bounds(is_group_start):
                rows = batch[start:end]
                n_indexed = rows["is_visitor"].false_count
                buffered = [] if is_group_start[start] else [block]
                block = pa.concat_batches([*buffered, rows[:n_indexed]])
                if n_indexed < rows.num_rows:
                    yield _find_nearest_in_block(rows[n_indexed:], block, k)

    combined = indexed_points.withColumn("is_visitor", lit(False)).union(
        queries.withColumn("is_visitor", lit(True))
    )
    schema = indexed_points.select(
        "key", col("key").alias("match"), lit(0.0).alias("distance")
    ).schema
    return sort_within_groups(combined, ordering).mapInArrow(search_partition, schema)


def _find_nearest_in_block(
    queries: pa.RecordBatch, block: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    distances = _compute_masked_distances(queries, block)
    top_k_idx = np.argsort(distances, axis=1)[:, :k]
    query_idx, rank_idx = np.nonzero(
        np.isfinite(np.take_along_axis(distances, top_k_idx, axis=1))
    )
    match_idx = top_k_idx[query_idx, rank_idx]
    columns = [
        queries["key"].take(query_idx),
        block["key"].take(match_idx),
        distances[query_idx, match_idx],
    ]
    return pa.record_batch(columns, ["key", "match", "distance"])


def _compute_masked_distances(queries: ArrowData, block: ArrowData) -> np.ndarray:
    """Compute query-to-block distances, masking self-matches and later rows with infinity."""
    if not block.num_rows:
        return np.empty((queries.num_rows, 0))
    is_not_self = np.not_equal.outer(queries["id"], block["id"])
    is_not_later = np.greater_equal.outer(queries["time"], block["time"])
    return np.where(
        is_not_self & is_not_later,
        pairwise_distances(_extract_vectors(queries), _extract_vectors(block)),
        np.inf,
    )


def _extract_vectors(rows: ArrowData) -> np.ndarray:
    return np.asarray(pc.list_flatten(rows["vector"])).reshape(rows.num_rows, -1)
