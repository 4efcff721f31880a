"""Approximate nearest neighbour search by inner product, over learned partitions.

A router is fitted on a bounded sample and assigns each vector to its most probable partition. A
query probes several of its most probable partitions, where candidates are scored exactly. The
probe count is the smallest that reaches the target recall, measured against brute-force search.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from voltape.llm.corpus import deterministic_sample
from voltape.llm.reranking import as_matrix, top_k_matches
from voltape.llm.routing import Router
from voltape.workspace.scratch import materialize

_MATCHES_SCHEMA = "query_id long, vec_id long, score double, partition int"
_TILE_KEY = ["partition", "row_block", "query_block"]
_SAMPLE_PER_PARTITION = 32

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VectorIndex:
    """A router, the indexed ``rows`` (vec_id, vector, partition), and each partition's size."""

    router: Router
    rows: DataFrame
    sizes: np.ndarray


def select_valid_vectors(df: DataFrame, vector_column: str = "embedding") -> DataFrame:
    """Return the ``vec_id`` and ``vector`` of the rows that are valid for search.

    Drops rows with a null id, and vectors that are null, empty, all zero, or contain a null or
    non-finite component. Rows are deduplicated by id, keeping the smallest vector in sort order.
    """
    is_finite = forall(
        vector_column, lambda x: coalesce(F.abs(x) < math.inf, lit(False))
    )
    valid_rows = df.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector_column, lambda x: x != 0)
    )
    by_id = valid_rows.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min(vector_column).alias("vector"))


def build_index(vectors: DataFrame, max_sample: int = 16_384) -> VectorIndex:
    """Index the output of ``select_valid_vectors``, fitting the router on ``max_sample`` rows.

    The partition count is about half the square root of the row count. Each partition needs 32
    sampled rows, so increase ``max_sample`` for very large tables. Shorter vectors are zero-padded.
    """
    vectors = materialize(vectors.select("vec_id", "vector"))
    n_rows, dimensions = vectors.agg(count("*"), F.max(size("vector"))).first()
    sample = (
        deterministic_sample(vectors, "vec_id", n_rows, max_sample)
        .toArrow()
        .sort_by("vec_id")
    )
    max_partitions = max(
        min(math.sqrt(n_rows / 2), len(sample) / _SAMPLE_PER_PARTITION), 1
    )
    router = Router.fit(
        as_matrix(sample["vector"], dimensions or 1),
        2 ** int(math.log2(max_partitions)),
    )

    @arrow_udf("int")
    def assign_partition(vector: pa.Array) -> pa.Array:
        return pa.array(router.ranking(as_matrix(vector, router.dimensions))[:, 0])

    rows = materialize(vectors.withColumn("partition", assign_partition("vector")))
    return VectorIndex(router, rows, _partition_sizes(rows, router))


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    min_recall: float = 0.95,
    max_eval_queries: int = 400,
) -> DataFrame:
    """Run ``search`` with the fewest probes that reach ``min_recall`` on a sample of queries.

    The sample has at most ``max_eval_queries`` rows. The probe count and its measured recall are
    added as the ``n_probes`` and ``recall`` columns.
    """
    recalls = measure_recall(index, queries, k, max_eval_queries)
    n_probes = int(np.searchsorted(recalls, min(min_recall, 1))) + 1
    recall = float(recalls[n_probes - 1])
    _log.info(
        "probing %d of %d partitions for a recall of %.3f",
        n_probes,
        len(recalls),
        recall,
    )
    matches = search(index, queries, k, n_probes)
    return matches.withColumns({"n_probes": lit(n_probes), "recall": lit(recall)})


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    n_probes: int,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return the top ``k`` matches from each query's most probable partitions.

    The result has query_id, rank, vec_id and score. Queries come from ``select_valid_vectors``
    and never match the row with their own id. Scores are exact in double precision, and ties are
    broken by lowest id. If a query's partitions hold fewer than ``k`` other rows, more are probed,
    so it gets fewer than ``k`` matches only when the index is exhausted.

    Each partition's rows and queries are split into blocks of about ``block_rows``. A task holds
    one block of each, regardless of skew in partition sizes or query routing.
    """
    router, sizes = index.router, index.sizes

    @arrow_udf("array<int>")
    def select_partitions(vector: pa.Array) -> pa.Array:
        ranking = router.ranking(as_matrix(vector, router.dimensions))
        rows_before = np.cumsum(sizes[ranking], axis=1) - sizes[ranking]
        probe_mask = (np.arange(router.n_partitions) < n_probes) | (rows_before <= k)
        offsets = np.append(0, np.cumsum(probe_mask.sum(axis=1)))
        return pa.ListArray.from_arrays(offsets, ranking[probe_mask])

    def rerank(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        return top_k_matches(query_block, row_block, k, router.dimensions)

    routed = materialize(
        queries.select(
            "vec_id", "vector", select_partitions("vector").alias("partition")
        )
    )
    routed = routed.withColumn("partition", explode("partition"))
    n_row_blocks = _n_blocks(sizes, block_rows)
    n_query_blocks = _n_blocks(_partition_sizes(routed, router), block_rows)
    tiled_queries = _replicate_to_tiles(
        routed, "query_block", n_query_blocks, "row_block", n_row_blocks
    )
    tiled_rows = _replicate_to_tiles(
        index.rows, "row_block", n_row_blocks, "query_block", n_query_blocks
    )
    tiles = tiled_queries.groupBy(*_TILE_KEY).cogroup(tiled_rows.groupBy(*_TILE_KEY))
    return _top_k(tiles.applyInArrow(rerank, _MATCHES_SCHEMA), k).drop("partition")


def measure_recall(
    index: VectorIndex, queries: DataFrame, k: int, max_eval_queries: int
) -> np.ndarray:
    """Return the recall at 1, 2, 3, ... probes, measured on at most ``max_eval_queries`` queries.

    The ground truth comes from scoring every row of the index. If it is empty, recall is 1.
    """
    router = index.router
    sample = deterministic_sample(queries, "vec_id", queries.count(), max_eval_queries)
    eval_queries = sample.select("vec_id", "vector").toArrow().sort_by("vec_id")

    def score_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from top_k_matches(
                eval_queries, pa.table(batch), k, router.dimensions
            ).to_batches()

    ground_truth = _top_k(
        index.rows.mapInArrow(score_all, _MATCHES_SCHEMA), k
    ).toArrow()
    if not ground_truth.num_rows:
        return np.ones(router.n_partitions)
    ranks = np.argsort(
        router.ranking(as_matrix(eval_queries["vector"], router.dimensions))
    )
    hit_ranks = ranks[
        np.searchsorted(eval_queries["vec_id"], ground_truth["query_id"]),
        ground_truth["partition"],
    ]
    return (
        np.cumsum(np.bincount(hit_ranks, minlength=router.n_partitions))
        / ground_truth.num_rows
    )


def _partition_sizes(df: DataFrame, router: Router) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array(
        [counts.get(partition, 0) for partition in range(router.n_partitions)]
    )


def _n_blocks(sizes: np.ndarray, block_rows: int) -> Column:
    return lit((sizes // block_rows + 1).astype(np.int32))[col("partition")]


def _replicate_to_tiles(
    df: DataFrame,
    block_column: str,
    n_blocks: Column,
    other_column: str,
    n_other: Column,
) -> DataFrame:
    """Hash each row into one block, then replicate it for every block on the other side."""
    bucketed = df.withColumn(
        block_column, pmod(xxhash64("vec_id"), n_blocks).cast("int")
    )
    return bucketed.withColumn(other_column, explode(sequence(lit(0), n_other - 1)))


def _top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "partition"
    )
    return ranked.filter(col("rank") <= k)
