"""Test learned partitioning, and approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.builders import collect_sorted_rows
from tests.llm.samples import make_df, with_conflicting_columns
from voltape.llm.jobs import embedding_neighbours
from voltape.llm.neighbours import (
    build_index,
    nearest_neighbours,
    search,
    select_valid_vectors,
)
from voltape.llm.routing import partition_graph, normalize_vectors, build_knn_graph

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors(n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((16, 24))[np.arange(n_rows) % 16]
    points = centroids + 0.2 * rng.standard_normal(centroids.shape)
    return (points * rng.uniform(1, 1.5, (n_rows, 1))).astype(np.float32).astype(float)


def make_index(spark, rows):
    return build_index(
        select_valid_vectors(
            with_conflicting_columns(make_df(spark, rows, EMBEDDINGS_SCHEMA))
        )
    )


def brute_force_neighbours(
    vectors: dict[int, list[float]], stride: int, k: int
) -> list[tuple]:
    neighbours = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % stride == 0):
        scores = {
            vec_id: math.sumprod(vectors[query_id], vector)
            for vec_id, vector in vectors.items()
        }
        top_k = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return neighbours


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    pairs = [{(row[0], row[2]) for row in rows} for rows in (actual, expected)]
    return len(pairs[0] & pairs[1]) / len(expected)


def test_partitions_are_balanced_with_low_edge_cut():
    graph = build_knn_graph(normalize_vectors(make_clustered_vectors(1_003)), 10)
    partition_ids = partition_graph(graph, 8, np.random.default_rng(0))
    assert set(np.bincount(partition_ids)) == {125, 126}
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.05


def test_clustered_vectors_need_few_probes(spark):
    vectors = dict(enumerate(make_clustered_vectors(2_000).tolist()))
    index = make_index(spark, list(vectors.items()))
    actual = collect_sorted_rows(
        nearest_neighbours(index, index.rows.filter("vec_id % 7 = 0"), 10, 0.95, 100)
    )
    assert index.sizes.sum() == 2_000 and index.router.n_partitions == 16
    assert actual[0][4] <= 3
    assert recall(actual, brute_force_neighbours(vectors, 7, 10)) >= 0.9


def test_probing_all_partitions_is_exact_with_duplicate_vectors(spark):
    points = make_clustered_vectors(600)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    index = make_index(spark, list(vectors.items()))
    queries_df = index.rows.filter("vec_id % 5 = 0")
    actual = collect_sorted_rows(
        search(index, queries_df, 20, index.router.n_partitions, block_rows=64)
    )
    expected = brute_force_neighbours(vectors, 5, 20)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-14
    )


def test_search_probes_more_partitions_until_enough_candidates(spark):
    index = make_index(spark, list(enumerate(make_clustered_vectors(300).tolist())))
    assert (
        search(index, index.rows.filter("vec_id = 0"), 200, n_probes=1).count() == 200
    )


def test_excludes_invalid_vectors(spark):
    rows = [
        (0, [1, 1]),
        (0, [1, 1]),
        (1, [2]),
        (2, [-1, 0]),
        (3, [0, 2]),
        (None, [9, 9]),
    ]
    rows += [
        (4, None),
        (5, []),
        (6, [0, 0]),
        (7, [9, None]),
        (8, [9, math.nan]),
        (9, [math.inf]),
    ]
    index = make_index(spark, rows)
    neighbours_df = nearest_neighbours(index, index.rows.filter("vec_id % 4 = 0"), 20)
    expected = [(0, 1, 1, 2.0), (0, 2, 3, 2.0), (0, 3, 2, -1.0)]
    assert (
        collect_sorted_rows(neighbours_df, "query_id", "rank", "vec_id", "score")
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_returns_empty_result_without_candidates(spark, rows):
    index = make_index(spark, rows)
    assert nearest_neighbours(index, index.rows, 20).isEmpty()


def test_embedding_search_meets_recall_target(spark, corpus_dir):
    table = pq.read_table(corpus_dir / "embeddings.parquet").to_pydict()
    vectors = {
        vec_id: vector
        for vec_id, vector in zip(table["vec_id"], table["embedding"])
        if vector
    }
    actual = collect_sorted_rows(embedding_neighbours(spark, str(corpus_dir)))
    expected = brute_force_neighbours(vectors, 20, 20)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) == actual[0][5] >= 0.95
