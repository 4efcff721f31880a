"""Learn a partitioning of vector space from a sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A small
classifier is then trained on the partition labels, so that it can route any vector.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from voltape.llm.arrays import softmax

_DEGREE = 10
_ROWS_PER_BATCH = 256
_SMOOTHING_STEPS, _REFINING_STEPS = 40, 10
_TRAINING_STEPS = 400
_LEARNING_RATE = 1.0
_MOMENTUM = 0.9


@dataclass(frozen=True)
class Router:
    """A softmax regression from a vector's direction to the partitions of its neighbours."""

    centre: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_partitions: int) -> Self:
        """Fit a router on the rows of ``sample``. ``n_partitions`` must be a power of two."""
        if n_partitions == 1:
            return cls(np.zeros(sample.shape[1]), np.zeros((sample.shape[1], 1)))
        rng = np.random.default_rng(0)
        points = normalize_vectors(sample).astype(np.float32)
        graph = build_knn_graph(points, min(_DEGREE, len(points) - 1))
        partition_ids = partition_graph(graph, n_partitions, rng)
        centre = points.mean(axis=0)
        labels = np.column_stack([partition_ids, partition_ids[graph]])
        return cls(
            centre,
            _train_router(
                normalize_vectors(points - centre), labels, n_partitions, rng
            ),
        )

    @property
    def dimensions(self) -> int:
        return self.weights.shape[0]

    @property
    def n_partitions(self) -> int:
        return self.weights.shape[1]

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        logits = (normalize_vectors(vectors) - self.centre) @ self.weights
        return np.argsort(-logits, axis=1, kind="stable").astype(np.int32)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def build_knn_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each point's ``degree`` nearest neighbours, excluding itself."""
    graph = np.empty((len(points), degree), np.intp)
    for start in range(0, len(points), _ROWS_PER_BATCH):
        products = points[start : start + _ROWS_PER_BATCH] @ points.T
        np.fill_diagonal(products[:, start:], -np.inf)
        graph[start : start + _ROWS_PER_BATCH] = np.argpartition(products, -degree)[
            :, -degree:
        ]
    return graph


def partition_graph(
    graph: np.ndarray, n_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign nodes to partitions by recursive spectral bisection. Sizes differ by at most one.

    Repeatedly averaging a random signal over neighbours approximates each partition's Fiedler
    vector, which is split at its median. The cut is then refined by moving nodes to the side
    holding most of their neighbours, while keeping both sides balanced.
    """
    n_nodes, degree = graph.shape
    src = np.repeat(np.arange(n_nodes), degree)
    dst = graph.ravel()
    src, dst = np.append(src, dst), np.append(dst, src)
    partition_ids = np.zeros(n_nodes, np.intp)
    for _ in range(n_partitions.bit_length() - 1):
        is_internal = partition_ids[src] == partition_ids[dst]
        src, dst = src[is_internal], dst[is_internal]
        degrees = np.bincount(src, minlength=n_nodes) + 1
        sizes = np.bincount(partition_ids)[partition_ids]
        signal = rng.standard_normal(n_nodes)
        for _ in range(_SMOOTHING_STEPS):
            signal += (signal + np.bincount(src, signal[dst], n_nodes)) / degrees
            signal -= np.bincount(partition_ids, signal)[partition_ids] / sizes
        side = _bisect_partitions(partition_ids, signal)
        for _ in range(_REFINING_STEPS):
            side = _bisect_partitions(
                partition_ids, side + np.bincount(src, side[dst], n_nodes), signal
            )
        partition_ids = 2 * partition_ids + (side > 0)
    return partition_ids


def _bisect_partitions(partition_ids: np.ndarray, *sort_keys: np.ndarray) -> np.ndarray:
    """Return 1 for nodes in the upper half of their partition by ``sort_keys``, otherwise -1."""
    sizes = np.bincount(partition_ids)
    ranks = np.empty(len(partition_ids))
    ranks[np.lexsort([*reversed(sort_keys), partition_ids])] = np.arange(
        len(partition_ids)
    )
    return np.where(ranks >= (np.cumsum(sizes) - sizes / 2)[partition_ids], 1.0, -1.0)


def _train_router(
    points: np.ndarray, labels: np.ndarray, n_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit weights by minibatch gradient descent, using each row of labels as a soft target."""
    weights, velocity = np.zeros((2, points.shape[1], n_partitions), np.float32)
    for step in range(_TRAINING_STEPS):
        batch = rng.integers(len(points), size=2 * _ROWS_PER_BATCH)
        error = softmax(points[batch] @ weights)
        np.subtract.at(
            error, (np.arange(len(batch))[:, None], labels[batch]), 1 / labels.shape[1]
        )
        velocity = _MOMENTUM * velocity + points[batch].T @ error / len(batch)
        weights -= (
            _LEARNING_RATE * n_partitions * (1 - step / _TRAINING_STEPS) * velocity
        )
    return weights
