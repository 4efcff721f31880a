"""Exact inner-product search for one block of queries against one block of vectors."""

import numpy as np
import pyarrow as pa

_PRODUCTS_PER_BATCH = 1 << 20
_PAIRS_PER_BATCH = 1 << 13


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert a list array to a float64 matrix, truncating or zero-padding to ``dimensions``."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = np.asarray(lists.value_lengths())
    matrix = np.zeros((len(lists), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten()
    return matrix[:, :dimensions]


def top_k_matches(
    queries: pa.Table, rows: pa.Table, k: int, dimensions: int
) -> pa.Table:
    """Return each query's top ``k`` matches as query_id, vec_id, score and partition.

    Self-matches are excluded. Rounding in a matrix product varies by position, so it is used only
    to select candidates. These are rescored in a fixed summation order, so that identical vectors
    tie exactly.
    """
    rows = rows.sort_by("vec_id")
    vectors, query_vectors = as_matrix(rows["vector"], dimensions), as_matrix(
        queries["vector"], dimensions
    )
    keep_indices = _limit_duplicates(vectors, k + 1)
    vectors, ids = vectors[keep_indices], np.asarray(rows["vec_id"])[keep_indices]
    query_ids = np.asarray(queries["vec_id"])
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    batch_size = _PRODUCTS_PER_BATCH // max(len(ids), 1) + 1
    for start in range(0, len(query_vectors) if len(ids) else 0, batch_size):
        batch = query_vectors[start : start + batch_size]
        query_idx, row_idx = _select_candidates(
            batch, vectors, query_ids[start : start + batch_size, None] == ids, k
        )
        chunks = np.array_split(
            np.arange(len(row_idx)), len(row_idx) // _PAIRS_PER_BATCH + 1
        )
        scores = np.concatenate(
            [
                (batch[query_idx[chunk]] * vectors[row_idx[chunk]]).sum(axis=1)
                for chunk in chunks
            ]
        )
        order = np.lexsort([row_idx, -scores, query_idx])
        top_k = order[_places(query_idx[order]) < k]
        matches.append((start + query_idx[top_k], row_idx[top_k], scores[top_k]))
    query_idx, row_idx, scores = map(np.concatenate, zip(*matches))
    partition = np.asarray(rows["partition"])[keep_indices[row_idx]]
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": ids[row_idx],
            "score": scores,
            "partition": partition,
        }
    )


def _select_candidates(
    queries: np.ndarray, vectors: np.ndarray, is_self_match: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return (query, row) indices scoring at least the query's k-th best, within rounding error."""
    products = np.where(is_self_match, -np.inf, queries @ vectors.T)
    k = min(k, len(vectors))
    magnitude = np.abs(queries) @ np.abs(vectors).max(axis=0)
    tolerance = 4 * vectors.shape[1] * np.finfo(float).eps * magnitude
    return np.nonzero(
        (products >= (np.partition(products, -k)[:, -k] - tolerance)[:, None])
        & ~is_self_match
    )


def _limit_duplicates(vectors: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the indices of the first ``max_copies`` occurrences of each distinct vector.

    Later duplicates can be dropped because they always lose the tie-break to earlier ones.
    """
    row_bytes = (
        np.ascontiguousarray(vectors)
        .view(f"V{vectors.shape[1] * vectors.itemsize}")
        .ravel()
    )
    _, group_ids = np.unique(row_bytes, return_inverse=True)
    order = np.argsort(group_ids, kind="stable")
    return np.sort(order[_places(group_ids[order]) < max_copies])


def _places(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group. The input must be sorted."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)
