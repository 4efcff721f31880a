"""NumPy helpers shared by several operators."""

from collections.abc import Iterator

import numpy as np


def batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose total size is at most ``max_size``.

    An oversized item gets its own batch.
    """
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        cutoff = int(
            np.searchsorted(
                end_offsets, end_offsets[start] - sizes[start] + max_size, "right"
            )
        )
        end = max(cutoff, start + 1)
        yield slice(start, end)
        start = end


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of the given lengths. Empty segments sum to 0."""
    sums = np.zeros(len(lengths), values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(values, (np.cumsum(lengths) - lengths)[non_empty])
    return sums


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
