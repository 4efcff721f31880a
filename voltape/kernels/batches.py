"""Group boundary detection for streams of sorted Arrow batches."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def with_group_starts(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each non-empty batch with a mask of group start rows. Null keys compare equal."""
    prev_batch = None
    for batch in batches:
        if not batch.num_rows:
            continue
        group_starts = np.zeros(batch.num_rows, dtype=bool)
        group_starts[0] = prev_batch is None
        for key in keys:
            column = batch[key]
            prev_value = column[:1] if prev_batch is None else prev_batch[key][-1:]
            lagged = pa.concat_arrays([prev_value, column[:-1]])
            null_mismatch = pc.xor(column.is_null(), lagged.is_null())
            group_starts |= np.asarray(
                pc.coalesce(pc.not_equal(column, lagged), null_mismatch)
            )
        prev_batch = batch
        yield batch, group_starts


def group_bounds(group_starts: np.ndarray) -> np.ndarray:
    """Return the half-open [start, end) row range of each group in a batch."""
    bounds = np.concatenate(
        [[0], np.flatnonzero(group_starts[1:]) + 1, [len(group_starts)]]
    )
    return np.column_stack([bounds[:-1], bounds[1:]])


def float_columns(
    batch: pa.RecordBatch | pa.Table, names: Iterable[str]
) -> dict[str, np.ndarray]:
    """Convert the named numeric columns to float arrays, mapping null to NaN."""
    return {
        name: np.asarray(batch[name].cast(pa.float64(), safe=False)) for name in names
    }
