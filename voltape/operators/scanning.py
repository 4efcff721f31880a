"""Prefix scans over arbitrarily large groups, for recurrences that window functions can't express.

Spark handles the shuffle and sort. Each task then streams its rows as Arrow batches, keeping one
batch in memory at a time regardless of group size.
"""

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import BinaryType, StructField, StructType

from voltape.functions.columns import require_columns
from voltape.kernels.batches import float_columns, group_bounds, with_group_starts
from voltape.kernels.scans import Scan, ScanSet
from voltape.operators.groups import (
    CHUNK,
    Ordering,
    apply_to_groups,
    count_and_split,
    spread,
)

SUMMARY = "_summary"

Batches = Iterator[pa.RecordBatch]


def with_scans(
    df: DataFrame, ordering: Ordering, columns: Mapping[str, Scan]
) -> DataFrame:
    """Add or replace one column per scan, all in one pass."""
    df = df.drop(*columns)
    scans = ScanSet(dict(columns))
    require_columns(df, [*ordering.columns, *scans.inputs], "the input of an indicator")
    split = count_and_split(df, ordering)
    result = _scan_partitions(
        sort_within_groups(split.ordinary, ordering, split.n_ordinary),
        ordering.keys,
        scans,
    )
    if split.pieces is None:
        return result
    chunk_keys = [*ordering.keys, CHUNK]
    summaries = _summarize_chunks(
        split.pieces, Ordering(chunk_keys, ordering.by), scans, split.n_in_pieces
    )
    seeds = compute_prefix_summaries(
        summaries, ordering.keys, scans.combine, scans.empty
    )
    # Only the seed row (the initial state) has a non-null summary, so it sorts first in its chunk.
    seeded_df = split.pieces.unionByName(seeds, allowMissingColumns=True)
    sorted_df = sort_within_groups(
        seeded_df, Ordering(chunk_keys, [SUMMARY, *ordering.by]), split.n_in_pieces
    )
    return result.unionByName(
        _scan_partitions(sorted_df, chunk_keys, scans).drop(CHUNK, SUMMARY)
    )


def sort_within_groups(df: DataFrame, ordering: Ordering, n_rows: int = 0) -> DataFrame:
    """Repartition by group key and sort within partitions, using ``n_rows`` to size them."""
    partitioned_df = spread(df, ordering.keys, n_rows)
    return partitioned_df.sortWithinPartitions(*ordering.keys, *ordering.sort_order())


def build_summary_schema(chunks: DataFrame, chunk_keys: Sequence[str]) -> StructType:
    """Build the schema for chunk summaries: the chunk keys and a pickled ``SUMMARY``."""
    return StructType(
        [*chunks.select(*chunk_keys).schema, StructField(SUMMARY, BinaryType())]
    )


def compute_prefix_summaries(
    summaries: DataFrame,
    keys: Sequence[str],
    combine: Callable[[Any, Any], Any],
    identity: Any,
) -> DataFrame:
    """Replace each chunk's summary with the combined summary of its group's preceding chunks."""

    def exclusive_scan(group: pa.Table) -> pa.Table:
        group = group.sort_by(CHUNK)
        chunk_summaries = (
            pickle.loads(summary.as_py()) for summary in group[SUMMARY][:-1]
        )
        prefixes = [
            pickle.dumps(summary)
            for summary in accumulate(chunk_summaries, combine, initial=identity)
        ]
        return group.drop_columns(SUMMARY).append_column(SUMMARY, pa.array(prefixes))

    return apply_to_groups(summaries, keys, exclusive_scan, summaries.schema)


def _summarize_chunks(
    chunks: DataFrame, ordering: Ordering, scans: ScanSet, n_rows: int
) -> DataFrame:
    keys = list(ordering.keys)

    def build_summary_row(key: pa.RecordBatch, summary: dict) -> pa.RecordBatch:
        return key.append_column(SUMMARY, pa.array([pickle.dumps(summary)]))

    def summarize(batches: Batches) -> Batches:
        key, summary = None, scans.empty
        for batch, is_group_start in with_group_starts(batches, keys):
            for start, end in group_bounds(is_group_start):
                if is_group_start[start]:
                    if key is not None:
                        yield build_summary_row(key, summary)
                    key = batch.select(keys).slice(start, 1)
                    summary = scans.empty
                summary = _extend(scans, summary, batch[start:end])
        if key is not None:
            yield build_summary_row(key, summary)

    projected_df = chunks.select(*dict.fromkeys([*ordering.columns, *scans.inputs]))
    return sort_within_groups(projected_df, ordering, n_rows).mapInArrow(
        summarize, build_summary_schema(chunks, keys)
    )


def _scan_partitions(
    sorted_df: DataFrame, keys: Sequence[str], scans: ScanSet
) -> DataFrame:
    has_seed_rows = SUMMARY in sorted_df.columns

    def scan_groups(batches: Batches) -> Batches:
        state = scans.empty
        for batch, is_group_start in with_group_starts(batches, keys):
            yield _evaluate_scans(scans, batch, is_group_start, state)
            last_start, _ = group_bounds(is_group_start)[-1]
            state = _extend(
                scans,
                scans.empty if is_group_start.any() else state,
                batch[last_start:],
            )

    def scan_chunks(batches: Batches) -> Batches:
        state = scans.empty
        for batch, is_group_start in with_group_starts(batches, keys):
            for start, end in group_bounds(is_group_start):
                rows = batch[start:end]
                if is_group_start[start]:
                    state = pickle.loads(rows[SUMMARY][0].as_py())
                    rows = rows[1:]
                yield _evaluate_scans(
                    scans, rows, np.zeros(rows.num_rows, dtype=bool), state
                )
                state = _extend(scans, state, rows)

    output_cols = [
        lit(None).cast(scan.sql_type).alias(name) for name, scan in scans.scans.items()
    ]
    schema = sorted_df.select("*", *output_cols).schema
    return sorted_df.mapInArrow(scan_chunks if has_seed_rows else scan_groups, schema)


def _evaluate_scans(
    scans: ScanSet, batch: pa.RecordBatch, is_group_start: np.ndarray, state: dict
) -> pa.RecordBatch:
    for name, values in scans.run(
        float_columns(batch, scans.inputs), is_group_start, state
    ).items():
        batch = batch.append_column(name, pa.array(values, from_pandas=True))
    return batch


def _extend(scans: ScanSet, summary: dict, rows: pa.RecordBatch) -> dict:
    return scans.combine(
        summary, scans.summarize(float_columns(rows, scans.inputs), rows.num_rows)
    )
