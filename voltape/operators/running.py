"""Window functions over arbitrarily large ordered groups, evaluated entirely in the JVM."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from voltape.functions.columns import as_column, require_columns
from voltape.operators.groups import (
    CHUNK,
    Ordering,
    count_and_split,
    join_groups,
    spread,
)


@dataclass(frozen=True)
class RunningFunction:
    """A window function that can be evaluated over a group split into chunks.

    ``within`` evaluates it over one chunk. ``summary`` aggregates a chunk, given each row's
    sort key. ``carry`` derives a chunk's carry-over value from the other chunks' summaries, and
    ``merge`` combines that value with the chunk-local result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def row_number() -> RunningFunction:
    """Return the 1-based row number within each group."""
    return RunningFunction(
        within=lambda window: F.row_number().over(window).cast("bigint"),
        summary=lambda sort_key: count("*"),
        carry=_sum_preceding_chunks,
        merge=_add,
    )


def total(value: Column | str) -> RunningFunction:
    """Return the cumulative sum up to and including the current row, treating nulls as 0."""
    value = coalesce(value, lit(0))
    return RunningFunction(
        within=lambda window: F.sum(value).over(
            _cumulative_window(window, Window.currentRow)
        ),
        summary=lambda sort_key: F.sum(value),
        carry=_sum_preceding_chunks,
        merge=_add,
    )


def last_known(value: Column | str) -> RunningFunction:
    """Forward-fill nulls with the last non-null value, with unbounded lookback."""
    value = as_column(value)
    return RunningFunction(
        within=lambda window: last(value, True).over(
            _cumulative_window(window, Window.currentRow)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        carry=lambda summary, pieces: last(summary, True).over(
            _cumulative_window(pieces, -1)
        ),
        merge=coalesce,
    )


def lag(value: Column | str) -> RunningFunction:
    """Return the previous row's value, or null for a group's first row."""
    return _build_offset_function(value, F.lag, max_by)


def lead(value: Column | str) -> RunningFunction:
    """Return the next row's value, or null for a group's last row."""
    return _build_offset_function(value, F.lead, min_by)


def with_running_columns(
    df: DataFrame,
    ordering: Ordering,
    columns: Mapping[str, RunningFunction],
    sized_by: DataFrame | None = None,
    stored: bool = False,
) -> DataFrame:
    """Add running columns that share one shuffle and sort. See ``count_and_split`` for options."""
    require_columns(df, ordering.columns, "the input of a running value")
    split = count_and_split(df, ordering, sized_by, stored=stored)
    group_window = Window.partitionBy(*ordering.keys).orderBy(*ordering.sort_order())
    result = split.ordinary.withColumns(
        {
            name: fn.merge(fn.within(group_window), lit(None))
            for name, fn in columns.items()
        }
    )
    if split.pieces is None:
        return result
    return result.unionByName(
        _evaluate_chunks(split.pieces, ordering, columns, split.n_in_pieces)
    )


def _evaluate_chunks(
    pieces: DataFrame,
    ordering: Ordering,
    columns: Mapping[str, RunningFunction],
    n_rows: int,
) -> DataFrame:
    chunk_keys = [*ordering.keys, CHUNK]
    carry_cols = {name: f"_carried_{name}" for name in columns}
    summaries = pieces.groupBy(*chunk_keys).agg(
        *(
            fn.summary(ordering.position()).alias(carry_cols[name])
            for name, fn in columns.items()
        )
    )
    cross_chunk_window = Window.partitionBy(*ordering.keys).orderBy(CHUNK)
    carry_values = summaries.withColumns(
        {
            carry_cols[name]: fn.carry(col(carry_cols[name]), cross_chunk_window)
            for name, fn in columns.items()
        }
    )
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(*ordering.sort_order())
    output_cols = {
        name: fn.merge(fn.within(chunk_window), col(carry_cols[name]))
        for name, fn in columns.items()
    }
    joined = spread(join_groups(pieces, carry_values, chunk_keys), chunk_keys, n_rows)
    return joined.withColumns(output_cols).drop(CHUNK, *carry_cols.values())


def _build_offset_function(
    value: Column | str, offset_fn: Callable, boundary_fn: Callable
) -> RunningFunction:
    # Wrap in a struct to distinguish an adjacent null value from no adjacent row in this chunk.
    wrapped = struct(as_column(value).alias("value"))
    return RunningFunction(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=lambda sort_key: boundary_fn(wrapped, sort_key),
        carry=lambda summary, pieces: offset_fn(summary).over(pieces),
        merge=lambda own, carried: coalesce(own, carried)["value"],
    )


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _sum_preceding_chunks(summary: Column, pieces: WindowSpec) -> Column:
    return F.sum(summary).over(_cumulative_window(pieces, -1))


def _add(own: Column, carried: Column) -> Column:
    return own + coalesce(carried, lit(0))
