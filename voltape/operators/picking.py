"""Select one row per group. Partial aggregation avoids shuffling a whole group to one task."""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
)

from voltape.functions.columns import all_not_null
from voltape.operators.groups import Ordering

_FIXED_WIDTH_TYPES = frozenset(
    {"boolean", "int", "bigint", "float", "double", "date", "timestamp"}
)
_MAX_TIME_MICROS = 5 * 10**18


def get_first_rows(df: DataFrame, ordering: Ordering) -> DataFrame:
    """Return the first row of each group."""
    return _select_row_per_group(df, ordering, min_by)


def get_last_rows(df: DataFrame, ordering: Ordering) -> DataFrame:
    """Return the last row of each group."""
    return _select_row_per_group(df, ordering, max_by)


def first_match(df: DataFrame, ordering: Ordering, condition: Column) -> DataFrame:
    """Return each group's first row matching ``condition``, if any. Null keys are excluded."""
    matches = df.filter(condition & all_not_null(*ordering.keys))
    non_key_types = {
        name: dtype for name, dtype in df.dtypes if name not in ordering.keys
    }
    is_ordered_by_time_and_id = [non_key_types.get(name) for name in ordering.by] == [
        "timestamp",
        "bigint",
    ]
    if not (
        is_ordered_by_time_and_id
        and _FIXED_WIDTH_TYPES.issuperset(non_key_types.values())
    ):
        return get_first_rows(matches, ordering)
    # Structs force a sort aggregate. Fixed-width types allow a hash aggregate, one buffer per key.
    with_sort_key = matches.withColumn("_position", _build_sort_key(*ordering.by))
    first_values = (min_by(name, "_position").alias(name) for name in non_key_types)
    return with_sort_key.groupBy(*ordering.keys).agg(*first_values).select(*df.columns)


def _build_sort_key(time_col: str, id_col: str) -> Column:
    """Encode (time, ID) as a single decimal sort key, with nulls last.

    Order is preserved for timestamps within 100,000 years of today.
    """
    clamped_micros = least(
        greatest(unix_micros(time_col), lit(-_MAX_TIME_MICROS)), lit(_MAX_TIME_MICROS)
    )
    time_part = (
        when(isnull(time_col), _MAX_TIME_MICROS + 1)
        .otherwise(clamped_micros)
        .cast("decimal(19,0)")
    )
    id_part = coalesce(col(id_col).cast("decimal(19,0)"), lit(Decimal(2**63)))
    return time_part * lit(Decimal(2**64 + 1)) + id_part


def _select_row_per_group(
    df: DataFrame, ordering: Ordering, agg_fn: Callable
) -> DataFrame:
    non_key_cols = [name for name in df.columns if name not in ordering.keys]
    if not non_key_cols:
        return df.distinct()
    selected_row = agg_fn(struct(*non_key_cols), ordering.position()).alias("_picked")
    columns = [
        f"_picked.{name}" if name in non_key_cols else name for name in df.columns
    ]
    return df.groupBy(*ordering.keys).agg(selected_row).select(*columns)
