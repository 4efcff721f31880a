"""Append-only series, in which a later insert supersedes earlier ones for the same key.

A null insert time marks a backfilled row, which is treated as the latest revision.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, every, lit, when

from voltape.functions.columns import require_columns
from voltape.functions.times import floor_time
from voltape.names import INSERTED, PERIOD
from voltape.operators.groups import Ordering, join_groups
from voltape.operators.picking import get_last_rows


def get_latest_revisions(
    df: DataFrame,
    keys: Sequence[str],
    tie_breaker: str = "revision_id",
    version_col: str = INSERTED,
) -> DataFrame:
    """Deduplicate to the latest row per key, breaking ties by the highest ``tie_breaker``."""
    ordering = Ordering(keys, [version_col, tie_breaker])
    require_columns(df, ordering.columns, "a table of revisions")
    return get_last_rows(df, ordering)


def get_latest_revisions_with_ties(
    df: DataFrame, keys: Sequence[str], version_col: str = INSERTED
) -> DataFrame:
    """Return all rows tied for the latest version of each key."""
    ordering = Ordering(keys, [version_col])
    require_columns(df, ordering.columns, "a table of revisions")
    latest_versions = df.groupBy(*keys).agg(
        _latest_version(version_col).alias(version_col)
    )
    return join_groups(df, latest_versions, ordering.columns, "left_semi")


def union_with_source(tables: Mapping[object, DataFrame], source_col: str) -> DataFrame:
    """Union the tables, recording the name of each row's source table in ``source_col``."""
    tagged_dfs = (df.withColumn(source_col, lit(name)) for name, df in tables.items())
    return reduce(DataFrame.unionByName, tagged_dfs)


def resample(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], interval: timedelta
) -> DataFrame:
    """Compute unweighted means per key and UTC interval, ignoring nulls per measure."""
    grouped = df.groupBy(*keys, floor_time(PERIOD, interval).alias(PERIOD))
    return grouped.agg(*(avg(name).alias(name) for name in measures))


def _latest_version(version_col: str) -> Column:
    return when(every(col(version_col).isNotNull()), F.max(version_col))
