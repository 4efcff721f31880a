"""Skew handling: distribute a very large group, such as a scarcity hour's trades, across tasks.

Ordered operators first count the rows per group. Ordinary groups are shuffled by key as usual.
Skewed groups are split into contiguous chunks, which run in parallel and pass on only a summary.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voltape.functions.columns import all_of
from voltape.workspace.files import CONCURRENT_WRITER_SETTINGS, session_settings
from voltape.workspace.scratch import materialize

MAX_GROUP_ROWS_CONF = "spark.voltape.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000
TASK_ROWS_CONF = "spark.voltape.taskRows"
DEFAULT_TASK_ROWS = 400_000
CHUNK = "_piece"

_CHUNKS_PER_PARTITION = 4


@dataclass(frozen=True)
class Ordering:
    """Grouping keys, and the columns that sort each group in ascending order with nulls last.

    Null keys group together. Rows that tie on every sort column must be interchangeable.
    """

    keys: Sequence[str]
    by: Sequence[str]

    @property
    def columns(self) -> list[str]:
        return [*self.keys, *self.by]

    def sort_order(self) -> list[Column]:
        """Return the sort expressions within a group, for sorts and windows."""
        return [asc_nulls_last(name) for name in self.by]

    def position(self) -> Column:
        """Return a struct that compares like ``sort_order``, for ``min_by`` and ``max_by``."""
        return struct(*(field for name in self.by for field in (isnull(name), name)))


@dataclass(frozen=True)
class SkewedGroups:
    """The keys of groups that are too large for one task, and their total row count."""

    keys: DataFrame
    n_rows: int


@dataclass(frozen=True)
class GroupSplit:
    """The rows of ordinary groups and the chunks of skewed groups, with the row count of each."""

    ordinary: DataFrame
    n_ordinary: int
    pieces: DataFrame | None = None
    n_in_pieces: int = 0


def get_max_group_rows(spark: SparkSession, total_rows: int = 0) -> int:
    """Return the maximum number of rows a group may have before it is split across tasks.

    Unless the user has configured a limit, a group may also be as large as the average shuffle
    partition of a table with ``total_rows``, since its task would read that many rows anyway.
    """
    avg_rows = total_rows // get_shuffle_partitions(spark)
    return int(
        spark.conf.get(MAX_GROUP_ROWS_CONF, str(max(DEFAULT_MAX_GROUP_ROWS, avg_rows)))
    )


def join_groups(
    rows: DataFrame, groups_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to group-level data, using null-safe equality on the join keys.

    A plain equi-join reuses the partitioning of an aggregate before or after it, which prevents
    Spark from splitting a skewed partition. A null-safe join has its own shuffles, so adaptive
    query execution can always either broadcast ``groups_df`` or split the skewed key.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return rows.join(groups_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def hint_hash_join(build_df: DataFrame) -> DataFrame:
    """Hint a hash join on the side with few rows per key, so the other side is never sorted.

    Spark broadcasts this side up to the broadcast threshold. Above it, a sort-merge join would
    sort both sides, with all of a hot key's rows in one task. With a shuffle hash join, a task
    holds only its partition of ``build_df`` and streams the other side.
    """
    size_bytes = build_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    limit = (
        build_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return build_df if int(str(size_bytes)) <= limit else build_df.hint("shuffle_hash")


def find_changed_rows(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows that are new or changed relative to ``other_df``, which must be unique by key.

    The shuffle uses only the keys. A recomputed mean can differ in its last digit, so shuffling on
    values could send a row to a different partition when a task is retried.
    """
    row_struct = struct(*rows.columns)
    joined_df = join_groups(
        rows, other_df.select(*keys, row_struct.alias("_other")), keys, "left"
    )
    return joined_df.where(~row_struct.eqNullSafe(col("_other"))).drop("_other")


def apply_to_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply a function to each group, using all available tasks. Group sizes must be bounded."""
    # Spark passes timestamps in the session time zone, but accepts only UTC in the result.
    arrow_schema = to_arrow_schema(schema)
    groups = spread(rows, keys).groupBy(*keys)
    return groups.applyInArrow(lambda group: function(group).cast(arrow_schema), schema)


def spread(rows: DataFrame, keys: Sequence[str], n_rows: int = 0) -> DataFrame:
    """Repartition by key into the session's shuffle partitions, or more if ``n_rows`` requires.

    Chunks are assigned round-robin, since hashing would distribute them unevenly.
    """
    n_partitions = _estimate_partition_count(rows.sparkSession, n_rows)
    if CHUNK in keys:
        return rows.repartitionById(n_partitions, CHUNK)
    return rows.repartition(n_partitions, *keys)


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by key, scaling the number of partitions with ``n_rows``.

    Spark sizes tasks by compressed bytes, so one task could sort or hash millions of narrow rows.
    """
    n_tasks = estimate_task_count(rows.sparkSession, n_rows)
    return rows if n_tasks == 1 else rows.repartition(n_tasks, *keys)


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the tasks needed for ``n_rows``: either a single task or at least one per core."""
    n_tasks = math.ceil(n_rows / _get_rows_per_task(spark))
    return 1 if n_tasks <= 1 else max(n_tasks, spark.sparkContext.defaultParallelism)


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_CONF, str(DEFAULT_TASK_ROWS)))


def _estimate_partition_count(spark: SparkSession, n_rows: int) -> int:
    return max(get_shuffle_partitions(spark), estimate_task_count(spark, n_rows))


def find_skewed_groups(
    rows: DataFrame, keys: Sequence[str], held_in_memory: bool = False
) -> SkewedGroups | None:
    """Eagerly count rows per group and return the groups above the limit, or None if none are.

    The limit for groups that are ``held_in_memory`` doesn't scale with the table size.
    """
    return _profile_group_sizes(rows, keys, held_in_memory)[1]


def _profile_group_sizes(
    rows: DataFrame,
    keys: Sequence[str],
    held_in_memory: bool,
    hard_limit: float = math.inf,
) -> tuple[int, SkewedGroups | None]:
    """Return the number of rows in ordinary groups, and the skewed groups if there are any.

    A group above ``hard_limit`` counts as skewed regardless of the table size.
    """
    spark, size = rows.sparkSession, col("_size")
    sizes_df = rows.groupBy(*keys).agg(count("*").alias("_size"))
    # Collapse small groups into one null-key row, and persist the result to avoid a second scan.
    candidate_key = when(size > get_max_group_rows(spark), struct(*keys)).alias("_key")
    profile_df = (
        sizes_df.groupBy(candidate_key).agg(F.sum(size).alias("_size")).persist()
    )
    try:
        candidate_size = when(col("_key").isNotNull(), size)
        total_rows, max_size = profile_df.agg(
            F.sum(size), F.max(candidate_size)
        ).first()
        limit = min(
            get_max_group_rows(spark, 0 if held_in_memory else total_rows or 0),
            hard_limit,
        )
        if max_size is None or max_size <= limit:
            return total_rows or 0, None
        skewed_df = profile_df.where(candidate_size > limit)
        n_rows = skewed_df.agg(F.sum(size)).first()[0]
        return total_rows - n_rows, SkewedGroups(
            materialize(skewed_df.select("_key.*")), n_rows
        )
    finally:
        profile_df.unpersist()


def _assign_chunks(rows: DataFrame, ordering: Ordering, n_chunks: int) -> DataFrame:
    """Add ``CHUNK``, a chunk id that is non-decreasing in each group's sort order.

    Range partitioning balances the chunks even when rows cluster in time, and each row's position
    in the stored input breaks ties even between exact duplicates. The range bounds vary between
    runs, so the result is materialized before any downstream use.
    """
    indexed = rows.withColumn("_place", monotonically_increasing_id())
    chunked = indexed.repartitionByRange(
        n_chunks, *ordering.keys, *ordering.sort_order(), "_place"
    )
    return materialize(chunked.drop("_place").withColumn(CHUNK, spark_partition_id()))


def split_groups(
    rows: DataFrame,
    ordering: Ordering,
    sized_by: DataFrame | None = None,
    held_in_memory: bool = False,
    stored: bool = False,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the ordinary rows and the chunks from ``count_and_split``, without their counts."""
    split = count_and_split(rows, ordering, sized_by, held_in_memory, stored)
    return split.ordinary, split.pieces


def count_and_split(
    rows: DataFrame,
    ordering: Ordering,
    sized_by: DataFrame | None = None,
    held_in_memory: bool = False,
    stored: bool = False,
) -> GroupSplit:
    """Split the input into the rows of ordinary groups and the chunks of any skewed groups.

    With or without skew, the input is evaluated twice: once for the counts and once for its rows.
    ``sized_by`` is a cheaper table to count instead of ``rows``, with the same keys and groups of
    about the same size or larger. It never affects results. Streamed chunks may exceed the size
    limit once every task has a few; chunks that are ``held_in_memory`` never do.
    Rows that come from ``stored`` tables without a shuffle are re-read instead of materialized.
    """
    spark, keys = rows.sparkSession, ordering.keys
    sizing_df = rows if sized_by is None else sized_by
    hard_limit = max(get_max_group_rows(spark), _get_rows_per_task(spark))
    n_ordinary, skewed = _profile_group_sizes(
        sizing_df, keys, held_in_memory, hard_limit
    )

    def prepare_for_sort(df: DataFrame) -> DataFrame:
        return df if held_in_memory else repartition_by_row_count(df, keys, n_ordinary)

    if skewed is None:
        return GroupSplit(prepare_for_sort(rows), n_ordinary)
    joined_df = join_groups(
        rows, skewed.keys.withColumn("is_large", lit(True)), keys, "left"
    )
    flagged_df = joined_df.fillna(False, "is_large")
    if not stored:
        with session_settings(spark, CONCURRENT_WRITER_SETTINGS):
            flagged_df = materialize(flagged_df, partition_by=["is_large"])
    ordinary_df, skewed_df = (
        flagged_df.where(col("is_large") == flag) for flag in (False, True)
    )
    n_chunks = math.ceil(2 * skewed.n_rows / get_max_group_rows(spark))
    if not held_in_memory:
        n_chunks = min(
            n_chunks,
            _CHUNKS_PER_PARTITION * _estimate_partition_count(spark, skewed.n_rows),
        )
    chunks_df = _assign_chunks(skewed_df.drop("is_large"), ordering, n_chunks)
    return GroupSplit(
        prepare_for_sort(ordinary_df.drop("is_large")),
        n_ordinary,
        chunks_df,
        skewed.n_rows,
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
