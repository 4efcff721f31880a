"""Find the best root-to-leaf paths in reply trees, using pointer-doubling self-joins.

Pointer doubling computes each message's ancestors at distances 1, 2, 4, ... and the length and
score of its path from the root. Leaves are then ranked, and only the selected ones are expanded
into paths using the same pointers. The number of iterations is log2 of the maximum thread depth.
All joins are keyed by message and exclude the text, so even a huge tree spreads across all tasks.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    inline,
    isnull,
    lit,
    nanvl,
    row_number,
    struct,
    when,
)

from voltape.workspace.scratch import materialize


def best_paths(messages: DataFrame, n_branches: int = 1) -> DataFrame:
    """Return one row per message on each of a conversation's top ``n_branches`` paths.

    ``messages`` has conv_id, message_id, parent_id and score, and must be unique on (conv_id,
    message_id). The result has conv_id, message_id, ``branch`` (1 is the best),
    ``branch_score`` and ``position`` (1 is the root).

    A branch's score is the mean of its message scores, treating null and NaN as 0. Ties are broken
    by longest branch, then lowest leaf id. A message whose parent is null or missing is a root.
    Messages in a cycle, and their descendants, have no root and are excluded.
    """
    levels = _build_ancestor_levels(messages)
    resolved = _union_all(level.filter(isnull("ancestor")) for level in levels)
    parents = levels[0].select(col("ancestor").alias("node")).distinct()
    leaves = resolved.join(parents, "node", "left_anti").select(
        "node",
        col("depth").alias("position"),
        (col("total") / col("depth")).alias("branch_score"),
    )
    rank_window = Window.partitionBy("node.conv_id").orderBy(
        desc(F.round("branch_score", 9)), desc("position"), "node"
    )
    paths = leaves.withColumn("branch", row_number().over(rank_window))
    paths = paths.filter(col("branch") <= n_branches)
    for level_index, level in reversed(list(enumerate(levels[:-1]))):
        paths = _add_ancestors(paths, level, 2**level_index)
    return materialize(paths.select("node.*", "branch", "branch_score", "position"))


def _build_ancestor_levels(messages: DataFrame) -> list[DataFrame]:
    """Build ancestor tables: level k maps messages deeper than 2^(k-1) to their 2^k-th ancestor.

    ``depth`` and ``total`` cover the path below that ancestor, or the full path if it is null.
    """
    message_keys = messages.select(_node_key("message_id").alias("ancestor"))
    replies = messages.select(
        _node_key("message_id").alias("node"),
        when(col("parent_id").isNotNull(), _node_key("parent_id")).alias("parent"),
        lit(1).cast("long").alias("depth"),
        coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0)).alias("total"),
    )
    # Join roots on their own key to avoid skew: null parents would all shuffle to one task.
    base_level = replies.join(
        message_keys, coalesce("parent", "node") == col("ancestor"), "left"
    )
    base_level = base_level.withColumn(
        "ancestor", when(col("parent").isNotNull(), col("ancestor"))
    )
    levels = [materialize(base_level.drop("parent"))]
    while _needs_next_level(levels[-1]):
        resolved = (level.filter(isnull("ancestor")) for level in levels[:-1])
        ancestor_lookup = _union_all([*resolved, levels[-1]]).select(
            col("node").alias("ancestor"),
            struct("ancestor", "depth", "total").alias("above"),
        )
        next_level = (
            levels[-1]
            .join(ancestor_lookup, "ancestor")
            .select(
                "node",
                "above.ancestor",
                (col("depth") + col("above.depth")).alias("depth"),
                (col("total") + col("above.total")).alias("total"),
            )
        )
        levels.append(materialize(next_level))
    return levels


def _needs_next_level(level: DataFrame) -> bool:
    """Return whether some, but not all, messages in this level have reached their root.

    If none reached a root in this iteration, the remaining ones never will.
    """
    n_messages, n_unresolved = level.agg(count("*"), count("ancestor")).first()
    return 0 < n_unresolved < n_messages


def _add_ancestors(paths: DataFrame, level: DataFrame, distance: int) -> DataFrame:
    pointers = level.select("node", "ancestor").filter(col("ancestor").isNotNull())
    current = struct("node", "position")
    ancestor = struct(
        col("ancestor").alias("node"), (col("position") - distance).alias("position")
    )
    nodes = when(isnull("ancestor"), array(current)).otherwise(array(current, ancestor))
    return paths.join(pointers, "node", "left").select(
        "branch", "branch_score", inline(nodes)
    )


def _node_key(id_column: str) -> Column:
    return struct("conv_id", col(id_column).alias("message_id"))


def _union_all(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)
