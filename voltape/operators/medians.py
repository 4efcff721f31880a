"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from voltape.operators.groups import Ordering, join_groups
from voltape.operators.running import total, with_running_columns


def exact_median(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute ``median`` and ``n_values`` per key from a histogram of non-null values.

    With an even number of values the median is the mean of the middle two. It is found by rank,
    because Spark's exact percentile buffers a group's distinct values in one task's memory.
    """
    group_sizes = histogram.groupBy(*keys).agg(F.sum(count_col).alias("n_values"))
    ranked = with_running_columns(
        histogram, Ordering(keys, [value_col]), {"_last_rank": total(count_col)}
    )
    last_rank = col("_last_rank")
    n_values = col("n_values")
    covers_median_rank = (2 * last_rank >= n_values) & (
        2 * (last_rank - col(count_col)) <= n_values
    )
    return (
        join_groups(ranked, group_sizes, keys)
        .filter(covers_median_rank)
        .groupBy(*keys, "n_values")
        .agg(avg(value_col).alias("median"))
    )
