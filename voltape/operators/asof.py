"""As-of join: match each row to the latest row of another table at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from voltape.operators.groups import Ordering
from voltape.operators.running import last_known, with_running_columns


def asof_join(
    df: DataFrame,
    time_col: str,
    quotes_df: DataFrame,
    ordering: Ordering,
    value_cols: Sequence[str],
    sized_by: DataFrame | None = None,
    stored: bool = False,
) -> DataFrame:
    """Add ``quote``, a struct of ``value_cols`` from the group's latest quote as of each row.

    ``ordering`` gives the join keys and the sort order of the quotes, timestamp first. ``quote`` is
    null if there is no quote at or before the row's ``time_col``. The tables are unioned and
    sorted, which avoids a many-to-many join. See ``split_groups`` for ``sized_by`` and ``stored``.
    """
    quote_time_col, *tie_breakers = ordering.by
    tie_cols = {f"_tie_{name}": col(name) for name in tie_breakers}
    right_df = quotes_df.filter(col(quote_time_col).isNotNull()).select(
        *ordering.keys,
        col(quote_time_col).alias("_time"),
        lit(False).alias("_is_probe"),
        *(column.alias(name) for name, column in tie_cols.items()),
        struct(*value_cols).alias("quote"),
    )
    left_df = df.withColumns({"_time": col(time_col), "_is_probe": lit(True)})
    union_df = left_df.unionByName(right_df, allowMissingColumns=True)
    union_order = Ordering(ordering.keys, ["_time", "_is_probe", *tie_cols])
    filled_df = with_running_columns(
        union_df, union_order, {"quote": last_known("quote")}, sized_by, stored
    )
    quote = when(col(time_col).isNotNull(), col("quote"))
    return filled_df.filter("_is_probe").select(*df.columns, quote.alias("quote"))
