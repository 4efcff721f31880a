"""Cast batch columns to their storage types.

Casting must precede any comparison: a 64-bit 0.1 never equals a stored 32-bit 0.1.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from voltape.functions.parsing import cast_columns
from voltape.names import VALUE
from voltape.sources.schemas import DECIMAL, FLOAT, TEXT, TIME

# Fact tables that store values as 32-bit floats. All others use decimals.
SINGLE_PRECISION_FACTS = {
    "fact_power_flow_forecast",
    "fact_power_flow",
    "fact_day_ahead",
    "fact_production_forecast",
    "fact_production_actual",
    "fact_consumption_actual",
}

# Timestamp columns, in addition to any column whose name ends in _datetime.
TIME_COLUMNS = {"datetime", "datetime_begin", "datetime_end", "datetime_forecast"}


def infer_fact_types(
    batch_df: DataFrame,
    table_name: str,
    overrides: Mapping[str, DataType] | None = None,
) -> dict[str, DataType]:
    """Infer storage types from the column and table names. ``overrides`` take precedence."""
    is_single_precision = table_name.rpartition(".")[2] in SINGLE_PRECISION_FACTS
    time_cols = (
        name
        for name in batch_df.columns
        if name in TIME_COLUMNS or name.endswith("_datetime")
    )
    return {
        **dict.fromkeys(time_cols, TIME),
        **{name: TEXT for name in batch_df.columns if name.startswith("dim_")},
        "block_id": DECIMAL,
        VALUE: FLOAT if is_single_precision else DECIMAL,
        **(overrides or {}),
    }


def conform_batch(
    batch_df: DataFrame,
    table_name: str,
    overrides: Mapping[str, DataType] | None = None,
) -> DataFrame:
    """Cast a batch to the types from ``infer_fact_types``, leaving other columns unchanged."""
    return cast_columns(batch_df, infer_fact_types(batch_df, table_name, overrides))
