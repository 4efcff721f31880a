"""Hourly load forecast error, forward-filled to hours that have no meter readings yet."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, last, when

from voltape.catalog import job
from voltape.functions.columns import all_not_null, has_labels, require_columns
from voltape.functions.forecasts import corrected_forecast, percent_error
from voltape.functions.numbers import finite_or_null
from voltape.functions.times import HOUR
from voltape.names import AREA, GRID, INSERTED, PERIOD, VALUE
from voltape.operators.groups import repartition_by_row_count
from voltape.operators.revisions import (
    get_latest_revisions,
    resample,
    union_with_source,
)
from voltape.sources.tables import read_tables

# Labels that identify the grid operator's net load series.
LOAD_SERIES = {"data_provider": "GRID_OPERATOR", "value_type": "LOAD_NET"}

SIDE = "side"
SIDES = ["actual", "forecast"]
MEASURES = [
    *SIDES,
    "pct_delta",
    "pct_delta_filled",
    "estimated_actual",
    "forecasted_delta",
]


def read_load(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the forecast and actual load tables."""
    return read_tables(spark, data_dir, "load_forecast", "load_actual")


def union_load_revisions(
    forecast: DataFrame, actual: DataFrame, series: Mapping[str, object] = LOAD_SERIES
) -> DataFrame:
    """Union one series' revisions from both tables, tagged by ``SIDE``; non-finite values become null."""
    dfs_by_side = {"forecast": forecast, "actual": actual}
    revision_cols = [GRID, PERIOD, INSERTED, "revision_id"]
    for side, df in dfs_by_side.items():
        require_columns(df, [*revision_cols, VALUE, *series], f"load_{side}")
        filtered = df.filter(has_labels(series) & all_not_null(GRID, PERIOD))
        dfs_by_side[side] = filtered.select(
            *revision_cols, finite_or_null(VALUE).alias(VALUE)
        )
    return union_with_source(dfs_by_side, SIDE)


def value_for_side(side: str, column: str = VALUE) -> Column:
    """Return ``column`` where ``SIDE`` equals ``side``, and null otherwise."""
    return when(col(SIDE) == side, col(column))


def aggregate_hourly_load(revisions: DataFrame) -> DataFrame:
    """Average the latest ``actual`` and ``forecast`` from ``union_load_revisions`` per grid and hour."""
    latest = get_latest_revisions(revisions, [GRID, PERIOD, SIDE])
    by_side = latest.withColumns({side: value_for_side(side) for side in SIDES})
    return resample(by_side, [GRID], SIDES, HOUR)


def project_errors(hourly_load: DataFrame) -> DataFrame:
    """Add each hour's error, the grid's forward-filled error, and the corrected forecast.

    Each grid has only one row per hour (8,760 a year), so a window partitioned by grid is safe.
    """
    fill_window = (
        Window.partitionBy(GRID)
        .orderBy(PERIOD)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    errors = hourly_load.withColumn("pct_delta", percent_error("forecast", "actual"))
    filled = errors.withColumn(
        "pct_delta_filled", last("pct_delta", True).over(fill_window)
    )
    return with_correction(filled)


def with_correction(hourly_errors: DataFrame) -> DataFrame:
    """Add ``estimated_actual`` and ``forecasted_delta``, which is negative if under-forecast."""
    estimate = corrected_forecast("forecast", "pct_delta_filled")
    return hourly_errors.withColumns(
        {"estimated_actual": estimate, "forecasted_delta": col("forecast") - estimate}
    )


def compute_forecast_error(
    forecast: DataFrame, actual: DataFrame, series: Mapping[str, object] = LOAD_SERIES
) -> DataFrame:
    """Compute the six ``MEASURES`` per grid and hour from the latest revisions."""
    revisions = union_load_revisions(forecast, actual, series)
    repartitioned = repartition_by_row_count(
        revisions, [GRID, PERIOD, SIDE], forecast.count() + actual.count()
    )
    return project_errors(aggregate_hourly_load(repartitioned))


def map_grids_to_areas(per_grid: DataFrame, areas: DataFrame) -> DataFrame:
    """Join each grid's rows to the price areas it serves and drop the grid column."""
    require_columns(areas, [AREA, GRID], "dim_power_price_area")
    return per_grid.join(areas.select(AREA, GRID), GRID).drop(GRID)


@job
def load_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grid's hourly forecast error, forward-filled to unmetered hours."""
    return compute_forecast_error(*read_load(spark, data_dir))
