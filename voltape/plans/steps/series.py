"""Step jobs that derive hourly spot prices and load forecast errors from series revisions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from voltape.catalog import job
from voltape.functions.columns import all_not_null
from voltape.functions.forecasts import percent_error
from voltape.functions.times import HOUR, within_lookback
from voltape.names import DELIVERY, GRID, PERIOD
from voltape.operators import revisions, running
from voltape.operators.groups import Ordering
from voltape.plans.load.error import SIDES, compute_forecast_error, read_load
from voltape.plans.load.series import (
    SERIES_KEY,
    SERIES_PERIOD_KEY,
    clean_revisions,
    union_forecast_and_actual,
    pivot_latest_values,
)
from voltape.plans.signal.poll import DEFAULT_POLL
from voltape.plans.spot.hourly import select_spot_revisions
from voltape.plans.steps.trades import HOURS_PER_YEAR
from voltape.sources.tables import read_table

SERIES_ORDER = Ordering(SERIES_KEY, [PERIOD])


@job
def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all revisions of the public day-ahead price."""
    return select_spot_revisions(read_table(spark, data_dir, "day_ahead"))


@job
def lookback_filter(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_POLL,
    total_hours: int = HOURS_PER_YEAR,
) -> DataFrame:
    """Return auction results for all periods from ``total_hours`` before ``as_of`` onward."""
    in_lookback = within_lookback(PERIOD, as_of, total_hours * HOUR)
    return read_table(spark, data_dir, "day_ahead").filter(in_lookback)


@job
def latest_revision_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spot price inputs: the latest day-ahead revisions per delivery, including ties."""
    return revisions.get_latest_revisions_with_ties(
        select_series(spark, data_dir), DELIVERY
    )


@job
def latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single latest forecast for each load series and period."""
    forecasts = clean_revisions(read_table(spark, data_dir, "load_forecast"))
    return revisions.get_latest_revisions(forecasts, SERIES_PERIOD_KEY)


@job
def tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union forecasts and meter readings, tagging each row with its source."""
    return union_forecast_and_actual(*read_load(spark, data_dir))


@job
def pivot_actual_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest actual and forecast into two columns per load series and period."""
    return pivot_latest_values(tagged_union(spark, data_dir)).select(
        *SERIES_PERIOD_KEY, *SIDES
    )


@job
def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the actuals and forecasts of each load series to hourly means."""
    return revisions.resample(
        pivot_actual_forecast(spark, data_dir), SERIES_KEY, SIDES, HOUR
    )


@job
def forecast_pct_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly forecast error per load series as a percentage of the actual."""
    hourly = resample_hourly(spark, data_dir)
    return hourly.withColumn("pct_delta", percent_error("forecast", "actual"))


@job
def running_observation_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a running count of non-null hourly errors per load series."""
    observation_count = running.total(all_not_null("pct_delta").cast("bigint"))
    hourly_errors = forecast_pct_error(spark, data_dir)
    return running.with_running_columns(
        hourly_errors, SERIES_ORDER, {"n_measured": observation_count}
    )


@job
def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing hourly errors within each load series."""
    filled_columns = {"pct_delta_filled": running.last_known("pct_delta")}
    return running.with_running_columns(
        forecast_pct_error(spark, data_dir), SERIES_ORDER, filled_columns
    )


@job
def bias_corrected_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each grid's forecast by its last known error and flag forward-filled errors."""
    forecast_columns = ["forecast", "estimated_actual", "forecasted_delta"]
    errors = compute_forecast_error(*read_load(spark, data_dir))
    is_forward_filled = isnull("pct_delta") & all_not_null("pct_delta_filled")
    return errors.select(
        GRID, PERIOD, *forecast_columns, is_forward_filled.alias("is_carried")
    )
