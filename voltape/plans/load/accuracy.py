"""Load forecast accuracy, and the effect of bias correction using the last observed error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, sqrt

from voltape.catalog import job
from voltape.functions.columns import all_not_null, has_labels
from voltape.functions.numbers import finite_or_null
from voltape.functions.times import HOUR, micros_between, floor_steps
from voltape.names import GRID, INSERTED, PERIOD, VALUE
from voltape.operators.groups import join_groups
from voltape.operators.revisions import get_latest_revisions
from voltape.plans.load.as_known import compute_error_at_deadline
from voltape.plans.load.error import (
    LOAD_SERIES,
    aggregate_hourly_load,
    union_load_revisions,
    read_load,
)
from voltape.plans.load.series import clean_revisions
from voltape.plans.signal.strategy import DEFAULT_STRATEGY, Strategy


def compute_accuracy_by_horizon(forecast: DataFrame, actual: DataFrame) -> DataFrame:
    """Compute error metrics for all net-load forecasts by grid, provider and whole-hour horizon."""
    forecast_keys = [GRID, "data_provider", PERIOD, "datetime_forecast"]
    net_load = forecast.filter(col("value_type") == LOAD_SERIES["value_type"])
    forecast_revisions = net_load.filter(all_not_null(*forecast_keys)).select(
        *forecast_keys, INSERTED, "revision_id", finite_or_null(VALUE).alias("forecast")
    )
    latest_actuals = get_latest_revisions(
        clean_revisions(actual).filter(has_labels(LOAD_SERIES)), [GRID, PERIOD]
    )
    ground_truth = latest_actuals.filter(col(VALUE) > 0).select(
        GRID, PERIOD, col(VALUE).alias("truth")
    )
    latest_forecasts = get_latest_revisions(forecast_revisions, forecast_keys).filter(
        all_not_null("forecast")
    )
    horizon = floor_steps(micros_between("datetime_forecast", PERIOD), HOUR)
    error = col("forecast") - col("truth")
    return (
        join_groups(latest_forecasts, ground_truth, [GRID, PERIOD])
        .groupBy(GRID, "data_provider", horizon.alias("horizon_hours"))
        .agg(
            count("*").alias("n_forecasts"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
            avg(100 * F.abs(error) / col("truth")).alias("mape"),
        )
    )


def evaluate_forecast_correction(
    forecast: DataFrame, actual: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Compare raw and corrected forecasts as of the deadline with final actuals, per grid."""
    deadline_forecasts = compute_error_at_deadline(
        forecast, actual, strategy.load_series, strategy.closes
    )
    final_actuals = aggregate_hourly_load(
        union_load_revisions(forecast, actual, strategy.load_series)
    ).drop("forecast")
    error = col("forecast") - col("actual")
    is_gate_open = strategy.opens_gate("forecasted_delta")
    is_under_forecast = strategy.opens_gate(error)
    return (
        deadline_forecasts.filter(all_not_null("estimated_actual"))
        .join(final_actuals.filter(col("actual") > 0), [GRID, PERIOD])
        .groupBy(GRID)
        .agg(
            count("*").alias("n_hours"),
            avg(F.abs(error)).alias("raw_mae"),
            avg(F.abs(col("estimated_actual") - col("actual"))).alias("corrected_mae"),
            count_if(is_gate_open).alias("n_gate_open"),
            count_if(is_under_forecast).alias("n_under_forecast"),
            count_if(is_gate_open & is_under_forecast).alias("n_hits"),
        )
    )


@job
def forecast_accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute load forecast accuracy by grid, provider and forecast horizon."""
    return compute_accuracy_by_horizon(*read_load(spark, data_dir))


@job
def bias_correction_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate last-error bias correction against the raw forecast, and the gate's hit rate."""
    return evaluate_forecast_correction(*read_load(spark, data_dir))
