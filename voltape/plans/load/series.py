"""Period-level load series: latest values, gaps, revision history and lookback windows."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from voltape.catalog import job
from voltape.functions.columns import all_not_null, has_labels
from voltape.functions.numbers import finite_or_null
from voltape.functions.times import (
    MARKET_TIMEZONE,
    MINUTE,
    QUARTER_HOUR,
    floor_time,
    timestamp_literal,
    local_cutoff,
    to_micros,
    micros_between,
    shift_time,
    to_local_time,
    floor_steps,
    within_lookback,
)
from voltape.names import GRID, INSERTED, PERIOD, VALUE
from voltape.operators import running
from voltape.operators.groups import Ordering
from voltape.operators.revisions import get_latest_revisions, union_with_source
from voltape.operators.running import with_running_columns
from voltape.plans.load.error import LOAD_SERIES, SIDE, SIDES, value_for_side, read_load
from voltape.sources.tables import read_table

SERIES_KEY = [GRID, "data_provider", "value_type"]
SERIES_PERIOD_KEY = [*SERIES_KEY, PERIOD]

# The afternoon after DST ends, when wall-clock and elapsed-time lookbacks differ.
AFTER_CLOCK_CHANGE = datetime(2025, 10, 26, 14, 50, tzinfo=UTC)


def clean_revisions(load: DataFrame) -> DataFrame:
    """Drop revisions with a null series key or period, and replace non-finite values with null."""
    valid_revisions = load.filter(all_not_null(*SERIES_PERIOD_KEY))
    return valid_revisions.select(
        "revision_id", *SERIES_PERIOD_KEY, INSERTED, finite_or_null(VALUE).alias(VALUE)
    )


def union_forecast_and_actual(forecast: DataFrame, actual: DataFrame) -> DataFrame:
    """Union the cleaned revisions of both tables, tagged by ``SIDE``."""
    return union_with_source(
        {"forecast": clean_revisions(forecast), "actual": clean_revisions(actual)}, SIDE
    )


def pivot_latest_values(revisions: DataFrame) -> DataFrame:
    """Pivot revisions to the latest ``actual`` and ``forecast`` per series and period.

    Expects the output of ``union_forecast_and_actual``.
    """
    latest = get_latest_revisions(revisions, [*SERIES_PERIOD_KEY, SIDE])
    return latest.groupBy(*SERIES_PERIOD_KEY).agg(
        *(F.max(value_for_side(side)).alias(side) for side in SIDES),
        *(
            F.max(value_for_side(side, "revision_id")).alias(f"{side}_revision_id")
            for side in SIDES
        ),
    )


def forward_fill_actuals(revisions: DataFrame) -> DataFrame:
    """Forward-fill each series' actuals and add the age of the last observation."""
    has_actual = all_not_null("actual")
    filled = with_running_columns(
        pivot_latest_values(revisions).select(*SERIES_PERIOD_KEY, "actual"),
        Ordering(SERIES_KEY, [PERIOD]),
        {
            "observation_count": running.total(has_actual.cast("bigint")),
            "actual_filled": running.last_known("actual"),
            "observed_at": running.last_known(when(has_actual, col(PERIOD))),
        },
        sized_by=revisions,
    )
    age = micros_between("observed_at", PERIOD) / to_micros(MINUTE)
    return filled.withColumn("age_minutes", age).drop("observed_at")


def build_revision_history(load: DataFrame) -> DataFrame:
    """Return each timestamped revision with its validity interval (SCD Type 2) and value change."""
    timestamped = clean_revisions(load).filter(all_not_null(INSERTED))
    versions = with_running_columns(
        get_latest_revisions(timestamped, [*SERIES_PERIOD_KEY, INSERTED]),
        Ordering(SERIES_PERIOD_KEY, [INSERTED]),
        {
            "version": running.row_number(),
            "valid_to": running.lead(INSERTED),
            "value_before": running.lag(VALUE),
        },
        sized_by=timestamped,
    )
    return versions.select(
        "revision_id",
        *SERIES_PERIOD_KEY,
        "version",
        col(INSERTED).alias("valid_from"),
        "valid_to",
        VALUE,
        (col(VALUE) - col("value_before")).alias("value_change"),
    )


def find_metering_gaps(actual: DataFrame) -> DataFrame:
    """Find runs of missing quarter-hours between consecutive readings of each grid.

    Readings are deduplicated to one row per grid and quarter-hour, which bounds the window size.
    """
    readings = clean_revisions(actual).filter(
        has_labels(LOAD_SERIES) & all_not_null(VALUE)
    )
    metered_periods = readings.select(
        GRID, floor_time(PERIOD, QUARTER_HOUR).alias("gap_end")
    ).distinct()
    previous_period = lag("gap_end").over(Window.partitionBy(GRID).orderBy("gap_end"))
    return (
        metered_periods.select(
            GRID,
            shift_time(previous_period, QUARTER_HOUR).alias("gap_start"),
            "gap_end",
        )
        .withColumn(
            "n_missing",
            floor_steps(micros_between("gap_start", "gap_end"), QUARTER_HOUR),
        )
        .filter(col("n_missing") > 0)
    )


def compare_lookbacks(
    load: DataFrame, as_of: datetime, zone: str, lookback: timedelta
) -> DataFrame:
    """Flag whether each grid's periods fall in the wall-clock and elapsed-time lookback windows."""
    local_begin = to_local_time(PERIOD, zone)
    cutoff = local_cutoff(timestamp_literal(as_of), zone, lookback)
    periods = load.filter(all_not_null(GRID, PERIOD)).select(GRID, PERIOD).distinct()
    return periods.withColumns(
        {
            "local_begin": local_begin,
            "local_cutoff": cutoff,
            "in_local_window": local_begin >= cutoff,
            "in_elapsed_window": within_lookback(PERIOD, as_of, lookback),
        }
    )


@job
def load_actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest actual and forecast for every load series and period."""
    return pivot_latest_values(union_forecast_and_actual(*read_load(spark, data_dir)))


@job
def load_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill metering gaps in every load series and report the age of the last reading."""
    return forward_fill_actuals(union_forecast_and_actual(*read_load(spark, data_dir)))


@job
def forecast_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval of each load forecast revision."""
    return build_revision_history(read_table(spark, data_dir, "load_forecast"))


@job
def load_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in meter readings, during which the signal uses a stale error."""
    return find_metering_gaps(read_table(spark, data_dir, "load_actual"))


@job
def local_time_lookback(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AFTER_CLOCK_CHANGE,
    zone: str = MARKET_TIMEZONE,
    lookback: timedelta = timedelta(hours=14),
) -> DataFrame:
    """Compare a lookback window in local wall-clock time with the same window in elapsed time."""
    return compare_lookbacks(
        read_table(spark, data_dir, "load_forecast"), as_of, zone, lookback
    )
