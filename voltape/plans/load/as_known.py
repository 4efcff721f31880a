"""Point-in-time load forecast error, computed without look-ahead bias from later revisions."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    max_by,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from voltape.catalog import job
from voltape.functions.columns import all_not_null
from voltape.functions.forecasts import percent_error
from voltape.functions.times import HOUR, floor_time, to_micros, shift_time
from voltape.names import GRID, INSERTED, PERIOD, VALUE
from voltape.operators.revisions import get_latest_revisions
from voltape.operators.timeline import (
    OPEN_ENDED,
    SINCE_SNAPSHOT,
    UNTIL_SNAPSHOT,
    SnapshotSchedule,
    expand_to_change_points,
    with_valid_until,
)
from voltape.plans.load.error import (
    LOAD_SERIES,
    SIDE,
    SIDES,
    union_load_revisions,
    value_for_side,
    read_load,
    with_correction,
)

DEADLINE = timedelta(hours=2)
# Errors are forward-filled only from hours that start at most this long before the delivery.
HORIZON = timedelta(hours=26)

_HOUR_KEY = [GRID, "hour"]
_QUARTER_KEY = [*_HOUR_KEY, PERIOD, SIDE]


def snapshot_before_deadline(deadline: timedelta) -> SnapshotSchedule:
    """Schedule one snapshot per delivery, covering rows inserted strictly before the deadline."""
    return SnapshotSchedule(lead=deadline + timedelta.resolution)


def build_hourly_snapshots(
    revisions: DataFrame, schedule: SnapshotSchedule, horizon: timedelta = HORIZON
) -> DataFrame:
    """Return each delivery's snapshots of every ``hour`` within the horizon, including its own.

    Each row holds the hour's mean ``actual`` and ``forecast`` and their ``pct_delta``, valid from
    ``SINCE_SNAPSHOT`` until ``UNTIL_SNAPSHOT`` (zero-based per delivery). Means are computed once
    per change, before being expanded to deliveries.
    """
    return _expand_to_deliveries(
        _build_hourly_versions(revisions, schedule, horizon), schedule, horizon
    )


def build_error_timeline(
    revisions: DataFrame, schedule: SnapshotSchedule, horizon: timedelta = HORIZON
) -> DataFrame:
    """Return one row per change in each grid-hour's projected error, valid from ``SINCE_SNAPSHOT``.

    ``source_hour`` is the hour whose error was forward-filled. An hour's rows start at the first
    snapshot that includes a revision of the hour itself.
    """
    # An hour's error is superseded once a later hour has a final, non-null error.
    final_since = when(
        all_not_null("pct_delta") & (col(UNTIL_SNAPSHOT) == OPEN_ENDED),
        col(SINCE_SNAPSHOT),
    )
    latest_first = Window.partitionBy(GRID).orderBy(unix_micros("hour").desc())
    superseded_at = F.min(final_since).over(
        latest_first.rangeBetween(Window.unboundedPreceding, -1)
    )
    versions = _build_hourly_versions(revisions, schedule, horizon).withColumn(
        "overtaken", superseded_at
    )
    is_fill_candidate = schedule.first_at(PERIOD) < coalesce(
        "overtaken", lit(OPEN_ENDED)
    )
    snapshots = _expand_to_deliveries(versions, schedule, horizon).filter(
        is_fill_candidate
    )
    return _project_snapshot_errors(snapshots.repartition(GRID, PERIOD), schedule)


def compute_error_within_lookback(
    revisions: DataFrame,
    delivery: Column,
    schedule: SnapshotSchedule,
    lookback: timedelta,
) -> DataFrame:
    """Like ``build_error_timeline``, for one literal delivery hour with a sliding lookback window."""
    expiry_snapshot = schedule.missed(
        shift_time(PERIOD, lookback + timedelta.resolution), delivery
    )
    lookback_start = shift_time(schedule.time_of(0, delivery), -lookback)
    visible_revisions = (
        revisions.filter(
            (col(PERIOD) >= lookback_start) & (col(PERIOD) < shift_time(delivery, HOUR))
        )
        .filter(all_not_null(INSERTED))
        .withColumns(
            {
                "hour": floor_time(PERIOD, HOUR),
                SINCE_SNAPSHOT: schedule.missed(INSERTED, delivery),
            }
        )
        .filter(col(SINCE_SNAPSHOT) < expiry_snapshot)
    )
    # Emit a null-valued tombstone revision when a period leaves the lookback window.
    tombstones = visible_revisions.withColumns(
        {SINCE_SNAPSHOT: expiry_snapshot, VALUE: lit(None)}
    )
    versions = visible_revisions.unionByName(tombstones).filter(
        col(SINCE_SNAPSHOT) < schedule.count
    )
    return _project_snapshot_errors(
        _compute_versioned_means(versions).withColumn(PERIOD, delivery), schedule
    )


def compute_error_at_deadline(
    forecast: DataFrame,
    actual: DataFrame,
    series: Mapping[str, object] = LOAD_SERIES,
    deadline: timedelta = DEADLINE,
) -> DataFrame:
    """Compute each grid-hour's projected error from the rows inserted before its deadline."""
    revisions = union_load_revisions(forecast, actual, series)
    return build_error_timeline(revisions, snapshot_before_deadline(deadline)).drop(
        SINCE_SNAPSHOT
    )


@job
def load_error_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hour's projected load error as of the trading deadline."""
    return compute_error_at_deadline(*read_load(spark, data_dir))


def _build_hourly_versions(
    revisions: DataFrame, schedule: SnapshotSchedule, horizon: timedelta
) -> DataFrame:
    """Version each hour's means by snapshot, up to the last snapshot that any delivery needs."""
    visible_revisions = (
        revisions.filter(all_not_null(INSERTED))
        .withColumn("hour", floor_time(PERIOD, HOUR))
        .withColumn(
            SINCE_SNAPSHOT,
            greatest(schedule.first_to_see(INSERTED), schedule.first_at("hour")),
        )
        .filter(
            col(SINCE_SNAPSHOT)
            < schedule.first_at(shift_time("hour", horizon)) + schedule.count
        )
    )
    return _compute_versioned_means(visible_revisions)


def _expand_to_deliveries(
    versions: DataFrame, schedule: SnapshotSchedule, horizon: timedelta
) -> DataFrame:
    """Explode each hourly version to the deliveries within the horizon whose snapshots include it."""
    hours_ahead = explode(sequence(lit(0), lit(horizon // HOUR)))
    delivery = timestamp_micros(
        unix_micros("hour") + col("hours_ahead") * to_micros(HOUR)
    )
    first_snapshot = schedule.first_at(PERIOD)
    return (
        versions.withColumn("hours_ahead", hours_ahead)
        .withColumn(PERIOD, delivery)
        .withColumn(
            SINCE_SNAPSHOT, greatest(col(SINCE_SNAPSHOT) - first_snapshot, lit(0))
        )
        .withColumn(UNTIL_SNAPSHOT, col(UNTIL_SNAPSHOT) - first_snapshot)
        .filter((col(SINCE_SNAPSHOT) < schedule.count) & (col(UNTIL_SNAPSHOT) > 0))
    )


def _compute_versioned_means(revisions: DataFrame) -> DataFrame:
    versions = get_latest_revisions(
        revisions, [*_QUARTER_KEY, SINCE_SNAPSHOT]
    ).repartition(*_HOUR_KEY)
    means = (
        expand_to_change_points(with_valid_until(versions, _QUARTER_KEY), _HOUR_KEY)
        .groupBy(*_HOUR_KEY, SINCE_SNAPSHOT)
        .agg(*(avg(value_for_side(side)).alias(side) for side in SIDES))
    )
    return with_valid_until(means, _HOUR_KEY).withColumn(
        "pct_delta", percent_error("forecast", "actual")
    )


def _project_snapshot_errors(
    snapshots: DataFrame, schedule: SnapshotSchedule
) -> DataFrame:
    if schedule.count > 1:
        snapshots = expand_to_change_points(snapshots, [GRID, PERIOD])
    is_delivery_hour = col("hour") == col(PERIOD)
    measured_hour = when(all_not_null("pct_delta"), col("hour"))
    projected = snapshots.groupBy(GRID, PERIOD, SINCE_SNAPSHOT).agg(
        bool_or(is_delivery_hour).alias("is_known"),
        F.max(when(is_delivery_hour, col("forecast"))).alias("forecast"),
        F.max(measured_hour).alias("source_hour"),
        max_by("pct_delta", measured_hour).alias("pct_delta_filled"),
    )
    return with_correction(projected.filter("is_known").drop("is_known"))
