"""Compute the spot price as the hourly mean of the latest quarter-hour day-ahead prices."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from voltape.catalog import job
from voltape.functions.columns import all_not_null, has_labels, require_columns
from voltape.functions.numbers import finite_or_null
from voltape.functions.times import HOUR, floor_time
from voltape.names import AREA, DELIVERY, INSERTED, PERIOD, VALUE
from voltape.operators.groups import Ordering, repartition_by_row_count
from voltape.operators.picking import get_last_rows
from voltape.operators.timeline import (
    SINCE_SNAPSHOT,
    SnapshotSchedule,
    expand_to_change_points,
    with_valid_until,
)
from voltape.sources.tables import read_table

# The labels that identify the public day-ahead price series in the auction results.
SPOT_SERIES = {
    "auction": "DA",
    "granularity": "15_MIN",
    "trading_venue": "MAIN_EXCHANGE",
    "value_unit": "EUR/MWh",
    "value_type": "price",
    "data_provider": "PUBLIC_FEED",
    "own_trade": False,
}


def select_spot_revisions(
    day_ahead: DataFrame, series: Mapping[str, object] = SPOT_SERIES
) -> DataFrame:
    """Return the revisions of one price series, replacing non-finite values with null."""
    require_columns(day_ahead, [*DELIVERY, VALUE, INSERTED, *series], "day_ahead")
    revisions = day_ahead.filter(has_labels(series) & all_not_null(*DELIVERY))
    return revisions.select(*DELIVERY, INSERTED, finite_or_null(VALUE).alias(VALUE))


def compute_latest_hourly_means(revisions: DataFrame) -> DataFrame:
    """Aggregate ``select_spot_revisions`` output to ``spot`` and ``n_values`` per area and hour.

    All rows tied for a period's latest insert time are included. A null supersedes older values.
    """
    latest = get_last_rows(
        _aggregate_by_insert_time(revisions), Ordering(DELIVERY, [INSERTED])
    )
    return _compute_mean_spot(
        latest.withColumn(PERIOD, floor_time(PERIOD, HOUR)), DELIVERY
    )


def compute_hourly_spot(
    day_ahead: DataFrame, series: Mapping[str, object] = SPOT_SERIES
) -> DataFrame:
    """Compute the current ``spot`` price per area and UTC hour."""
    repartitioned = repartition_by_row_count(
        select_spot_revisions(day_ahead, series), DELIVERY, day_ahead.count()
    )
    return compute_latest_hourly_means(repartitioned).drop("n_values")


def build_spot_timeline(revisions: DataFrame, schedule: SnapshotSchedule) -> DataFrame:
    """Build each delivery's ``spot`` history: one row per change, valid from ``SINCE_SNAPSHOT``.

    Snapshots are numbered from 0 for each delivery. Rows without an insert time are excluded.
    """
    visible_revisions = (
        _aggregate_by_insert_time(revisions.filter(all_not_null(INSERTED)))
        .withColumns({"quarter": col(PERIOD), PERIOD: floor_time(PERIOD, HOUR)})
        .withColumn(SINCE_SNAPSHOT, schedule.missed(INSERTED, PERIOD))
        .filter(col(SINCE_SNAPSHOT) < schedule.count)
    )
    quarter_key = [*DELIVERY, "quarter"]
    versions = get_last_rows(
        visible_revisions, Ordering([*quarter_key, SINCE_SNAPSHOT], [INSERTED])
    ).repartition(*DELIVERY)
    states = expand_to_change_points(with_valid_until(versions, quarter_key), DELIVERY)
    return _compute_mean_spot(states, [*DELIVERY, SINCE_SNAPSHOT]).drop("n_values")


@job
def hourly_spot_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current spot price per area and hour from revised quarter-hour auction prices."""
    return compute_hourly_spot(read_table(spark, data_dir, "day_ahead"))


def _aggregate_by_insert_time(revisions: DataFrame) -> DataFrame:
    """Pre-aggregate rows tied on insert time, so that each area and period has one latest row."""
    return revisions.groupBy(AREA, PERIOD, INSERTED).agg(
        F.sum(VALUE).alias("total"), count(VALUE).alias("n_values")
    )


def _compute_mean_spot(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return totals.groupBy(*keys).agg(
        try_divide(F.sum("total"), F.sum("n_values")).alias("spot"),
        F.sum("n_values").alias("n_values"),
    )
