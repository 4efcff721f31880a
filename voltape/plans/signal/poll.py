"""Evaluate the signal at a point in time, using only the data received by then."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from voltape.catalog import job
from voltape.functions.times import HOUR, timestamp_literal, shift_time, within_lookback
from voltape.names import DELIVERY, INSERTED, PERIOD, RECEIVED
from voltape.plans.signal.momentum import (
    compute_delivery_errors,
    get_first_flagged_trades,
)
from voltape.plans.signal.strategy import DEFAULT_STRATEGY, Strategy
from voltape.plans.signal.tape import TRADE_COLUMNS, build_target_tape
from voltape.plans.spot.hourly import compute_hourly_spot
from voltape.sources.tables import MarketTables
from voltape.workspace.scratch import materialize

# By default, the job evaluates the scarcity hour on 26 October shortly before its deadline.
DEFAULT_START = datetime(2025, 10, 26, 13, 10, tzinfo=UTC)
DEFAULT_POLL = datetime(2025, 10, 26, 14, 50, tzinfo=UTC)
DEFAULT_LOOKBACK = timedelta(hours=24)


def get_market_as_of(
    market: MarketTables, as_of: datetime, lookback: timedelta
) -> MarketTables:
    """Return the rows received by ``as_of``, for periods in the lookback window or later."""
    is_available = (col(INSERTED) <= timestamp_literal(as_of)) & within_lookback(
        PERIOD, as_of, lookback
    )
    return replace(
        market,
        trades=market.trades.filter(col(RECEIVED) <= timestamp_literal(as_of)),
        contract_info=market.contract_info.filter(
            within_lookback("dlvrystart", as_of, lookback)
        ),
        day_ahead=market.day_ahead.filter(is_available),
        load_forecast=market.load_forecast.filter(is_available),
        load_actual=market.load_actual.filter(is_available),
    )


def poll_once(
    market: MarketTables,
    started_at: datetime,
    polled_at: datetime,
    lookback: timedelta,
    strategy: Strategy = DEFAULT_STRATEGY,
) -> DataFrame:
    """Return each trading area's status for the target hour of a run started at ``started_at``.

    The lookback must include an hour with actual load, or there is no load error to carry forward.
    """
    snapshot = get_market_as_of(market, polled_at, lookback)
    target_hour = strategy.target_delivery(timestamp_literal(started_at))
    spot = compute_hourly_spot(
        filter_to_hour(snapshot.day_ahead, target_hour), strategy.spot_series
    )
    load_errors = compute_delivery_errors(snapshot, strategy).filter(
        col(PERIOD) == target_hour
    )
    tape = materialize(
        build_target_tape(
            snapshot.trades, snapshot.contract_info, target_hour, strategy
        )
    )
    area_status = materialize(
        tape.groupBy(*DELIVERY)
        .agg(strategy.deadline().alias("deadline"), count("*").alias("n_trades"))
        .join(spot, DELIVERY, "left")
        .join(load_errors.select(*DELIVERY, "forecasted_delta"), DELIVERY, "left")
    )
    candidates = area_status.filter(strategy.opens_gate()).select(*DELIVERY, "spot")
    signals = get_first_flagged_trades(
        tape.select(*DELIVERY, *TRADE_COLUMNS).join(candidates, DELIVERY), strategy
    )
    return area_status.join(
        signals.select(*DELIVERY, "trade_id", "vwap_short"), DELIVERY, "left"
    )


def filter_to_hour(revisions: DataFrame, hour_start: Column) -> DataFrame:
    """Keep revisions whose period starts within the hour beginning at ``hour_start``."""
    return revisions.filter(
        (col(PERIOD) >= hour_start) & (col(PERIOD) < shift_time(hour_start, HOUR))
    )


@job
def poll_target_delivery(
    spark: SparkSession,
    data_dir: str,
    started_at: datetime = DEFAULT_START,
    polled_at: datetime = DEFAULT_POLL,
    lookback: timedelta = DEFAULT_LOOKBACK,
    strategy: Strategy = DEFAULT_STRATEGY,
) -> DataFrame:
    """Poll once for the target hour's trade count, spot price, load error and signal per area."""
    return poll_once(
        MarketTables.read(spark, data_dir), started_at, polled_at, lookback, strategy
    )
