"""Incrementally refresh a stored signal table with late-arriving trades and revisions."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from voltape.catalog import job
from voltape.functions.numbers import exceeds
from voltape.functions.times import HOUR, floor_time, shift_time
from voltape.names import AREA, DELIVERY, EXECUTED, GRID, INSERTED, PERIOD, RECEIVED
from voltape.operators.groups import find_changed_rows, join_groups
from voltape.operators.spans import compute_time_span
from voltape.plans.load.error import (
    SIDE,
    map_grids_to_areas,
    compute_forecast_error,
    aggregate_hourly_load,
    union_load_revisions,
    project_errors,
)
from voltape.plans.signal.momentum import find_signals
from voltape.plans.signal.strategy import DEFAULT_STRATEGY, Strategy
from voltape.plans.signal.tape import select_product_contracts, select_tape
from voltape.plans.spot.hourly import select_spot_revisions
from voltape.sources.store import KeyedTable
from voltape.sources.tables import MarketTables
from voltape.workspace.scratch import materialize, create_scratch_folder

# Per feed: the arrival time column, the event time column and the allowed lateness.
LATENESS_RULES = {
    "trades": (RECEIVED, EXECUTED, timedelta(seconds=30)),
    "day_ahead": (INSERTED, PERIOD, HOUR),
    "load_forecast": (INSERTED, PERIOD, HOUR),
    "load_actual": (INSERTED, PERIOD, HOUR),
}


def split_late_arrivals(market: MarketTables) -> tuple[MarketTables, MarketTables]:
    """Split the feeds into on-time rows and all others. Both results keep all contracts and areas."""
    on_time_feeds, late_feeds = {}, {}
    for feed, (arrival_col, event_time_col, allowed_lateness) in LATENESS_RULES.items():
        is_on_time = coalesce(
            col(arrival_col) <= shift_time(event_time_col, allowed_lateness), lit(False)
        )
        on_time_feeds[feed] = getattr(market, feed).filter(is_on_time)
        late_feeds[feed] = getattr(market, feed).filter(~is_on_time)
    return replace(market, **on_time_feeds), replace(market, **late_feeds)


def store_signals(
    market: MarketTables, path: str, strategy: Strategy = DEFAULT_STRATEGY
) -> KeyedTable:
    """Compute all signals and store them, one row per delivery."""
    signals = find_signals(market, strategy)
    table = KeyedTable(signals.sparkSession, path, signals.schema, DELIVERY, PERIOD)
    table.merge(signals)
    return table


def find_affected_deliveries(
    market: MarketTables, arrivals: MarketTables, errors: DataFrame, strategy: Strategy
) -> DataFrame:
    """Return the deliveries whose tape, spot price or load ``errors`` the arrivals may have changed."""
    contracts = select_product_contracts(market.contract_info, strategy.product)
    affected_by_trades = select_tape(arrivals.trades, contracts, strategy).select(
        *DELIVERY
    )
    affected_by_spot = select_spot_revisions(
        arrivals.day_ahead, strategy.spot_series
    ).select(AREA, floor_time(PERIOD, HOUR).alias(PERIOD))
    revised_hours = _find_revised_load_hours(market, arrivals, errors, strategy)
    affected_by_load = map_grids_to_areas(revised_hours, market.dim_power_price_area)
    return (
        affected_by_trades.unionByName(affected_by_spot)
        .unionByName(affected_by_load)
        .distinct()
    )


def refresh_signals(
    table: KeyedTable,
    market: MarketTables,
    arrivals: MarketTables,
    strategy: Strategy = DEFAULT_STRATEGY,
) -> int:
    """Recompute and merge the affected deliveries; return the number of stored rows changed.

    ``market`` holds all current data, and ``arrivals`` the subset not yet reflected in the table.
    """
    # Load data is not filtered, since an error can be carried forward indefinitely.
    load_tables = market.load_forecast, market.load_actual
    errors = materialize(compute_forecast_error(*load_tables, strategy.load_series))
    affected = materialize(find_affected_deliveries(market, arrivals, errors, strategy))
    span = compute_time_span(affected, PERIOD)
    affected_keys = affected.withColumnRenamed(PERIOD, "dlvrystart")
    affected_market = replace(
        market,
        contract_info=market.contract_info.join(
            affected_keys, affected_keys.columns, "left_semi"
        ),
        trades=market.trades.filter(
            span.moved(-strategy.opens, -strategy.closes).covers(EXECUTED)
        ),
        day_ahead=market.day_ahead.filter(
            span.moved(timedelta(0), HOUR).covers(PERIOD)
        ),
    )
    signals = find_signals(
        affected_market,
        strategy,
        map_grids_to_areas(errors, market.dim_power_price_area),
    )
    return table.merge(materialize(signals), replacing=affected, within=span)


def classify_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each delivery in either signal table as inserted, updated, deleted or kept."""

    def select_with_prefix(signals: DataFrame, prefix: str) -> DataFrame:
        compared_columns = (
            col(name).alias(f"{prefix}_{name}") for name in ("trade_id", "vwap_short")
        )
        return signals.select(*DELIVERY, *compared_columns)

    joined = select_with_prefix(before, "old").join(
        select_with_prefix(after, "new"), DELIVERY, "full"
    )
    return joined.select(
        *DELIVERY,
        _change_type().alias("change_type"),
        *("old_trade_id", "new_trade_id", "old_vwap_short", "new_vwap_short"),
    )


@job
def signal_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store signals from on-time data, refresh them with late data and return the changes."""
    market = MarketTables.read(spark, data_dir)
    on_time, late = split_late_arrivals(market)
    table = store_signals(on_time, f"{create_scratch_folder(spark, 'refresh')}/signals")
    before = table.read()
    refresh_signals(table, market, late)
    return classify_changes(before, table.read())


def _find_revised_load_hours(
    market: MarketTables, arrivals: MarketTables, errors: DataFrame, strategy: Strategy
) -> DataFrame:
    """Return the grid-hours whose measures changed, including those filled from a revised hour."""
    new_revisions = union_load_revisions(
        arrivals.load_forecast, arrivals.load_actual, strategy.load_series
    )
    revisions = union_load_revisions(
        market.load_forecast, market.load_actual, strategy.load_series
    )
    grids = new_revisions.select(GRID).distinct()
    current_errors, revisions = (
        join_groups(df, grids, [GRID], "left_semi") for df in (errors, revisions)
    )
    previous_errors = project_errors(
        aggregate_hourly_load(
            revisions.join(new_revisions, [SIDE, "revision_id"], "left_anti")
        )
    )
    return find_changed_rows(current_errors, previous_errors, [GRID, PERIOD]).select(
        GRID, PERIOD
    )


def _change_type() -> Column:
    trade_changed = col("old_trade_id") != col("new_trade_id")
    price_changed = exceeds(F.abs(col("old_vwap_short") - col("new_vwap_short")), 0)
    return (
        when(isnull("old_trade_id"), "inserted")
        .when(isnull("new_trade_id"), "deleted")
        .when(trade_changed | price_changed, "updated")
        .otherwise("kept")
    )
