"""Generate the momentum signal, with at most one buy signal per delivery.

The spot price and load error condition are the same for all of a delivery's trades. They are
evaluated first, at hourly grain, so only the trades of qualifying deliveries need to be sorted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from voltape.catalog import job
from voltape.functions.columns import all_not_null
from voltape.names import DELIVERY, EXECUTED
from voltape.operators.groups import Ordering
from voltape.operators.picking import first_match
from voltape.plans.load.error import (
    MEASURES,
    map_grids_to_areas,
    compute_forecast_error,
)
from voltape.plans.signal.strategy import DEFAULT_STRATEGY, INDICATORS, Strategy
from voltape.plans.signal.tape import (
    TRADE_COLUMNS,
    select_product_contracts,
    select_tape,
    with_momentum,
)
from voltape.plans.spot.hourly import compute_hourly_spot
from voltape.sources.tables import MarketTables
from voltape.workspace.scratch import materialize

SIGNAL_COLUMNS = [
    *DELIVERY,
    *("trade_id", EXECUTED, "prod", "price", "qt"),
    *INDICATORS,
    *("spot", "signal"),
    *MEASURES,
]


def compute_delivery_errors(
    market: MarketTables, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Compute hourly load forecast error measures per grid and map them to price areas."""
    grid_errors = compute_forecast_error(
        market.load_forecast, market.load_actual, strategy.load_series
    )
    return map_grids_to_areas(grid_errors, market.dim_power_price_area)


def select_candidate_contracts(
    contracts: DataFrame, spot: DataFrame, load_errors: DataFrame, strategy: Strategy
) -> DataFrame:
    """Inner join contracts to non-null spot prices and load errors that meet the threshold."""
    return materialize(
        select_product_contracts(contracts, strategy.product)
        .join(spot.filter(all_not_null("spot")), DELIVERY)
        .join(load_errors.filter(strategy.opens_gate()), DELIVERY)
    )


def get_first_flagged_trades(tape: DataFrame, strategy: Strategy) -> DataFrame:
    """Return each delivery's first trade with momentum. ``tape`` must have a ``spot`` column."""
    return first_match(
        with_momentum(tape, strategy), Ordering(DELIVERY, ["seq"]), col("signal")
    )


def first_signals(
    trades: DataFrame,
    candidates: DataFrame,
    strategy: Strategy,
    tape_filter: Column | None = None,
) -> DataFrame:
    """Return each candidate delivery's first trade with momentum, joined to ``candidates``.

    ``tape_filter`` is applied to the tape first and may reference both trade and candidate columns.
    """
    contracts = candidates.select("contract_id", *DELIVERY, "spot")
    tape = select_tape(trades, contracts, strategy)
    if tape_filter is not None:
        tape = tape.filter(tape_filter)
    first_flagged = get_first_flagged_trades(
        tape.select(*contracts.columns, *TRADE_COLUMNS), strategy
    )
    return first_flagged.join(candidates.drop(*DELIVERY, "spot"), "contract_id")


def find_signals(
    market: MarketTables,
    strategy: Strategy = DEFAULT_STRATEGY,
    load_errors: DataFrame | None = None,
) -> DataFrame:
    """Find signals over the full history using the latest revisions.

    Pass ``load_errors`` to reuse this market's ``compute_delivery_errors`` result.
    """
    spot = compute_hourly_spot(market.day_ahead, strategy.spot_series)
    load_errors = (
        compute_delivery_errors(market, strategy)
        if load_errors is None
        else load_errors
    )
    candidates = select_candidate_contracts(
        market.contract_info, spot, load_errors, strategy
    )
    signals = first_signals(market.trades, candidates, strategy)
    return signals.withColumn("prod", lit(strategy.product)).select(*SIGNAL_COLUMNS)


@job
def momentum_signal(
    spark: SparkSession, data_dir: str, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Find each delivery's first trade with momentum above spot where load looks under-forecast."""
    return find_signals(MarketTables.read(spark, data_dir), strategy)
