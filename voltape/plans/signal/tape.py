"""Build the trade tape: the strategy's trades in execution order, with their indicators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from voltape.catalog import job
from voltape.functions.columns import all_not_null, require_columns
from voltape.functions.times import shift_time
from voltape.functions.units import in_market_units
from voltape.names import AREA, DELIVERY, EXECUTED, EXECUTION_ORDER, PERIOD
from voltape.operators.groups import Ordering, hint_hash_join
from voltape.operators.indicators import with_indicators
from voltape.operators.running import row_number, with_running_columns
from voltape.plans.signal.strategy import (
    DEFAULT_STRATEGY,
    HOURLY_PRODUCT,
    INDICATORS,
    Strategy,
)
from voltape.plans.spot.hourly import compute_hourly_spot
from voltape.sources.tables import read_tables
from voltape.workspace.scratch import materialize

TAPE_ORDER = Ordering(DELIVERY, EXECUTION_ORDER)
TRADE_COLUMNS = ["trade_id", EXECUTED, "price", "qt"]


def read_tape_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the trade feed, the contract listing and the auction results."""
    return read_tables(spark, data_dir, "trades", "contract_info", "day_ahead")


def select_product_contracts(
    contracts: DataFrame, product: str = HOURLY_PRODUCT
) -> DataFrame:
    """Return each ``contract_id`` of the given product with its delivery key."""
    require_columns(
        contracts, ["contract_id", AREA, "prod", "dlvrystart"], "contract_info"
    )
    product_contracts = contracts.filter(
        (col("prod") == product) & all_not_null(AREA, "dlvrystart")
    )
    return product_contracts.select(
        "contract_id", AREA, col("dlvrystart").alias(PERIOD)
    )


def select_tape(
    trades: DataFrame, watched: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Return the trades of the ``watched`` contracts within the trading window, in market units.

    Duplicates and all columns of both tables are retained. Prefer joining delivery-level
    attributes to ``watched`` first, so that the trades are joined only once.
    """
    require_columns(trades, ["contract_id", *EXECUTION_ORDER, "px", "qty"], "trades")
    joined = trades.join(hint_hash_join(watched), "contract_id")
    return in_market_units(joined.filter(strategy.in_watched_trading()))


def select_target_contracts(
    contracts: DataFrame, target: Column, strategy: Strategy
) -> DataFrame:
    """Return the strategy's contracts for one delivery hour."""
    return select_product_contracts(contracts, strategy.product).filter(
        col(PERIOD) == target
    )


def build_target_tape(
    trades: DataFrame,
    contracts: DataFrame,
    target: Column,
    strategy: Strategy = DEFAULT_STRATEGY,
) -> DataFrame:
    """Build the tape for one delivery hour, given as a literal, across all areas."""
    # This filter is logically redundant, but its literal bounds can be pushed down to the scan.
    in_range = col(EXECUTED).between(
        shift_time(target, -strategy.opens), strategy.deadline(target)
    )
    target_contracts = select_target_contracts(contracts, target, strategy)
    return select_tape(trades.filter(in_range), target_contracts, strategy)


def build_sequenced_tape(
    trades: DataFrame, contracts: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Build the tape with ``seq``, each trade's row number per delivery in execution order."""
    tape = select_tape(
        trades, select_product_contracts(contracts, strategy.product), strategy
    )
    product = lit(strategy.product).alias("prod")
    numbered = with_running_columns(
        tape.select(*DELIVERY, *TRADE_COLUMNS), TAPE_ORDER, {"seq": row_number()}
    )
    return numbered.select(
        *DELIVERY, "seq", "trade_id", EXECUTED, product, "price", "qt"
    )


def build_tape_with_spot(
    trades: DataFrame,
    contracts: DataFrame,
    day_ahead: DataFrame,
    strategy: Strategy = DEFAULT_STRATEGY,
) -> DataFrame:
    """Build the full tape with each delivery's ``spot`` price, or null if it has none."""
    spot = compute_hourly_spot(day_ahead, strategy.spot_series)
    contracts_with_spot = select_product_contracts(contracts, strategy.product).join(
        spot, DELIVERY, "left"
    )
    return select_tape(trades, materialize(contracts_with_spot), strategy).select(
        *DELIVERY, *TRADE_COLUMNS, "spot"
    )


def with_momentum(tape: DataFrame, strategy: Strategy = DEFAULT_STRATEGY) -> DataFrame:
    """Add ``seq``, the four indicators and the ``signal`` flag to a tape with a ``spot`` column."""
    tape_with_indicators = with_indicators(tape, TAPE_ORDER, strategy.indicators())
    return tape_with_indicators.withColumn("signal", strategy.shows_momentum())


def build_flagged_tape(
    trades: DataFrame,
    contracts: DataFrame,
    day_ahead: DataFrame,
    strategy: Strategy = DEFAULT_STRATEGY,
) -> DataFrame:
    """Build the full tape with indicators, spot price and momentum flag."""
    flagged = with_momentum(
        build_tape_with_spot(trades, contracts, day_ahead, strategy), strategy
    )
    return flagged.select(
        *DELIVERY, "seq", *TRADE_COLUMNS, *INDICATORS, "spot", "signal"
    )


@job
def trade_tape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly-product trades from four to two hours before delivery, in execution order."""
    return build_sequenced_tape(
        *read_tables(spark, data_dir, "trades", "contract_info")
    )


@job
def tape_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every tape trade with its VWAPs, EMAs, spot price and momentum flag."""
    return build_flagged_tape(*read_tape_inputs(spark, data_dir))
