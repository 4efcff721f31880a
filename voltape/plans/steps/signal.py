"""Step jobs that transform the trade tape into a batch of signal facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from voltape.catalog import job
from voltape.names import DELIVERY
from voltape.operators.groups import Ordering
from voltape.operators.picking import first_match
from voltape.plans.signal.momentum import compute_delivery_errors, momentum_signal
from voltape.plans.signal.publish import (
    with_limit_prices,
    build_signal_facts,
    unpivot_signals,
)
from voltape.plans.signal.strategy import DEFAULT_STRATEGY
from voltape.plans.signal.tape import (
    read_tape_inputs,
    tape_indicators,
    build_tape_with_spot,
)
from voltape.sources.tables import MarketTables


@job
def join_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each tape trade with its delivery's spot price, where available."""
    return build_tape_with_spot(*read_tape_inputs(spark, data_dir))


@job
def momentum_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tape trades that have the momentum flag set."""
    return tape_indicators(spark, data_dir).filter("signal")


@job
def first_match_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first flagged trade per delivery, before filtering on load forecast error."""
    tape = tape_indicators(spark, data_dir)
    return first_match(tape, Ordering(DELIVERY, ["seq"]), col("signal"))


@job
def join_load_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each delivery's first flagged trade to its grid's load forecast error."""
    errors = compute_delivery_errors(MarketTables.read(spark, data_dir))
    return first_match_per_group(spark, data_dir).join(errors, DELIVERY, "left")


@job
def load_error_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the areas and hours whose estimated load under-forecast is enough to allow a signal."""
    errors = compute_delivery_errors(MarketTables.read(spark, data_dir))
    return errors.filter(DEFAULT_STRATEGY.opens_gate()).select(
        *DELIVERY, "forecasted_delta"
    )


@job
def price_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the limit price and flag for each signal."""
    return with_limit_prices(momentum_signal(spark, data_dir))


@job
def unpivot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each signal's limit price and flag into separate rows."""
    return unpivot_signals(price_signal(spark, data_dir))


@job
def tag_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the signal batch for the fact loader, with dimension members identified by name."""
    return build_signal_facts(momentum_signal(spark, data_dir))
