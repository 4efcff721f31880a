"""Publish signals to the star schema, each as a limit price and a flag."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from voltape.catalog import job
from voltape.names import AREA, DELIVERY, PERIOD, VALUE
from voltape.plans.signal.momentum import find_signals
from voltape.plans.signal.strategy import DEFAULT_STRATEGY, Strategy
from voltape.sources.store import Table
from voltape.sources.tables import MarketTables
from voltape.warehouse.dimensions import Dimensions, key_column
from voltape.warehouse.loader import (
    LoadReport,
    append_changed_facts,
    create_working_copy,
)
from voltape.workspace.scratch import materialize

# The two value types of a published signal, and the signal type each maps to.
LIMIT_PRICE, FLAG = "price", "REGULATION_STATE"
SIGNAL_TYPES = {LIMIT_PRICE: "LIMIT_PRICE", FLAG: "DIRECTION"}

# The dimension members under which the desk publishes this strategy.
DESK_LABELS = {
    "data_provider": "OWN_DESK",
    "granularity": "60_MIN",
    "strategy": "MOMENTUM",
    "product_type": "XBID",
    "direction": "BUY",
}


def with_limit_prices(
    signals: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Return each signal's delivery key with its limit price and a flag of 1."""
    value_columns = strategy.limit_price().alias(LIMIT_PRICE), lit(1).alias(FLAG)
    return signals.select(*DELIVERY, *value_columns)


def unpivot_signals(priced_signals: DataFrame) -> DataFrame:
    """Unpivot the output of ``with_limit_prices`` to one row per signal and ``value_type``."""
    return priced_signals.unpivot(DELIVERY, list(SIGNAL_TYPES), "value_type", VALUE)


def build_signal_facts(
    signals: DataFrame,
    strategy: Strategy = DEFAULT_STRATEGY,
    labels: Mapping[str, str] = DESK_LABELS,
) -> DataFrame:
    """Build a batch for the fact loader: two rows per signal, with dimension members by name."""
    signal_type = when(col("value_type") == FLAG, SIGNAL_TYPES[FLAG]).otherwise(
        SIGNAL_TYPES[LIMIT_PRICE]
    )
    return unpivot_signals(with_limit_prices(signals, strategy)).select(
        *(PERIOD, "value_type", VALUE),
        col(AREA).alias(key_column(AREA)),
        signal_type.alias(key_column("signal_type")),
        *(lit(label).alias(key_column(name)) for name, label in labels.items()),
    )


def publish_signals(
    signals: DataFrame,
    table: Table,
    dimensions: Dimensions,
    strategy: Strategy = DEFAULT_STRATEGY,
    labels: Mapping[str, str] = DESK_LABELS,
) -> LoadReport:
    """Append the signal facts, skipping those that equal their latest stored revision."""
    facts = materialize(build_signal_facts(signals, strategy, labels))
    return append_changed_facts(facts, table, dimensions)


@job
def publish_signal_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all momentum signals to a copy of the signal fact table; return the appended rows."""
    signals = find_signals(MarketTables.read(spark, data_dir))
    table = create_working_copy(spark, data_dir, "fact_signal")
    return publish_signals(signals, table, Dimensions.read(spark, data_dir)).facts
