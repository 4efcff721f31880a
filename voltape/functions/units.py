"""Conversions and trade aggregations for the exchange's integer units.

The feed reports prices (``px``) in ticks of 0.01 EUR/MWh and quantities (``qty``) in lots of
0.001 MW. Values are summed in these units before scaling, so results don't depend on row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from voltape.functions.columns import as_column
from voltape.functions.numbers import sum_or_zero, weighted_mean

TICKS_PER_EUR = 100
LOTS_PER_MW = 1000


def to_price(ticks: Column | str) -> Column:
    """Convert a price from ticks to EUR/MWh."""
    return as_column(ticks).cast("double") / TICKS_PER_EUR


def to_megawatts(lots: Column | str) -> Column:
    """Convert a quantity from lots to MW."""
    return as_column(lots).cast("double") / LOTS_PER_MW


def in_market_units(trades: DataFrame) -> DataFrame:
    """Replace ``px`` and ``qty`` with ``price`` in EUR/MWh and ``qt`` in MW."""
    scaled = trades.withColumns({"price": to_price("px"), "qt": to_megawatts("qty")})
    return scaled.drop("px", "qty")


def traded_volume() -> Column:
    """Return a group's total traded volume in MW, or 0 if there is none."""
    return to_megawatts(sum_or_zero(col("qty").cast("double")))


def average_price(condition: Column | None = None) -> Column:
    """Return a group's VWAP in EUR/MWh, optionally limited to trades matching ``condition``."""
    weight = col("qty") if condition is None else when(condition, col("qty"))
    return to_price(weighted_mean("px", weight))
