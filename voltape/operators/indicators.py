"""Price indicators over groups of trades."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from voltape.functions.columns import all_not_null, require_columns
from voltape.functions.numbers import finite_or_null, sum_or_zero
from voltape.kernels.scans import Ema, RowNumber, Scan, VolumeVwap
from voltape.operators.groups import Ordering
from voltape.operators.scanning import with_scans


def with_indicators(
    trades: DataFrame, ordering: Ordering, indicators: Mapping[str, Scan]
) -> DataFrame:
    """Add the named indicators and ``seq``, the row number within each group.

    Rows with a null key are numbered, but belong to no market and get null indicator values.
    """
    scanned = with_scans(trades, ordering, {"seq": RowNumber(), **indicators})
    keys_not_null = all_not_null(*ordering.keys)
    return scanned.withColumns(
        {name: when(keys_not_null, col(name)) for name in indicators}
    )


def with_volume_vwap(
    trades: DataFrame,
    ordering: Ordering,
    windows: Mapping[str, float],
    price: str = "price",
    quantity: str = "qt",
) -> DataFrame:
    """Add ``seq`` and one rolling VWAP column per named window, sized by traded volume in MW."""
    scans = {
        name: VolumeVwap(window, price, quantity) for name, window in windows.items()
    }
    return with_indicators(trades, ordering, scans)


def with_ema(
    trades: DataFrame,
    ordering: Ordering,
    spans: Mapping[str, float],
    price: str = "price",
) -> DataFrame:
    """Add ``seq`` and one exponential moving average of the price per named span."""
    scans = {name: Ema(span, price) for name, span in spans.items()}
    return with_indicators(trades, ordering, scans)


def compute_weighted_average_price(
    trades: DataFrame, keys: Sequence[str], price: str = "price", quantity: str = "qt"
) -> DataFrame:
    """Compute ``n_trades``, ``volume`` and the quantity-weighted price ``wap`` per non-null key.

    A trade without a price still counts towards the volume. ``wap`` is null if the volume is 0.
    """
    return roll_up_trade_totals(
        aggregate_trade_totals(trades, keys, price, quantity), keys
    )


def aggregate_trade_totals(
    trades: DataFrame, keys: Sequence[str], price: str, quantity: str
) -> DataFrame:
    """Aggregate the additive measures ``n_trades``, ``volume`` and ``turnover`` per key."""
    require_columns(trades, [*keys, price, quantity], "the input of a weighted average")
    value, weight = (
        finite_or_null(col(name).cast("double")) for name in (price, quantity)
    )
    return trades.groupBy(*keys).agg(
        count("*").alias("n_trades"),
        sum_or_zero(weight).alias("volume"),
        sum_or_zero(value * weight).alias("turnover"),
    )


def roll_up_trade_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up ``aggregate_trade_totals`` output to a weighted average price per non-null key."""
    return (
        totals.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            F.sum("n_trades").alias("n_trades"),
            F.sum("volume").alias("volume"),
            try_divide(F.sum("turnover"), F.sum("volume")).alias("wap"),
        )
    )
