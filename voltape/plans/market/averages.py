"""Average contract prices: volume-window VWAP, EMA, time-window VWAP and overall VWAP."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, unix_micros

from voltape.catalog import job
from voltape.functions.times import QUARTER_HOUR, to_micros
from voltape.functions.units import in_market_units, to_megawatts, to_price
from voltape.names import AREA, EXECUTED, EXECUTION_ORDER, PERIOD
from voltape.operators.groups import Ordering
from voltape.operators.indicators import (
    roll_up_trade_totals,
    aggregate_trade_totals,
    with_ema,
    with_volume_vwap,
)
from voltape.operators.running import total, with_running_columns
from voltape.plans.market.validation import (
    filter_complete_trades,
    filter_complete_contracts,
    read_trades_and_contracts,
    clean_trades,
)
from voltape.sources.tables import read_table

CONTRACT_ORDER = Ordering(["contract_id"], EXECUTION_ORDER)
VOLUME_WINDOWS = {"vwap_5": 5, "vwap_20": 20, "vwap_1000": 1000}
EMA_SPANS = {"ema_short": 5, "ema_long": 20}


def compute_delivery_averages(trades: DataFrame, contracts: DataFrame) -> DataFrame:
    """Aggregate the input rows to ``n_trades``, ``volume`` and ``wap`` per area, product and delivery.

    Trades are pre-aggregated by contract before the join to avoid shuffling individual trades.
    """
    totals = aggregate_trade_totals(trades, ["contract_id"], "px", "qty")
    enriched = totals.join(filter_complete_contracts(contracts), "contract_id")
    averages = roll_up_trade_totals(enriched, [AREA, "prod", PERIOD])
    return averages.withColumns(
        {"volume": to_megawatts("volume"), "wap": to_price("wap")}
    )


def compute_trailing_averages(
    trades: DataFrame, window: timedelta = QUARTER_HOUR
) -> DataFrame:
    """For each valid trade, compute its contract's trade count, volume and VWAP over a trailing window.

    Each trade is added to its contract's running totals at execution and subtracted ``window``
    later. Its result is read after all updates at its own timestamp. This needs one sort, whereas
    a sliding frame would re-aggregate every window. Decimals make the subtractions exact.
    """
    if window <= timedelta(0):
        raise ValueError(f"a time window must be positive; got {window}")

    def build_event(delay: timedelta, sign: int) -> Column:
        event_time = unix_micros(EXECUTED) + to_micros(delay)
        return struct(
            event_time.alias("at"),
            lit(sign == 0).alias("reads"),
            lit(sign).alias("sign"),
        )

    events = array(
        build_event(timedelta(0), 1),
        build_event(timedelta(0), 0),
        build_event(window, -1),
    )
    signed_lots = (col("sign") * col("qty")).cast("decimal(19,0)")
    totals = with_running_columns(
        clean_trades(trades).select(
            "trade_id", "contract_id", "px", "qty", inline(events)
        ),
        Ordering(["contract_id"], ["at", "reads"]),
        {
            "n_trades": total("sign"),
            "lots": total(signed_lots),
            "turnover": total(signed_lots * col("px")),
        },
        sized_by=filter_complete_trades(trades).select("contract_id", inline(events)),
    )
    vwap_ticks = col("turnover").cast("double") / col("lots").cast("double")
    return totals.filter("reads").select(
        "trade_id",
        "contract_id",
        "n_trades",
        to_megawatts("lots").alias("volume"),
        to_price(vwap_ticks).alias("vwap"),
    )


@job
def volume_window_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each trade, compute the VWAP of its contract's last 5, 20 and 1,000 MW."""
    trades = in_market_units(read_table(spark, data_dir, "trades"))
    ticks = trades.select(*CONTRACT_ORDER.columns, "price", "qt")
    averaged = with_volume_vwap(ticks, CONTRACT_ORDER, VOLUME_WINDOWS)
    return averaged.select("contract_id", "seq", "trade_id", *VOLUME_WINDOWS)


@job
def grouped_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each trade, compute its contract's exponential moving averages with spans 5 and 20."""
    trades = in_market_units(read_table(spark, data_dir, "trades"))
    averaged = with_ema(
        trades.select(*CONTRACT_ORDER.columns, "price"), CONTRACT_ORDER, EMA_SPANS
    )
    return averaged.select("contract_id", "seq", "trade_id", *EMA_SPANS)


@job
def grouped_wap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quantity-weighted average price of all feed rows per area, product and delivery."""
    return compute_delivery_averages(*read_trades_and_contracts(spark, data_dir))


@job
def trailing_time_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each trade, compute its contract's volume and VWAP over the trailing 15 minutes."""
    return compute_trailing_averages(read_table(spark, data_dir, "trades"))
