"""Time bars and volume bars for each contract."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
)

from voltape.catalog import job
from voltape.functions.times import QUARTER_HOUR, floor_time
from voltape.functions.units import LOTS_PER_MW, average_price, to_price, traded_volume
from voltape.names import EXECUTED, EXECUTION_ORDER
from voltape.operators.running import total, with_running_columns
from voltape.plans.market.averages import CONTRACT_ORDER
from voltape.plans.market.validation import filter_complete_trades, clean_trades
from voltape.sources.tables import read_table

_BARS_PER_RUN = 4_096


def bar_aggregates() -> list[Column]:
    """Return aggregate expressions for the OHLC prices, count, volume and VWAP of valid trades."""
    sort_key = struct(*EXECUTION_ORDER)
    return [
        to_price(min_by("px", sort_key)).alias("open_price"),
        to_price(F.max("px")).alias("high_price"),
        to_price(F.min("px")).alias("low_price"),
        to_price(max_by("px", sort_key)).alias("close_price"),
        count("*").alias("n_trades"),
        traded_volume().alias("volume"),
        average_price().alias("vwap"),
    ]


def build_time_bars(trades: DataFrame, interval: timedelta = QUARTER_HOUR) -> DataFrame:
    """Build one bar per contract and UTC interval in which it traded."""
    bar_start = floor_time(EXECUTED, interval).alias("bar_start")
    return clean_trades(trades).groupBy("contract_id", bar_start).agg(*bar_aggregates())


def build_volume_bars(trades: DataFrame, megawatts: float = 100) -> DataFrame:
    """Split each contract's trades into bars of equal volume. A trade may span multiple bars."""
    bar_size = round(megawatts * LOTS_PER_MW)
    if bar_size < 1:
        raise ValueError(f"a bar's volume must be positive; got {megawatts}")
    cumulative = with_running_columns(
        clean_trades(trades),
        CONTRACT_ORDER,
        {"end": total("qty")},
        sized_by=filter_complete_trades(trades),
    )
    start_lot = col("end") - col("qty")
    end_lot = col("end")
    bar_number = col("bar_number")
    first_bar, last_bar = (
        call_function("div", lot, lit(bar_size)) + 1 for lot in (start_lot, end_lot - 1)
    )
    # Explode bar numbers in chunks, since a very large trade could exceed the array size limit.
    chunk_starts = sequence(first_bar, last_bar, lit(_BARS_PER_RUN))
    bar_numbers = sequence("run", least(col("run") + (_BARS_PER_RUN - 1), last_bar))
    return (
        cumulative.withColumn("run", explode(chunk_starts))
        .withColumn("bar_number", explode(bar_numbers))
        .withColumn(
            "qty",
            least(end_lot, bar_number * bar_size)
            - greatest(start_lot, (bar_number - 1) * bar_size),
        )
        .groupBy("contract_id", "bar_number")
        .agg(
            count("*").alias("n_trades"),
            F.min(EXECUTED).alias("first_trade_time"),
            F.max(EXECUTED).alias("last_trade_time"),
            traded_volume().alias("volume"),
            average_price().alias("vwap"),
        )
    )


@job
def trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 15-minute OHLCV bars for every contract."""
    return build_time_bars(read_table(spark, data_dir, "trades"))


@job
def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 100 MW volume bars for every contract, splitting trades at bar boundaries."""
    return build_volume_bars(read_table(spark, data_dir, "trades"))
