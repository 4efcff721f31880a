"""Step jobs that transform the raw trade feed into the trade tape."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from voltape.catalog import job
from voltape.functions.times import MARKET_TIMEZONE, timestamp_literal, local_cutoff
from voltape.functions.units import in_market_units
from voltape.names import DELIVERY, PERIOD, RECEIVED
from voltape.operators.running import row_number, with_running_columns
from voltape.plans.market.averages import CONTRACT_ORDER
from voltape.plans.market.validation import read_trades_and_contracts
from voltape.plans.signal.poll import DEFAULT_LOOKBACK, DEFAULT_POLL, DEFAULT_START
from voltape.plans.signal.strategy import DEFAULT_STRATEGY, Strategy
from voltape.plans.signal.tape import TRADE_COLUMNS, build_target_tape
from voltape.sources.queries import run_query
from voltape.sources.tables import read_table

HOURS_PER_YEAR = 8760

RECENT_TRADES_SQL = """
    SELECT trade_id, power_price_area, dlvrystart AS datetime_begin, trade_exec_time, prod,
           px / 100 AS price, qty / 1000 AS qt
    FROM {trades} JOIN {contracts} USING (contract_id)
    WHERE dlvrystart >= :as_of - make_interval(0, 0, 0, 0, :total_hours)
"""


@job
def scale_trade_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert trade prices to EUR/MWh and quantities to MW."""
    return in_market_units(read_table(spark, data_dir, "trades"))


@job
def join_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join trades to their contracts to add the delivery and product columns."""
    trades, contracts = read_trades_and_contracts(spark, data_dir)
    joined = trades.join(
        contracts.withColumnRenamed("dlvrystart", PERIOD), "contract_id"
    )
    return joined.select(*trades.columns, *DELIVERY, "prod")


@job
def lead_time_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades of any product executed between four and two hours before delivery."""
    return join_contracts(spark, data_dir).filter(DEFAULT_STRATEGY.in_watched_trading())


@job
def target_delivery_filter(
    spark: SparkSession,
    data_dir: str,
    started_at: datetime = DEFAULT_START,
    strategy: Strategy = DEFAULT_STRATEGY,
) -> DataFrame:
    """Return the tape for a run's target delivery hour across all areas."""
    target = strategy.target_delivery(timestamp_literal(started_at))
    return build_target_tape(
        *read_trades_and_contracts(spark, data_dir), target, strategy
    ).select(*DELIVERY, *TRADE_COLUMNS)


@job
def chronological_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort and number trades in execution order within each contract, with nulls last."""
    trades = read_table(spark, data_dir, "trades").select(*CONTRACT_ORDER.columns)
    numbered = with_running_columns(trades, CONTRACT_ORDER, {"seq": row_number()})
    return numbered.orderBy(asc_nulls_last("contract_id"), "seq")


@job
def delivery_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the target hour and deadline for a run started at each trade's arrival time."""
    target = DEFAULT_STRATEGY.target_delivery(RECEIVED)
    deadline = DEFAULT_STRATEGY.deadline(target)
    trades = read_table(spark, data_dir, "trades")
    return trades.select(
        "trade_id", RECEIVED, target.alias("target"), deadline.alias("deadline")
    )


@job
def local_time_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-day lookback cutoff from each trade's arrival, in market local time."""
    cutoff = local_cutoff(RECEIVED, MARKET_TIMEZONE, DEFAULT_LOOKBACK).alias(
        "local_cutoff"
    )
    return read_table(spark, data_dir, "trades").select("trade_id", RECEIVED, cutoff)


@job
def parameterized_query(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_POLL,
    total_hours: int = HOURS_PER_YEAR,
    sql: str = RECENT_TRADES_SQL,
) -> DataFrame:
    """Query recent trades with SQL, passing the lookback window as bind parameters."""
    trades, contracts = read_trades_and_contracts(spark, data_dir)
    tables = {"trades": trades, "contracts": contracts}
    return run_query(spark, sql, tables, as_of, total_hours)
