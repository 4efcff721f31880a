"""Backtest signals against historical trades."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from voltape.catalog import job
from voltape.functions.columns import all_not_null
from voltape.functions.numbers import exceeds
from voltape.functions.times import HOUR, shift_time, utc_date
from voltape.functions.units import average_price, to_price
from voltape.names import AREA, DELIVERY, EXECUTED, EXECUTION_ORDER, PERIOD
from voltape.operators.groups import Ordering, hint_hash_join, join_groups
from voltape.operators.picking import first_match
from voltape.plans.market.validation import (
    TRADE_FACT_COLUMNS,
    filter_complete_trades,
    get_contract_trades,
)
from voltape.plans.signal.momentum import find_signals
from voltape.plans.signal.strategy import DEFAULT_STRATEGY, Strategy
from voltape.plans.signal.tape import select_product_contracts
from voltape.sources.tables import MarketTables
from voltape.workspace.scratch import materialize

# Positions are entered at least this long before delivery and closed over the remaining time.
EXIT_PERIOD = HOUR


def compute_closing_prices(
    trades: DataFrame, watched: DataFrame, closing_window: timedelta, output_column: str
) -> DataFrame:
    """Compute the average price in the closing window per delivery of the ``watched`` contracts."""
    in_closing_window = (col(EXECUTED) > shift_time(PERIOD, -closing_window)) & (
        col(EXECUTED) <= col(PERIOD)
    )
    by_delivery = (
        get_contract_trades(trades, watched)
        .filter(in_closing_window)
        .groupBy(*DELIVERY)
    )
    return by_delivery.agg(average_price().alias(output_column))


def score_signals(
    signals: DataFrame,
    market: MarketTables,
    strategy: Strategy,
    variant: Sequence[str] = (),
) -> DataFrame:
    """Compute each signal's limit price, entry trade and ``profit`` per MWh.

    The entry is the first subsequent trade within the limit. Signals must be unique by delivery
    and the ``variant`` columns.
    """
    signal_keys = [*DELIVERY, *variant]
    order_exprs = col(EXECUTED).alias("signalled_at"), strategy.limit_price().alias(
        "limit_price"
    )
    orders = materialize(signals.select(*signal_keys, *order_exprs))
    product_contracts = select_product_contracts(market.contract_info, strategy.product)
    signal_contracts = product_contracts.join(orders, DELIVERY, "left_semi")
    complete_trades = filter_complete_trades(market.trades).select(*TRADE_FACT_COLUMNS)
    contract_trades = complete_trades.join(
        hint_hash_join(signal_contracts), "contract_id"
    )

    in_entry_window = (col(EXECUTED) > col("signalled_at")) & (
        col(EXECUTED) <= shift_time(PERIOD, -EXIT_PERIOD)
    )
    within_limit = ~exceeds(to_price("px"), col("limit_price"))
    candidate_fills = join_groups(contract_trades, hint_hash_join(orders), DELIVERY)
    entries = first_match(
        candidate_fills,
        Ordering(signal_keys, EXECUTION_ORDER),
        in_entry_window & within_limit,
    ).select(
        *signal_keys,
        col("trade_id").alias("entry_trade_id"),
        to_price("px").alias("entry_price")
    )
    return (
        orders.drop("signalled_at")
        .join(entries, signal_keys, "left")
        .join(
            compute_closing_prices(
                market.trades, signal_contracts, EXIT_PERIOD, "exit_price"
            ),
            DELIVERY,
            "left",
        )
        .withColumn("profit", col("exit_price") - col("entry_price"))
    )


def backtest(market: MarketTables, strategy: Strategy = DEFAULT_STRATEGY) -> DataFrame:
    """Generate and score the strategy's signals over the full history."""
    return score_signals(find_signals(market, strategy), market, strategy)


def compute_equity_curve(outcomes: DataFrame) -> DataFrame:
    """Compute daily profit, cumulative profit and drawdown per area, at 1 MWh per signal."""
    daily = (
        outcomes.filter(all_not_null("profit"))
        .groupBy(AREA, utc_date(PERIOD).alias("delivery_date"))
        .agg(
            count("*").alias("n_signals"),
            count_if(exceeds("profit", 0)).alias("n_wins"),
            F.sum("profit").alias("daily_profit"),
        )
    )
    running_window = Window.partitionBy(AREA).orderBy("delivery_date")
    peak = greatest(F.max("cumulative_profit").over(running_window), lit(0.0))
    cumulative = daily.withColumn(
        "cumulative_profit", F.sum("daily_profit").over(running_window)
    )
    return cumulative.withColumn("drawdown", peak - col("cumulative_profit"))


@job
def signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each signal's simulated fill, if any, and its profit against the last hour's price."""
    return backtest(MarketTables.read(spark, data_dir))


@job
def signal_equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the signal's daily profit, cumulative profit and drawdown per area."""
    return compute_equity_curve(backtest(MarketTables.read(spark, data_dir)))
