"""Validation, deduplication and data quality metrics for the raw trade feed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from voltape.catalog import job
from voltape.functions.columns import all_not_null, require_columns
from voltape.functions.times import shift_time, utc_date
from voltape.functions.units import in_market_units
from voltape.names import AREA, DELIVERY, EXECUTED, EXECUTION_ORDER, PERIOD, RECEIVED
from voltape.operators.groups import hint_hash_join, repartition_by_row_count
from voltape.plans.signal.strategy import DEFAULT_STRATEGY, Strategy
from voltape.sources.store import AppendTable, AppendResult
from voltape.sources.tables import read_tables
from voltape.workspace.scratch import create_scratch_folder

TRADE_FACT_COLUMNS = ["trade_id", "contract_id", EXECUTED, "px", "qty"]
VALID_COLUMNS = [
    "trade_id",
    "contract_id",
    *DELIVERY,
    "prod",
    EXECUTED,
    "price",
    "qt",
    RECEIVED,
]
LATE_ARRIVAL_THRESHOLD = timedelta(seconds=30)


def read_trades_and_contracts(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the ``trades`` and ``contract_info`` tables."""
    return read_tables(spark, data_dir, "trades", "contract_info")


def filter_complete_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a contract ID, execution time, price and positive quantity.

    Re-sent trades are not deduplicated, which doesn't affect min, max or last prices.
    """
    require_columns(trades, TRADE_FACT_COLUMNS, "trades")
    return trades.filter(all_not_null("contract_id", EXECUTED, "px") & (col("qty") > 0))


def clean_trades(trades: DataFrame) -> DataFrame:
    """Return complete, deduplicated trades in exchange units, even for unlisted contracts."""
    complete_trades = filter_complete_trades(trades).select(*TRADE_FACT_COLUMNS)
    return repartition_by_row_count(
        complete_trades, TRADE_FACT_COLUMNS, trades.count()
    ).distinct()


def filter_complete_contracts(contracts: DataFrame) -> DataFrame:
    """Keep contracts with a non-null area, product and delivery start."""
    require_columns(
        contracts, ["contract_id", AREA, "prod", "dlvrystart"], "contract_info"
    )
    complete_contracts = contracts.filter(all_not_null(AREA, "prod", "dlvrystart"))
    return complete_contracts.withColumnRenamed("dlvrystart", PERIOD)


def get_contract_trades(trades: DataFrame, contracts: DataFrame) -> DataFrame:
    """Join complete trades to the given contracts, drop ``contract_id`` and deduplicate.

    If the join key were kept, Spark would reuse the join's partitioning to deduplicate and could
    not split a skewed contract's partition. A large feed is repartitioned by trade before
    deduplication, so the task that joins a skewed contract doesn't hold its trades in memory.
    """
    joined = (
        filter_complete_trades(trades)
        .select(*TRADE_FACT_COLUMNS)
        .join(hint_hash_join(contracts), "contract_id")
    )
    repartitioned = repartition_by_row_count(
        joined.drop("contract_id"), EXECUTION_ORDER, trades.count()
    )
    return repartitioned.distinct()


def validate_trades(
    trades: DataFrame, contracts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return deduplicated valid trades in market units, and invalid trades with a ``reason``."""
    require_columns(trades, [*TRADE_FACT_COLUMNS, RECEIVED], "trades")
    raw_trades = trades.select(*TRADE_FACT_COLUMNS, RECEIVED)

    def with_rejection_reason(df: DataFrame) -> DataFrame:
        return df.join(
            _build_contract_lookup(contracts), "contract_id", "left"
        ).withColumn("reason", _rejection_reason())

    valid = in_market_units(
        with_rejection_reason(raw_trades.distinct()).filter(isnull("reason"))
    )
    invalid = (
        with_rejection_reason(raw_trades)
        .filter(all_not_null("reason"))
        .dropDuplicates(["trade_id"])
    )
    return valid.select(*VALID_COLUMNS), invalid.select(*raw_trades.columns, "reason")


def write_validated_trades(
    trades: DataFrame, contracts: DataFrame, output_dir: str
) -> tuple[AppendResult, AppendResult]:
    """Validate trades and append them to ``valid_trades`` and ``quarantine`` in ``output_dir``."""
    spark = trades.sparkSession
    valid, invalid = validate_trades(trades, contracts)
    return (
        AppendTable(spark, f"{output_dir}/valid_trades", valid.schema, PERIOD).append(
            valid
        ),
        AppendTable(spark, f"{output_dir}/quarantine", invalid.schema).append(invalid),
    )


def compute_feed_quality(
    trades: DataFrame, contracts: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Count raw rows, distinct trades and each type of data quality issue per received date."""
    received = col(RECEIVED)
    executed = col(EXECUTED)
    in_strategy_scope = (
        col("prod") == strategy.product
    ) & strategy.in_watched_trading()
    return (
        trades.groupBy(*TRADE_FACT_COLUMNS, RECEIVED)
        .agg(count("*").alias("copies"))
        .join(_build_contract_lookup(contracts), "contract_id", "left")
        .groupBy(utc_date(RECEIVED).alias("received_date"))
        .agg(
            F.sum("copies").alias("n_rows"),
            count("*").alias("n_trades"),
            count_if(isnull("is_listed")).alias("n_unknown_contract"),
            count_if(~all_not_null(EXECUTED, "px", "qty")).alias("n_incomplete"),
            count_if(col("qty") <= 0).alias("n_bad_quantity"),
            count_if(received > shift_time(executed, LATE_ARRIVAL_THRESHOLD)).alias(
                "n_late"
            ),
            count_if(received < executed).alias("n_early"),
            count_if(in_strategy_scope & (received >= strategy.deadline())).alias(
                "n_missed_deadline"
            ),
        )
    )


@job
def validated_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated valid trades, quarantine invalid ones and return the stored valid rows."""
    valid_result, _ = write_validated_trades(
        *read_trades_and_contracts(spark, data_dir),
        create_scratch_folder(spark, "validation"),
    )
    return valid_result.rows


@job
def trade_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's daily duplicates, unknown contracts, invalid values and late arrivals."""
    return compute_feed_quality(*read_trades_and_contracts(spark, data_dir))


def _build_contract_lookup(contracts: DataFrame) -> DataFrame:
    require_columns(
        contracts, ["contract_id", AREA, "prod", "dlvrystart"], "contract_info"
    )
    lookup = contracts.select(
        "contract_id", AREA, "prod", col("dlvrystart").alias(PERIOD)
    )
    return lookup.withColumn("is_listed", lit(True))


def _rejection_reason() -> Column:
    return (
        when(isnull("is_listed"), "unknown_contract")
        .when(~all_not_null(AREA, "prod", PERIOD), "incomplete_contract")
        .when(isnull(EXECUTED), "missing_execution_time")
        .when(isnull("px"), "missing_price")
        .when(isnull("qty"), "missing_quantity")
        .when(col("qty") <= 0, "quantity_not_positive")
    )
