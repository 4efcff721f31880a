"""Traded volume by area, product and lead time to delivery."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc, grouping

from voltape.catalog import job
from voltape.functions.times import (
    HOUR,
    MINUTE,
    QUARTER_HOUR,
    to_micros,
    micros_between,
    utc_date,
    floor_steps,
)
from voltape.functions.units import to_megawatts, to_price, traded_volume
from voltape.names import AREA, EXECUTED, PERIOD
from voltape.operators.groups import hint_hash_join
from voltape.operators.indicators import aggregate_trade_totals
from voltape.plans.market.validation import (
    filter_complete_contracts,
    read_trades_and_contracts,
    clean_trades,
)


def aggregate_volume_by_lead_time(trades: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute volume and its cumulative share per area, product and 15-minute lead time bucket."""
    lead_minutes = floor_steps(micros_between(EXECUTED, PERIOD), QUARTER_HOUR) * (
        QUARTER_HOUR // MINUTE
    )
    contract_lookup = filter_complete_contracts(contracts).select(
        "contract_id", AREA, "prod", PERIOD
    )
    by_lead_time = (
        clean_trades(trades)
        .join(hint_hash_join(contract_lookup), "contract_id")
        .groupBy(AREA, "prod", lead_minutes.alias("lead_minutes"))
        .agg(
            count("*").alias("n_trades"),
            count_distinct(PERIOD).alias("n_deliveries"),
            traded_volume().alias("volume"),
        )
    )
    cumulative_window = Window.partitionBy(AREA, "prod").orderBy(desc("lead_minutes"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("volume").over(cumulative_window) / F.sum("volume").over(total_window)
    return by_lead_time.withColumn("cumulative_share", share)


def roll_up_energy(trades: DataFrame, contracts: DataFrame) -> DataFrame:
    """Roll up energy and turnover by area, product and date; ``detail`` counts the grouping columns."""
    levels = [AREA, "prod", "delivery_date"]
    delivery_hours = micros_between(PERIOD, "dlvryend") / to_micros(HOUR)
    per_contract = (
        aggregate_trade_totals(clean_trades(trades), ["contract_id"], "px", "qty")
        .join(
            filter_complete_contracts(contracts).filter(delivery_hours > 0),
            "contract_id",
        )
        .withColumn("delivery_date", utc_date(PERIOD))
    )
    energy = F.sum(to_megawatts("volume") * delivery_hours)
    turnover = F.sum(to_price(to_megawatts("turnover")) * delivery_hours)
    rolled_up = per_contract.rollup(*levels).agg(
        sum(1 - grouping(level) for level in levels).cast("int").alias("detail"),
        F.sum("n_trades").alias("n_trades"),
        count("*").alias("n_contracts"),
        energy.alias("energy_mwh"),
        turnover.alias("turnover"),
        (turnover / energy).alias("mean_price"),
    )
    return rolled_up.select("detail", *rolled_up.drop("detail").columns)


@job
def liquidity_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traded volume by lead time to delivery, per area and product."""
    return aggregate_volume_by_lead_time(*read_trades_and_contracts(spark, data_dir))


@job
def traded_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traded energy and turnover by area, product and day, with subtotals and a grand total."""
    return roll_up_energy(*read_trades_and_contracts(spark, data_dir))
