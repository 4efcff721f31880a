"""Price indices, cross-product and cross-border spreads, and price outliers."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    greatest,
    lit,
    sqrt,
    struct,
    when,
)

from voltape.catalog import job
from voltape.functions.numbers import sum_or_zero, weighted_mean
from voltape.functions.times import HOUR, QUARTER_HOUR, shift_time
from voltape.functions.units import (
    TICKS_PER_EUR,
    average_price,
    to_price,
    traded_volume,
)
from voltape.names import AREA, DELIVERY, EXECUTED, EXECUTION_ORDER, PERIOD
from voltape.operators.asof import asof_join
from voltape.operators.groups import hint_hash_join, join_groups, estimate_task_count
from voltape.operators.medians import exact_median
from voltape.operators.running import lag, with_running_columns
from voltape.plans.flows.current import get_neighbour_pairs, read_flow_revisions
from voltape.plans.market.averages import compute_delivery_averages
from voltape.plans.market.validation import (
    filter_complete_trades,
    read_trades_and_contracts,
    clean_trades,
)
from voltape.plans.signal.strategy import HOURLY_PRODUCT
from voltape.plans.signal.tape import TAPE_ORDER, select_product_contracts
from voltape.plans.spot.hourly import compute_hourly_spot
from voltape.sources.tables import read_table
from voltape.workspace.scratch import materialize

QUARTER_PRODUCT = "Quarter_Power"
QUARTERS_PER_HOUR = 4


def select_hourly_prints(
    trades: DataFrame, contracts: DataFrame, product: str = HOURLY_PRODUCT
) -> DataFrame:
    """Select the hourly product's complete trades by delivery, at any lead time, keeping duplicates."""
    deliveries = hint_hash_join(select_product_contracts(contracts, product))
    product_trades = filter_complete_trades(trades).join(deliveries, "contract_id")
    return product_trades.select(*DELIVERY, *EXECUTION_ORDER, "px", "qty")


def compute_price_indices(
    trades: DataFrame, contracts: DataFrame, spot: DataFrame
) -> DataFrame:
    """Compute VWAP indices, volatility and premium over spot from trades up to each delivery's start."""
    prints = select_hourly_prints(trades, contracts).filter(
        col(EXECUTED) <= col(PERIOD)
    )
    lagged = with_running_columns(
        prints, TAPE_ORDER, {"before": lag(struct("trade_id", "px"))}
    )
    # Duplicate trades are adjacent in this sort order, so deduplication needs no shuffle.
    is_duplicate = col("trade_id").eqNullSafe(col("before.trade_id"))
    price_change = col("px").cast("double") - col("before.px")
    return (
        lagged.filter(~is_duplicate)
        .groupBy(*DELIVERY)
        .agg(
            traded_volume().alias("volume"),
            average_price().alias("index_full"),
            average_price(col(EXECUTED) >= shift_time(PERIOD, -3 * HOUR)).alias(
                "index_3h"
            ),
            average_price(col(EXECUTED) >= shift_time(PERIOD, -HOUR)).alias("index_1h"),
            to_price(sqrt(sum_or_zero(price_change * price_change))).alias(
                "volatility"
            ),
        )
        .join(spot, DELIVERY, "left")
        .withColumn("premium", col("index_full") - col("spot"))
    )


def detect_price_spikes(
    trades: DataFrame,
    min_trades: int = 10,
    mad_multiple: float = 10,
    min_deviation: float = 50,
) -> DataFrame:
    """Return trades whose prices are outliers relative to their contract's median.

    The deviation must exceed both ``min_deviation`` EUR/MWh and ``mad_multiple`` times the median
    absolute deviation (MAD). Both medians are computed from each contract's price histogram
    rather than from individual trades.
    """
    contract_key = ["contract_id"]
    histogram = materialize(clean_trades(trades).groupBy("contract_id", "px").count())
    medians = exact_median(histogram, contract_key, "px", "count").filter(
        col("n_values") >= min_trades
    )
    median_prices = materialize(
        medians.select("contract_id", col("median").alias("centre"))
    )
    deviation = col("px") - col("centre")
    abs_deviations = join_groups(histogram, median_prices, contract_key).withColumn(
        "distance", F.abs(deviation)
    )
    mad_by_contract = exact_median(
        abs_deviations, [*contract_key, "centre"], "distance", "count"
    )
    threshold = greatest(
        mad_multiple * col("median"), lit(min_deviation * TICKS_PER_EUR)
    )
    return (
        join_groups(filter_complete_trades(trades), mad_by_contract, contract_key)
        .filter(F.abs(deviation) > threshold)
        .select(
            "trade_id",
            "contract_id",
            to_price("px").alias("price"),
            to_price("centre").alias("median_price"),
            to_price("median").alias("mad"),
            to_price(deviation).alias("deviation"),
        )
        .distinct()
    )


def compare_hourly_and_quarter_prices(
    trades: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Compare each hour's VWAP with the mean of its four quarter-hour VWAPs, where all five traded."""
    product_contracts = contracts.filter(
        col("prod").isin(HOURLY_PRODUCT, QUARTER_PRODUCT)
    )
    is_hourly = col("prod") == HOURLY_PRODUCT
    # Hourly deliveries need not start on the hour, so explode each quarter to all candidate starts.
    candidate_starts = array(
        *(shift_time(PERIOD, -i * QUARTER_HOUR) for i in range(QUARTERS_PER_HOUR))
    )
    hour_price = F.max(when(is_hourly, col("wap")))
    quarters_price = avg(when(~is_hourly, col("wap")))
    return (
        compute_delivery_averages(clean_trades(trades), product_contracts)
        .withColumn(
            PERIOD, explode(when(is_hourly, array(PERIOD)).otherwise(candidate_starts))
        )
        .groupBy(*DELIVERY)
        .agg(
            hour_price.alias("hour_price"),
            quarters_price.alias("quarters_price"),
            (hour_price - quarters_price).alias("spread"),
            F.min("volume").alias("matched_volume"),
            count("*").alias("n_products"),
        )
        .filter(col("n_products") == 1 + QUARTERS_PER_HOUR)
        .drop("n_products")
    )


def compute_border_spreads(
    trades: DataFrame,
    contracts: DataFrame,
    borders: DataFrame,
    max_age: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Aggregate price spreads to the neighbouring area's latest trade, per border and delivery."""
    # Sort first: prints are shuffled once per neighbour below and compress far better when sorted.
    n_tasks = estimate_task_count(trades.sparkSession, trades.count())
    sort_cols = TAPE_ORDER.columns
    range_partitioned = select_hourly_prints(trades, contracts).repartitionByRange(
        n_tasks, *sort_cols
    )
    prints = materialize(range_partitioned.distinct().sortWithinPartitions(*sort_cols))
    # Emit one as-of probe per trade and neighbour; the area dimension table bounds the fan-out.
    probes = prints.join(borders, AREA).select(
        col(AREA).alias("home"),
        col("neighbour_area").alias(AREA),
        *(PERIOD, EXECUTED, "px", "qty"),
    )
    joined = asof_join(
        probes, EXECUTED, prints, TAPE_ORDER, [EXECUTED, "px"], stored=True
    )
    spread = col("px").cast("double") - col("quote.px")
    return (
        joined.filter(col("quote")[EXECUTED] >= shift_time(EXECUTED, -max_age))
        .groupBy(col("home").alias(AREA), col(AREA).alias("neighbour_area"), PERIOD)
        .agg(
            count("*").alias("n_trades"),
            to_price(weighted_mean(spread, "qty")).alias("mean_spread"),
            to_price(F.max(F.abs(spread))).alias("max_abs_spread"),
        )
    )


@job
def intraday_price_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hourly delivery's intraday price indices, volatility and premium over spot."""
    spot = compute_hourly_spot(read_table(spark, data_dir, "day_ahead"))
    return compute_price_indices(*read_trades_and_contracts(spark, data_dir), spot)


@job
def price_spike_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades priced far enough from their contract's median to cause false momentum signals."""
    return detect_price_spikes(read_table(spark, data_dir, "trades"))


@job
def quarter_hour_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hour's traded price with the traded prices of its four quarter-hours."""
    return compare_hourly_and_quarter_prices(
        *read_trades_and_contracts(spark, data_dir)
    )


@job
def cross_border_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly trades' spread to the neighbouring area's latest trade, per border and hour."""
    borders = materialize(get_neighbour_pairs(read_flow_revisions(spark, data_dir)))
    return compute_border_spreads(*read_trades_and_contracts(spark, data_dir), borders)
