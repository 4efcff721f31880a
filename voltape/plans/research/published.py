"""Latest revisions, fills and agreement for all strategies' signals in the star schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from voltape.catalog import job
from voltape.functions.columns import all_not_null, has_labels
from voltape.functions.units import TICKS_PER_EUR, traded_volume
from voltape.names import (
    AREA,
    DELIVERY,
    EXECUTED,
    EXECUTION_ORDER,
    INSERTED,
    PERIOD,
    VALUE,
)
from voltape.operators.groups import join_groups
from voltape.plans.market.prices import select_hourly_prints
from voltape.plans.market.validation import read_trades_and_contracts
from voltape.plans.signal.publish import FLAG, LIMIT_PRICE
from voltape.sources.tables import read_table
from voltape.warehouse.dimensions import Dimensions
from voltape.workspace.scratch import materialize

SIGNAL_LABELS = [
    "strategy",
    "direction",
    "product_type",
    "granularity",
    "data_provider",
]
HOURLY_SIGNAL_FILTER = {"product_type": "XBID", "granularity": "60_MIN"}
BUY, SELL = "BUY", "SELL"


def get_latest_signals(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return one row per delivery and label combination, with its latest limit price and flag."""

    def latest_value(value_type: str, column: str) -> Column:
        revision_key = when(
            col("value_type") == value_type, struct(INSERTED, "fact_id")
        )
        return max_by(column, revision_key)

    signal_facts = facts.filter(
        col("value_type").isin(LIMIT_PRICE, FLAG) & all_not_null(PERIOD)
    )
    return (
        dimensions.with_names(signal_facts, [AREA, *SIGNAL_LABELS])
        .groupBy(*DELIVERY, *SIGNAL_LABELS)
        .agg(
            latest_value(LIMIT_PRICE, VALUE).alias("limit_price"),
            latest_value(FLAG, VALUE).alias("regulation_state"),
            latest_value(LIMIT_PRICE, INSERTED).alias("published_at"),
            latest_value(LIMIT_PRICE, "fact_id").alias("price_fact_id"),
        )
    )


def read_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact and dimension tables in ``data_dir`` and apply ``get_latest_signals``."""
    dimensions = Dimensions.read(spark, data_dir)
    return get_latest_signals(read_table(spark, data_dir, "fact_signal"), dimensions)


def compute_limit_fills(
    signals: DataFrame, trades: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Compute the count, volume and first match of later trades within each hourly limit price.

    A delivery has one limit per strategy, direction and provider, so the join fan-out per trade is
    bounded by the cardinality of the label dimension.
    """
    signal_columns = ["price_fact_id", *DELIVERY, "strategy", "direction"]
    is_tradable = col("direction").isin(BUY, SELL) & has_labels(HOURLY_SIGNAL_FILTER)
    limits = signals.filter(is_tradable & all_not_null("limit_price"))
    limits = materialize(limits.select(*signal_columns, "limit_price", "published_at"))
    hourly_trades = (
        select_hourly_prints(trades, contracts)
        .filter(col(EXECUTED) <= col(PERIOD))
        .distinct()
    )

    price = col("px").cast("decimal(19,0)") / TICKS_PER_EUR
    limit_price = col("limit_price")
    within_limit = when(col("direction") == BUY, price <= limit_price).otherwise(
        price >= limit_price
    )
    fills = (
        join_groups(hourly_trades, limits, DELIVERY)
        .filter((col(EXECUTED) > col("published_at")) & within_limit)
        .groupBy("price_fact_id")
        .agg(
            count("*").alias("n_matches"),
            traded_volume().alias("matched_volume"),
            min_by("trade_id", struct(*EXECUTION_ORDER)).alias("first_trade_id"),
            F.min(EXECUTED).alias("first_match_at"),
        )
    )
    limits_with_fills = limits.select(*signal_columns).join(
        fills, "price_fact_id", "left"
    )
    return limits_with_fills.fillna(0, ["n_matches", "matched_volume"])


def compute_strategy_agreement(signals: DataFrame) -> DataFrame:
    """Count shared, agreeing and opposing deliveries for each area and pair of strategies.

    Deliveries are pre-aggregated by their pattern of (strategy, direction) entries, so pairs are
    generated once per pattern. A pattern has at most one entry per strategy in the label dimension.
    """
    directions = (
        signals.filter(
            (col("regulation_state") == 1) & col("direction").isin(BUY, SELL)
        )
        .groupBy(*DELIVERY, "strategy")
        .agg(
            F.min("direction").alias("stance"), F.max("direction").alias("other_stance")
        )
        .filter(col("stance") == col("other_stance"))
    )
    pattern_entries = (
        directions.groupBy(*DELIVERY)
        .agg(sort_array(collect_list(struct("strategy", "stance"))).alias("pattern"))
        .groupBy(AREA, "pattern")
        .agg(count("*").alias("n"))
        .select("*", inline("pattern"))
    )
    later_entries = F.filter(
        "pattern", lambda entry: entry["strategy"] > col("strategy")
    )
    is_same_direction = col("stance") == col("stance_b")
    pairs = (
        pattern_entries.select(
            "*", inline(later_entries).alias("strategy_b", "stance_b")
        )
        .groupBy(AREA, col("strategy").alias("strategy_a"), "strategy_b")
        .agg(
            F.sum("n").alias("n_shared"),
            F.sum(when(is_same_direction, col("n")).otherwise(0)).alias("n_same"),
        )
    )
    totals = pattern_entries.groupBy(AREA, "strategy").agg(F.sum("n").alias("n"))
    for side in ("a", "b"):
        side_totals = totals.withColumnsRenamed(
            {"strategy": f"strategy_{side}", "n": f"n_{side}"}
        )
        pairs = pairs.join(side_totals, [AREA, f"strategy_{side}"])
    n_shared = col("n_shared")
    return pairs.select(
        *(AREA, "strategy_a", "strategy_b", "n_shared", "n_same"),
        (n_shared - col("n_same")).alias("n_opposed"),
        (n_shared / (col("n_a") + col("n_b") - n_shared)).alias("overlap"),
    )


@job
def current_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published signal's latest revision, with dimension keys resolved to labels."""
    return read_signals(spark, data_dir)


@job
def published_limit_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first match time and matched volume for each published limit price."""
    return compute_limit_fills(
        read_signals(spark, data_dir), *read_trades_and_contracts(spark, data_dir)
    )


@job
def strategy_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often two strategies signal the same delivery, and whether they agree."""
    return compute_strategy_agreement(read_signals(spark, data_dir))
