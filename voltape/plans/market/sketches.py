"""Approximate trade feed statistics, computed with mergeable sketches of bounded size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
)

from voltape.catalog import job
from voltape.functions.columns import all_not_null
from voltape.functions.times import SECOND, to_micros, micros_between, utc_date
from voltape.functions.units import to_price
from voltape.names import AREA, EXECUTED, PERIOD, RECEIVED
from voltape.plans.market.validation import (
    filter_complete_contracts,
    read_trades_and_contracts,
    clean_trades,
)
from voltape.sources.tables import read_table

PRICE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
DELAY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def estimate_price_quantiles(trades: DataFrame, contracts: DataFrame) -> DataFrame:
    """Estimate price quantiles of each area's valid trades, per delivery date and overall ('all')."""
    enriched = clean_trades(trades).join(
        filter_complete_contracts(contracts), "contract_id"
    )
    prices = enriched.select(
        AREA, utc_date(PERIOD).alias("period"), to_price("px").alias("price")
    )
    summary = prices.groupingSets([[AREA, "period"], [AREA]], AREA, "period").agg(
        count("*").alias("n_trades"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        *_approx_quantiles(col("price"), PRICE_QUANTILES, rank_error=0.002),
    )
    return summary.withColumn(
        "period", coalesce(col("period").cast("string"), lit("all"))
    )


def estimate_delay_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate quantiles of execution-to-arrival latency in seconds, per arrival date."""
    delay = micros_between(EXECUTED, RECEIVED) / to_micros(SECOND)
    return (
        trades.filter(all_not_null(EXECUTED))
        .groupBy(utc_date(RECEIVED).alias("received_date"))
        .agg(
            count("*").alias("n_rows"),
            F.max(delay).alias("max_delay"),
            *_approx_quantiles(delay, DELAY_QUANTILES, rank_error=0.0002),
        )
    )


def estimate_active_contracts(trades: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct contracts per trade date and over a trailing window of ``days`` days."""
    daily = _group_by_trade_date(trades).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("contract_id", DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    is_same_day = col("age") == 0
    return (
        daily.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("trade_date", "age").alias("trade_date"))
        .agg(
            F.max(when(is_same_day, col("n_rows"))).alias("n_rows"),
            F.max(when(is_same_day, _estimate_distinct_count(col("sketch")))).alias(
                "contracts_day"
            ),
            _estimate_distinct_count(hll_union_agg("sketch")).alias("contracts_week"),
        )
        .filter(all_not_null("n_rows"))
    )


def find_heavy_hitter_contracts(trades: DataFrame, share: float = 0.01) -> DataFrame:
    """Return every contract with at least ``share`` of a date's rows, and none with under half that.

    A frequent-items sketch with m counters has an error below 3.5/m of the row count. It is sized
    to keep the error within a tenth of ``share``, and the threshold is midway between the two bounds.
    """
    top_k = lit(round(2 / share))
    n_counters = lit(round(35 / share))
    daily = _group_by_trade_date(trades).agg(
        call_function("approx_top_k", col("contract_id"), top_k, n_counters).alias(
            "top"
        ),
        count("*").alias("day_rows"),
    )
    contract_counts = inline("top").alias("contract_id", "estimated_rows")
    is_heavy_hitter = col("estimated_rows") >= 0.75 * share * col("day_rows")
    return daily.select("trade_date", contract_counts, "day_rows").filter(
        is_heavy_hitter
    )


@job
def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and overall price distributions of each area's trades."""
    return estimate_price_quantiles(*read_trades_and_contracts(spark, data_dir))


@job
def approx_feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail latency from execution to arrival."""
    return estimate_delay_quantiles(read_table(spark, data_dir, "trades"))


@job
def approx_active_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct contracts traded each day and over the trailing week."""
    return estimate_active_contracts(read_table(spark, data_dir, "trades"))


@job
def approx_heavy_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's most frequently traded contracts, with bounded counting error."""
    return find_heavy_hitter_contracts(read_table(spark, data_dir, "trades"))


def _approx_quantiles(
    value: Column, quantiles: Mapping[str, float], rank_error: float
) -> list[Column]:
    estimates = percentile_approx(
        value, list(quantiles.values()), round(1 / rank_error)
    )
    return [estimates[i].alias(name) for i, name in enumerate(quantiles)]


def _estimate_distinct_count(sketch: Column) -> Column:
    # Union the sketch with itself, because an unmerged sketch's estimate depends on update order.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def _group_by_trade_date(trades: DataFrame) -> GroupedData:
    filtered = trades.filter(all_not_null("contract_id", EXECUTED))
    return filtered.groupBy(utc_date(EXECUTED).alias("trade_date"))
