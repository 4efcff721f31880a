"""Per-delivery features at the deadline and post-deadline labels, for research and modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by, min_by, when

from voltape.catalog import job
from voltape.names import DELIVERY
from voltape.plans.research.diagnostics import get_point_in_time_errors
from voltape.plans.research.outcomes import compute_closing_prices
from voltape.plans.signal.strategy import DEFAULT_STRATEGY, Strategy
from voltape.plans.signal.tape import build_flagged_tape, select_product_contracts
from voltape.sources.tables import MarketTables

FEATURES = ["n_trades", "vwap_short", "vwap_gap", "ema_gap", "spot_gap", "known_delta"]


def build_deadline_features(
    market: MarketTables, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Build each traded delivery's features at its deadline, with later prices as labels.

    The ``FEATURES`` come from the last tape row and the point-in-time load error. ``choppiness`` is
    the mean absolute deviation of price from the short EMA, and ``flagged_price`` is the short VWAP
    at the first flagged trade. Only ``closing_price`` and ``price_move`` look past the deadline.
    """
    vwap_short = col("vwap_short")
    feature_exprs = {
        "vwap_short": vwap_short,
        "vwap_gap": vwap_short - col("vwap_long"),
        "ema_gap": col("ema_short") - col("ema_long"),
        "spot_gap": vwap_short - col("spot"),
    }
    tape_features = (
        build_flagged_tape(
            market.trades, market.contract_info, market.day_ahead, strategy
        )
        .groupBy(*DELIVERY)
        .agg(
            count("*").alias("n_trades"),
            *(max_by(expr, "seq").alias(name) for name, expr in feature_exprs.items()),
            avg(F.abs(col("price") - col("ema_short"))).alias("choppiness"),
            min_by(vwap_short, when(col("signal"), col("seq"))).alias("flagged_price"),
        )
    )
    load_errors = get_point_in_time_errors(market, strategy).withColumnRenamed(
        "forecasted_delta", "known_delta"
    )
    product_contracts = select_product_contracts(market.contract_info, strategy.product)
    closing_prices = compute_closing_prices(
        market.trades, product_contracts, strategy.closes, "closing_price"
    )
    return (
        tape_features.join(load_errors, DELIVERY, "left")
        .join(closing_prices, DELIVERY, "left")
        .withColumn("price_move", col("closing_price") - vwap_short)
    )


@job
def delivery_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return indicators and load error at each delivery's deadline, and the later price move."""
    features = build_deadline_features(MarketTables.read(spark, data_dir))
    return features.select(*DELIVERY, *FEATURES, "closing_price", "price_move")
