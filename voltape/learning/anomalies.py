"""Anomaly detection for deliveries whose monitored trading may indicate artificial momentum."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    sqrt,
    struct,
    zeroifnull,
)

from voltape.catalog import job
from voltape.functions.times import MINUTE, floor_time
from voltape.functions.units import to_megawatts, to_price
from voltape.learning.fitting import MAX_PLAUSIBLE_IQRS, clamp, standardize_by
from voltape.names import AREA, DELIVERY, EXECUTED, PERIOD
from voltape.operators.groups import Ordering
from voltape.operators.running import row_number, with_running_columns
from voltape.plans.market.validation import (
    read_trades_and_contracts,
    get_contract_trades,
)
from voltape.plans.signal.strategy import DEFAULT_STRATEGY, Strategy
from voltape.plans.signal.tape import select_product_contracts
from voltape.workspace.scratch import materialize

PATTERNS = ["activity", "price_spike", "small_trade_premium", "large_trade", "burst"]

# Added to the covariance diagonal so that a constant feature can't make the matrix singular.
_NOISE_FLOOR = 0.05


def trading_patterns(
    trades: DataFrame, contracts: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Compute roughly log-scaled ``PATTERNS`` features from each delivery's valid tape trades.

    The features are trade count, maximum minus mean price, mean price minus VWAP, maximum minus
    mean trade size, and peak trades per minute.
    """
    px = col("px").cast("double")
    qty = col("qty").cast("double")
    minute_stats = (
        get_contract_trades(
            trades, select_product_contracts(contracts, strategy.product)
        )
        .filter(strategy.in_watched_trading())
        .groupBy(*DELIVERY, floor_time(EXECUTED, MINUTE))
        .agg(
            count("*").alias("n"),
            F.sum(px).alias("prices"),
            F.max(px).alias("top_price"),
            F.sum(qty).alias("lots"),
            F.max(qty).alias("top_lots"),
            F.sum(px * qty).alias("turnover"),
        )
    )
    n_trades = F.sum("n")
    mean_price = F.sum("prices") / n_trades
    vwap = F.sum("turnover") / F.sum("lots")
    return minute_stats.groupBy(*DELIVERY).agg(
        n_trades.alias("n_trades"),
        log(n_trades).alias("activity"),
        asinh(to_price(F.max("top_price") - mean_price)).alias("price_spike"),
        asinh(to_price(mean_price - vwap)).alias("small_trade_premium"),
        asinh(to_megawatts(F.max("top_lots") - F.sum("lots") / n_trades)).alias(
            "large_trade"
        ),
        log(F.max("n")).alias("burst"),
    )


def rank_anomalies(features: DataFrame) -> DataFrame:
    """Score each delivery, identify its ``main_pattern``, and rank it within its area for review.

    The ``score`` is the Mahalanobis distance of the features from the area's baseline. Covariance
    is estimated from the data, so a burst contributes less when overall activity is also high.
    """
    features = materialize(features)
    scaled = standardize_by(features, features, AREA, PATTERNS)
    scores = [col("scores")[i] for i in range(len(PATTERNS))]
    clamped = [clamp(score, MAX_PLAUSIBLE_IQRS) for score in scores]
    moments = scaled.agg(
        *(zeroifnull(avg(a * b)) for a in clamped for b in clamped)
    ).first()
    covariance = np.reshape(list(moments), (len(scores), -1)) + _NOISE_FLOOR * np.eye(
        len(scores)
    )
    whitening = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    whitened = [
        sum(weight * score for weight, score in zip(row, scores)) for row in whitening
    ]

    magnitudes = (
        struct(F.abs(score), lit(name).alias("name"))
        for score, name in zip(scores, PATTERNS)
    )
    scored = scaled.withColumns(
        {
            "score": sqrt(sum(component * component for component in whitened)),
            "main_pattern": greatest(*magnitudes)["name"],
        }
    ).withColumn("ordinariness", -col("score"))
    by_score_desc = Ordering([AREA], ["ordinariness", PERIOD])
    ranked = with_running_columns(
        scored, by_score_desc, {"review_rank": row_number()}, features
    )
    return ranked.select(*DELIVERY, "n_trades", "score", "main_pattern", "review_rank")


@job
def learn_unusual_trading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank deliveries by anomalies in trade price, size and timing."""
    return rank_anomalies(trading_patterns(*read_trades_and_contracts(spark, data_dir)))
