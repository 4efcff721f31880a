"""Identify market regimes at the deadline and measure the momentum hit rate in each."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, get, lit

from voltape.catalog import job
from voltape.functions.numbers import exceeds
from voltape.learning.fitting import (
    clamp,
    fit_centroids,
    nearest_centroid,
    split_train_test_by_time,
    standardize_by,
)
from voltape.names import AREA, DELIVERY
from voltape.operators.revisions import union_with_source
from voltape.plans.research.features import build_deadline_features
from voltape.sources.tables import MarketTables
from voltape.workspace.scratch import materialize

PRICE_FEATURES = ["trend", "spot_distance", "choppiness"]
REGIME_FEATURES = [*PRICE_FEATURES, "load_surprise"]
CALM = "calm"
TRENDING = "trending"
STRESSED = "stressed"

# Clamp scores to this many IQRs so that a few spikes can't form their own cluster.
_SCORE_LIMIT = 2.0


def label_regimes(deadline_features: DataFrame) -> DataFrame:
    """Label each ``build_deadline_features`` row with a ``regime`` and its per-area statistics.

    Features are standardized per area. The price features are correlated, so k-means runs on two
    dimensions: their mean and the load surprise. ``n_flagged`` counts flagged deliveries, and
    ``hit_rate`` is the fraction that closed above their flagged price. The latest fifth of the
    hours is marked ``is_test`` and excluded from both the fit and the statistics.
    """
    derived_columns = {
        "trend": F.abs("ema_gap"),
        "spot_distance": F.abs("spot_gap"),
        "load_surprise": F.abs("known_delta"),
        "paid": exceeds("closing_price", col("flagged_price")).cast("int"),
    }
    features = materialize(
        deadline_features.withColumns(derived_columns).select(
            *DELIVERY, *REGIME_FEATURES, "paid"
        )
    )
    training, test = split_train_test_by_time(features)
    combined = union_with_source({False: training, True: test}, "is_test")
    *price_scores, load_score = (
        clamp(col("scores")[i], _SCORE_LIMIT) for i in range(len(REGIME_FEATURES))
    )
    state = array(sum(price_scores) / len(price_scores), load_score)
    standardized = materialize(
        standardize_by(combined, training, AREA, REGIME_FEATURES).withColumn(
            "state", state
        )
    )

    centroids = fit_centroids(standardized.filter(~col("is_test")), "state", k=3)
    names = _name_clusters(np.array(centroids)) if centroids else [CALM]
    labelled = standardized.withColumn(
        "regime", get(lit(names), nearest_centroid("state", centroids))
    )
    regime_stats = (
        labelled.filter(~col("is_test"))
        .groupBy(AREA, "regime")
        .agg(count("paid").alias("n_flagged"), avg("paid").alias("hit_rate"))
    )
    return (
        labelled.join(regime_stats, [AREA, "regime"], "left")
        .fillna(0, ["n_flagged"])
        .select(
            *DELIVERY, "regime", "is_test", *REGIME_FEATURES, "n_flagged", "hit_rate"
        )
    )


@job
def learn_market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each delivery as calm, trending or stressed, with that regime's momentum hit rate."""
    return label_regimes(build_deadline_features(MarketTables.read(spark, data_dir)))


def _name_clusters(centroids: np.ndarray) -> list[str]:
    """Return a regime name for each centroid.

    The centroid with the lowest total score is calm. Of the others, the one with the highest load
    score minus price score is stressed, and the rest are trending.
    """
    names = np.full(len(centroids), TRENDING, dtype=object)
    price_scores, load_scores = centroids.T
    calm_index = (price_scores + load_scores).argmin()
    stress_scores = load_scores - price_scores
    stress_scores[calm_index] = -np.inf
    names[stress_scores.argmax()] = STRESSED
    names[calm_index] = CALM
    return names.tolist()
