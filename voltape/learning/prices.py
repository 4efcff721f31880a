"""Predict a delivery's price movement after the deadline."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when, zeroifnull

from voltape.catalog import job
from voltape.functions.columns import all_not_null
from voltape.functions.numbers import exceeds
from voltape.learning.fitting import (
    LinearModel,
    Scale,
    hour_of_day_features,
    fit_least_squares,
    fit_logistic,
    fit_scales,
    split_train_test_by_time,
)
from voltape.names import DELIVERY
from voltape.plans.research.features import FEATURES, build_deadline_features
from voltape.sources.tables import MarketTables
from voltape.workspace.scratch import materialize


def went_up() -> Column:
    """Return whether the closing price exceeded the price at the deadline."""
    return exceeds("price_move", 0)


@dataclass(frozen=True)
class DirectionModel:
    """Logistic regression that predicts the probability of a price rise from deadline features."""

    scales: Mapping[str, Scale]
    odds: LinearModel

    @classmethod
    def fit(cls, training: DataFrame) -> Self:
        scales = _fit_scales(training)
        return cls(scales, fit_logistic(training, _features(scales), went_up()))

    def predict(self) -> Column:
        return self.odds.probability(_features(self.scales))


@dataclass(frozen=True)
class ClosingPriceModel:
    """Model of the closing price as a baseline price plus a linear drift.

    The baseline is the short-window VWAP. A VWAP implausibly far from spot indicates an outlier
    trade, so spot is used instead. Price moves are clamped during training so that a few extreme
    hours don't dominate the drift.
    """

    scales: Mapping[str, Scale]
    drift: LinearModel

    @classmethod
    def fit(cls, training: DataFrame) -> Self:
        scales = _fit_scales(training)
        price_move = col("closing_price") - _credible_price(scales)
        clamped_move = scales["price_move"].limit(price_move, ranges=2)
        return cls(scales, fit_least_squares(training, _features(scales), clamped_move))

    def predict(self) -> Column:
        return _credible_price(self.scales) + self.drift.predict(_features(self.scales))


@job
def learn_price_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a price rise after the deadline for the held-out latest hours."""
    training, test = _load_train_test(spark, data_dir)
    probability = DirectionModel.fit(training).predict()
    return test.select(
        *DELIVERY, went_up().alias("went_up"), probability.alias("probability")
    )


@job
def learn_closing_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each delivery's closing price (last two hours) for the held-out latest hours."""
    training, test = _load_train_test(spark, data_dir)
    predicted = ClosingPriceModel.fit(training).predict()
    return test.select(
        *DELIVERY, "vwap_short", "closing_price", predicted.alias("predicted_price")
    )


def _load_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    deadline_features = build_deadline_features(MarketTables.read(spark, data_dir))
    return split_train_test_by_time(
        materialize(deadline_features.filter(all_not_null("price_move")))
    )


def _fit_scales(training: DataFrame) -> dict[str, Scale]:
    return fit_scales(training, {name: col(name) for name in [*FEATURES, "price_move"]})


def _features(scales: Mapping[str, Scale]) -> dict[str, Column]:
    return {
        name: scales[name].standardize(name) for name in FEATURES
    } | hour_of_day_features(harmonics=1)


def _credible_price(scales: Mapping[str, Scale]) -> Column:
    outlier_gap = when(~scales["spot_gap"].is_plausible("spot_gap"), col("spot_gap"))
    return col("vwap_short") - zeroifnull(outlier_gap)
