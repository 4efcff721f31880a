"""Predict each hour's actual load as of its deadline, with a prediction interval."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    median,
    min_by,
    percentile_approx,
    try_divide,
    when,
)

from voltape.catalog import job
from voltape.learning.fitting import (
    LinearModel,
    Scale,
    hour_of_day_features,
    fit_least_squares,
    fit_scales,
    split_train_test_by_time,
)
from voltape.names import GRID, PERIOD
from voltape.plans.load.as_known import (
    DEADLINE,
    build_hourly_snapshots,
    snapshot_before_deadline,
)
from voltape.plans.load.error import (
    aggregate_hourly_load,
    union_load_revisions,
    read_load,
)
from voltape.workspace.scratch import materialize

# Lookback windows in hours. Each feature is the median excess over the metered hours in its window.
LOOKBACKS = {"recent_excess": 6, "daily_excess": 26}
INPUT_FEATURES = ["last_excess", *LOOKBACKS]


def excess() -> Column:
    """Return the relative forecast error, ``actual / forecast - 1``.

    Zero readings carry no information, so the result is null unless both values are positive.
    """
    is_valid = (col("actual") > 0) & (col("forecast") > 0)
    return when(is_valid, try_divide("actual", "forecast") - 1)


def build_load_examples(forecast: DataFrame, actual: DataFrame) -> DataFrame:
    """Build one example per grid and hour, labelled with the ``actual`` load.

    ``forecast`` and ``INPUT_FEATURES`` use only data available at the deadline.
    """
    revisions = union_load_revisions(forecast, actual)
    age = col("hours_ahead")
    features = (
        build_hourly_snapshots(revisions, snapshot_before_deadline(DEADLINE))
        .groupBy(GRID, PERIOD)
        .agg(
            F.max(when(age == 0, col("forecast"))).alias("forecast"),
            min_by(excess(), when(excess().isNotNull(), age)).alias("last_excess"),
            *(
                median(when(age <= LOOKBACKS[name], excess())).alias(name)
                for name in LOOKBACKS
            ),
        )
    )
    labels = aggregate_hourly_load(revisions).drop("forecast")
    return features.join(labels, [GRID, PERIOD]).filter(excess().isNotNull())


@dataclass(frozen=True)
class LoadModel:
    """Linear model that predicts a forecast's relative error from the grid's earlier errors.

    One model covers all grids, since the features capture each grid's bias. It therefore works
    for a new grid from its first metered hour, and falls back to hour-of-day features before that.
    """

    scale: Scale
    line: LinearModel = LinearModel()
    band: tuple[float, float] = (0.0, 0.0)

    @classmethod
    def fit(cls, training: DataFrame, coverage: float = 0.8) -> Self:
        """Fit the regression, then an interval containing ``coverage`` of its residuals."""
        model = cls(fit_scales(training, {"excess": excess()})["excess"])
        regression = fit_least_squares(
            training, model._features(), model.scale.limit(excess(), ranges=2)
        )
        tail = (1 - coverage) / 2
        residual = excess() - regression.predict(model._features())
        band = training.agg(percentile_approx(residual, [tail, 1 - tail])).first()[0]
        return replace(model, line=regression, band=tuple(band or model.band))

    def predict(self, offset: float = 0.0) -> Column:
        """Predict the actual load in MW. Pass a ``band`` endpoint as ``offset`` for that bound."""
        return col("forecast") * (1 + offset + self.line.predict(self._features()))

    def _features(self) -> dict[str, Column]:
        return {
            name: self.scale.standardize(name) for name in INPUT_FEATURES
        } | hour_of_day_features()


@job
def learn_load_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a load forecast correction and apply it to the held-out latest hours."""
    model, test = _fit_and_hold_out(spark, data_dir)
    predicted = model.predict().alias("predicted_actual")
    return test.select(GRID, PERIOD, "forecast", "actual", predicted)


@job
def learn_load_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an 80% prediction interval for actual load and apply it to the held-out latest hours."""
    model, test = _fit_and_hold_out(spark, data_dir)
    lower, upper = map(model.predict, model.band)
    bounds = lower.alias("lower_mw"), upper.alias("upper_mw")
    return test.select(GRID, PERIOD, "forecast", "actual", *bounds)


def _fit_and_hold_out(
    spark: SparkSession, data_dir: str
) -> tuple[LoadModel, DataFrame]:
    training, test = split_train_test_by_time(
        materialize(build_load_examples(*read_load(spark, data_dir)))
    )
    return LoadModel.fit(training), test
