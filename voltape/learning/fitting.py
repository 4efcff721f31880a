"""Shared model utilities: time-based train/test split, robust scaling and MLlib linear models.

A fitted model holds only a few coefficients and predicts through a column expression, so it can
be serialized as text and applied to a stream.
"""

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    coalesce,
    col,
    cos,
    count,
    desc,
    exp,
    lit,
    nullifzero,
    percentile_approx,
    sin,
    transform,
    unix_micros,
    when,
    zeroifnull,
    zip_with,
)

from voltape.functions.columns import as_column
from voltape.functions.times import utc_hour
from voltape.names import PERIOD
from voltape.operators.groups import join_groups

# Values more than this many interquartile ranges (IQRs) from the median are treated as bad data.
MAX_PLAUSIBLE_IQRS = 4.0
# Keeps a fit well-posed when features are constant or collinear.
RIDGE_PENALTY = 1e-4

_MAX_ITERATIONS = 500

_QUARTILES = [0.25, 0.5, 0.75]


def split_train_test_by_time(
    df: DataFrame, test_divisor: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return (training, test), holding out the latest 1/``test_divisor`` of periods, rounded up."""
    periods = df.select(unix_micros(PERIOD).alias("at")).distinct()
    test_periods = periods.orderBy(desc("at")).limit(
        math.ceil(periods.count() / test_divisor)
    )
    is_test = unix_micros(PERIOD) >= lit(test_periods.agg(F.min("at")).first()[0])
    return df.filter(~is_test), df.filter(is_test)


@dataclass(frozen=True)
class Scale:
    """A column's median and interquartile range in the training data."""

    centre: float = 0.0
    spread: float = 1.0

    def is_plausible(self, value: Column | str) -> Column:
        """Check that the value is within ``MAX_PLAUSIBLE_IQRS`` of the median; null if missing."""
        return F.abs(as_column(value) - self.centre) <= MAX_PLAUSIBLE_IQRS * self.spread

    def standardize(self, value: Column | str) -> Column:
        """Subtract the median and divide by the IQR. Nulls and outliers become 0."""
        scaled = (as_column(value) - self.centre) / self.spread
        return when(self.is_plausible(value), scaled).otherwise(0.0)

    def limit(self, value: Column | str, ranges: float = MAX_PLAUSIBLE_IQRS) -> Column:
        """Clamp the value to within ``ranges`` IQRs of the median."""
        return self.centre + clamp(as_column(value) - self.centre, ranges * self.spread)


def clamp(value: Column, bound: float) -> Column:
    """Clamp the value to ``[-bound, bound]``, preserving nulls."""
    return when(value > bound, bound).when(value < -bound, -bound).otherwise(value)


def fit_scales(training: DataFrame, columns: Mapping[str, Column]) -> dict[str, Scale]:
    """Fit a ``Scale`` for each named column expression."""
    quartile_row = training.agg(
        *(percentile_approx(c, _QUARTILES) for c in columns.values())
    ).first()
    return {
        name: (
            Scale(quartiles[1], (quartiles[2] - quartiles[0]) or 1.0)
            if quartiles
            else Scale()
        )
        for name, quartiles in zip(columns, quartile_row, strict=True)
    }


def standardize_by(
    df: DataFrame,
    training: DataFrame,
    key: str,
    columns: Sequence[str],
    min_rows: int = 20,
) -> DataFrame:
    """Add ``scores``, an array of the columns standardized by their group's median and IQR.

    Groups with fewer than ``min_rows`` training values fall back to the global statistics. Nulls
    score 0.
    """
    global_scales = fit_scales(training, {name: col(name) for name in columns})
    quartile_exprs = {
        name: when(count(name) >= min_rows, percentile_approx(name, _QUARTILES))
        for name in columns
    }
    quartiles = training.groupBy(key).agg(
        *(quartile_exprs[name].alias(f"_{name}") for name in columns)
    )

    def score(name: str) -> Column:
        q1, median, q3 = (col(f"_{name}")[i] for i in range(3))
        centre = coalesce(median, lit(global_scales[name].centre))
        spread = coalesce(nullifzero(q3 - q1), lit(global_scales[name].spread))
        return zeroifnull((col(name) - centre) / spread)

    scores = array(*map(score, columns)).alias("scores")
    return join_groups(df, quartiles, [key], "left").select(*df.columns, scores)


def hour_of_day_features(harmonics: int = 2) -> dict[str, Column]:
    """Encode the period's UTC hour as cyclical sine and cosine features."""
    angle = utc_hour(PERIOD) * (2 * math.pi / 24)
    return {
        f"{trig_fn.__name__}_{harmonic}": trig_fn(harmonic * angle)
        for harmonic in range(1, harmonics + 1)
        for trig_fn in (sin, cos)
    }


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per named feature. An untrained model predicts 0."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def predict(self, features: Mapping[str, Column]) -> Column:
        terms = (weight * features[name] for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))

    def probability(self, features: Mapping[str, Column]) -> Column:
        """Convert the prediction from log-odds to a probability."""
        return 1 / (1 + exp(-self.predict(features)))


def fit_least_squares(
    training: DataFrame, features: Mapping[str, Column], label: Column
) -> LinearModel:
    """Fit a ridge regression in a single pass using the normal equations."""
    return _fit_linear_model(
        LinearRegression(solver="normal", regParam=RIDGE_PENALTY),
        training,
        features,
        label,
    )


def fit_logistic(
    training: DataFrame, features: Mapping[str, Column], label: Column
) -> LinearModel:
    """Fit a regularised logistic regression on a boolean label."""
    return _fit_linear_model(
        LogisticRegression(regParam=0.01, tol=1e-5), training, features, label
    )


def fit_centroids(
    training: DataFrame, features_col: str, k: int, seed: int = 1
) -> list[list[float]]:
    """Return up to ``k`` k-means centroids of an array column, or an empty list for empty input."""
    if training.isEmpty():
        return []
    vectors = training.select(array_to_vector(col(features_col)).alias("features"))
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=k, seed=seed, maxIter=_MAX_ITERATIONS, solver="row").fit(vectors)
    if model.summary.numIter == _MAX_ITERATIONS:
        warnings.warn(
            f"k-means has not converged after {_MAX_ITERATIONS} passes", stacklevel=2
        )
    return [centroid.tolist() for centroid in model.clusterCenters()]


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Return the squared Euclidean distance between two arrays."""
    squared_diffs = zip_with(left, right, lambda x, y: (x - y) * (x - y))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def nearest_centroid(features_col: str, centroids: list[list[float]]) -> Column:
    """Return the index of the centroid nearest to an array column, or 0 if there are none."""
    if not centroids:
        return lit(0)
    distances = transform(
        lit(centroids), lambda centroid: squared_distance(features_col, centroid)
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _fit_linear_model(
    estimator: LinearRegression | LogisticRegression,
    training: DataFrame,
    features: Mapping[str, Column],
    label: Column,
) -> LinearModel:
    if training.isEmpty():
        return LinearModel()
    vector = array_to_vector(array(*features.values()))
    examples = training.select(
        vector.alias("features"), label.cast("double").alias("label")
    )
    model = estimator.fit(examples)
    weights = dict(zip(features, map(float, model.coefficients.toArray()), strict=True))
    return LinearModel(model.intercept, weights)
