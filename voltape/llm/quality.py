"""Quality classifier using regularised quadratic discriminant analysis on text statistics.

Good and bad documents are each modelled as a multivariate Gaussian. Fitting needs only each
class's count, sum and sum of outer products, which are aggregated per partition. Neither fitting
nor scoring shuffles the text column.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, make_valid_utf8

from voltape.llm.corpus import deterministic_sample
from voltape.llm.text_statistics import STATISTICS, compute_text_statistics
from voltape.llm.texts import limit_arrow_batch_size, map_texts, iter_text_slices

THRESHOLD = 0.3

_MOMENT_MATRIX_DIM = len(STATISTICS) + 1
_VARIANCE_FLOOR = 1e-3


@dataclass(frozen=True)
class Gaussian:
    """A multivariate Gaussian, stored as its mean and its covariance's inverse Cholesky factor."""

    mean: np.ndarray
    inverse_factor: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Self:
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density, omitting the constant that depends only on the dimension."""
        mahalanobis = np.square((points - self.mean) @ self.inverse_factor.T).sum(
            axis=1
        )
        return np.log(np.diag(self.inverse_factor)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Prior log odds of a good document, and the (bad, good) Gaussians if both classes occurred."""

    prior_log_odds: float
    classes: tuple[Gaussian, Gaussian] | None

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> Self:
        """Fit from ``moments[label]``, each class's sum of outer products of (1, statistics...)."""
        counts = moments[:, 0, 0]
        prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        if not counts.all():
            return cls(prior_log_odds, None)
        means, covariances = zip(*map(_mean_and_covariance, moments))
        pooled = np.average(covariances, axis=0, weights=counts)
        variances = (
            np.diag(_mean_and_covariance(moments.sum(axis=0))[1]) + _VARIANCE_FLOOR
        )
        blended = (1 - pooling) * np.array(covariances) + pooling * pooled
        regularised = (1 - shrinkage) * blended + shrinkage * np.diag(variances)
        return cls(prior_log_odds, tuple(map(Gaussian.of, means, regularised)))

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each row, or 0 if its text has no words."""
        log_odds = np.full(len(statistics), self.prior_log_odds)
        if self.classes is not None:
            bad, good = self.classes
            log_odds += good.log_density(statistics) - bad.log_density(statistics)
        has_words = statistics[:, STATISTICS.index("log_words")] > 0
        return np.where(has_words, np.exp(-np.logaddexp(0, -log_odds)), 0.0)

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is good, or 0 for null, empty or blank text."""
        return map_texts(
            text,
            lambda texts: pa.array(self.probabilities(compute_text_statistics(texts))),
            "double",
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    pooling: float = 0.3,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit a quality model on ``docs`` (doc_id, text) joined with ``labels`` (doc_id, quality).

    At most ``max_examples`` labels are sampled by id hash, which bounds the broadcast size. Each
    class's covariance is blended with the pooled covariance by ``pooling``, then shrunk towards
    the overall variances by ``shrinkage`` to keep it invertible.

    Labels other than 0 and 1, null ids and texts with no words are ignored. Labels are
    deduplicated, but documents are not. If either class is missing, the model predicts the
    smoothed fraction of good examples, which is 0.5 when there are no examples.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError(
            "pooling must be from 0 to 1, and shrinkage above 0 and at most 1"
        )
    limit_arrow_batch_size(docs.sparkSession)
    valid_labels = (
        labels.select("doc_id", "quality").filter(col("quality").isin(0, 1)).dropna()
    )
    sample = deterministic_sample(
        valid_labels, "doc_id", valid_labels.count(), max_examples
    ).distinct()
    examples = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    examples = examples.withColumn("text", make_valid_utf8("text"))
    partial_moments = examples.mapInArrow(_partition_moments, "cell int, total double")
    moments = np.zeros((2, _MOMENT_MATRIX_DIM, _MOMENT_MATRIX_DIM))
    for cell, total in partial_moments.groupBy("cell").sum("total").collect():
        moments.flat[cell] = total
    return QualityModel.from_moments(moments, pooling, shrinkage)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if score >= threshold) to all rows, including duplicates.

    Existing columns with these names are replaced. Invalid UTF-8 bytes count as symbols.
    """
    scored = docs.withColumn("score", model.score())
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all columns unchanged."""
    return docs.filter(model.score() >= threshold)


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((2, _MOMENT_MATRIX_DIM, _MOMENT_MATRIX_DIM))
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            statistics = compute_text_statistics(batch["text"][row_slice])
            has_words = statistics[:, STATISTICS.index("log_words")] > 0
            features = np.column_stack([np.ones(len(statistics)), statistics])
            for label in (0, 1):
                class_features = features[
                    has_words & (np.asarray(batch["quality"][row_slice]) == label)
                ]
                moments[label] += class_features.T @ class_features
    yield pa.record_batch(
        {"cell": np.arange(moments.size, dtype=np.int32), "total": moments.ravel()}
    )


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
