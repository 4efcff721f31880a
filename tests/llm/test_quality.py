"""Tests for the quality classifier: scoring, held-out accuracy and edge cases."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, when

from tests.builders import collect_sorted_rows
from tests.llm.samples import make_df, junk, prose, with_conflicting_columns
from voltape.llm.corpus import deterministic_sample, read_corpus
from voltape.llm.jobs import QUALITY_HOLDOUT, train_quality_model, quality_scores
from voltape.llm.quality import fit_quality, filter_by_quality_score, score_quality
from voltape.llm.text_statistics import STATISTICS, compute_text_statistics

LABELS_SCHEMA = "doc_id long, quality int"
TEXTS = [(junk if n < 30 else prose)(n, 20 + 3 * (n % 30)) for n in range(90)]


@pytest.fixture(scope="module")
def model(spark):
    invalid_docs = [(None, "x"), (90, None), (91, " ")]
    invalid_labels = [(None, 1), (90, 1), (91, 0)]
    labels = [(n, int(n >= 30)) for n in range(90)] * 2 + [(1, None), (2, 7), (999, 1)]
    docs = with_conflicting_columns(make_df(spark, [*enumerate(TEXTS), *invalid_docs]))
    return fit_quality(docs, make_df(spark, labels + invalid_labels, LABELS_SCHEMA))


def test_text_statistics_match_hand_computed_values():
    stats = dict(
        zip(
            STATISTICS,
            compute_text_statistics(pa.array(["x", "Go go 42 #\nno no.\nno no."]))[1],
        )
    )
    shares = {name: np.sin(value) ** 2 for name, value in stats.items()}
    assert stats["log_words"] == pytest.approx(np.log(9))
    char_features = [
        "upper_case_share",
        "digit_share",
        "punctuation_share",
        "symbol_share",
    ]
    assert [shares[name] * (17 + 20) for name in char_features] == pytest.approx(
        [1, 2, 2, 1]
    )
    assert shares["letterless_word_share"] == pytest.approx(2 / 12)
    assert shares["top_word_share"] == pytest.approx(1 / 12)
    assert shares["repeated_line_share"] == pytest.approx(6 / (22 + 20))


def test_scores_match_regularized_qda_formula(model):
    features = compute_text_statistics(pa.array(TEXTS))
    classes = features[:30], features[30:]
    covariances = [np.cov(samples.T, bias=True) for samples in classes]
    pooled_cov = (30 * covariances[0] + 60 * covariances[1]) / 90
    mixed_features = compute_text_statistics(
        pa.array([f"{prose(n, 60)} {junk(n, n)}" for n in range(1, 60)])
    )

    def log_density(samples, class_cov):
        covariance = 0.9 * (0.7 * class_cov + 0.3 * pooled_cov) + 0.1 * np.diag(
            features.var(axis=0) + 1e-3
        )
        centered = mixed_features - samples.mean(axis=0)
        mahalanobis_sq = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        return -(mahalanobis_sq + np.linalg.slogdet(covariance)[1]) / 2

    log_density_bad, log_density_good = map(log_density, classes, covariances)
    expected = 1 / (1 + 31 / 61 * np.exp(log_density_bad - log_density_good))
    assert expected.min() < 0.1 and expected.max() > 0.9
    np.testing.assert_allclose(model.probabilities(mixed_features), expected, rtol=1e-6)


def test_scores_all_edge_case_rows(spark, model):
    clean_text = prose(500)
    rows = [
        (None, clean_text),
        (1, clean_text),
        (1, clean_text),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, junk(500)),
    ]
    rows += [(6, prose(6, 300_000)), (7, f"{clean_text} {junk(3, 300_000)}")]
    docs = with_conflicting_columns(make_df(spark, rows))
    scored_df = score_quality(docs, model)
    assert collect_sorted_rows(scored_df.filter("predicted = 1"), "doc_id") == [
        (None,),
        (1,),
        (1,),
        (6,),
    ]
    assert (
        collect_sorted_rows(scored_df.filter("doc_id IN (2, 3, 4)"), "score")
        == [(0.0,)] * 3
    )
    filtered_df = filter_by_quality_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "score") == [("mine",)] * 4


def test_scores_fall_back_to_prior_when_a_class_is_missing(spark):
    docs = make_df(spark, [(1, prose(1)), (2, junk(2))])
    for labels, expected in ([], 0.5), ([(1, 1), (2, 1)], 0.75):
        model = fit_quality(docs, make_df(spark, labels, LABELS_SCHEMA))
        assert [
            row.score for row in score_quality(docs, model).collect()
        ] == pytest.approx([expected] * 2)
    empty_df = make_df(spark, [])
    assert score_quality(
        empty_df, fit_quality(empty_df, make_df(spark, [(1, 1)], LABELS_SCHEMA))
    ).isEmpty()


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        deterministic_sample(spark.range(0, 5_000, 1, n), "id", 5_000, 50)
        for n in (1, 7)
    ]
    assert collect_sorted_rows(samples[0]) == collect_sorted_rows(samples[1])
    assert samples[0].count() == 50


def test_held_out_accuracy_exceeds_threshold(spark, corpus_dir):
    scores = quality_scores(spark, str(corpus_dir))
    labelled_df = scores.join(read_corpus(spark, str(corpus_dir), "labels"), "doc_id")
    accuracy = avg((col("predicted") == col("quality")).cast("double"))
    assert labelled_df.filter("held_out AND score > 0").agg(accuracy).first()[0] > 0.97
    assert scores.filter(col("score").between(0, 1)).count() == 1_000


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir, tmp_path):
    docs, labels = (
        read_corpus(spark, str(corpus_dir), name) for name in ("documents", "labels")
    )
    flipped = when(QUALITY_HOLDOUT.holds(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    base_model, flipped_model = (
        train_quality_model(spark, docs, str(path)) for path in (corpus_dir, tmp_path)
    )
    np.testing.assert_allclose(
        base_model.classes[0].mean, flipped_model.classes[0].mean
    )
