"""Test language identification: subwords, accuracy, calibration, rejection and edge cases."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, when

from tests.builders import collect_sorted_rows
from tests.llm.samples import SYLLABLES, make_df, prose, with_conflicting_columns
from voltape.llm.corpus import read_corpus
from voltape.llm.jobs import LANGUAGE_HOLDOUT, document_languages, train_language_model
from voltape.llm.language import (
    fit_languages,
    identify_languages,
    filter_by_language_confidence,
)
from voltape.llm.subwords import build_subword_bags

LANGUAGES = list(SYLLABLES) * 40


@pytest.fixture(scope="module")
def training(spark):
    rows = [(n, prose(n, 100, lang), lang) for n, lang in enumerate(LANGUAGES)]
    edge_cases = [
        (None, prose(1), "aa"),
        (200, None, "aa"),
        (201, "123", "dd"),
        (202, prose(2), None),
    ]
    return with_conflicting_columns(make_df(spark, rows + rows[:2] + edge_cases))


@pytest.fixture(scope="module")
def model(training):
    return fit_languages(training, max_examples=4_000)


def test_subwords_ignore_case_and_respect_word_boundaries():
    clean_bag, noisy_bag = build_subword_bags(pa.array(["ab éc", "AB,1 ÉC!"]))
    np.testing.assert_array_equal(clean_bag, noisy_bag)
    assert clean_bag[1].sum() == 2 * len(
        ["a", "b", "<a", "ab", "b>", "<ab", "ab>", "<ab>"]
    )


def test_logits_use_mean_pooled_subword_embeddings(model):
    texts = pa.array(
        [prose(7, 300, "bb") + "\n" + prose(8, 100, "cc"), "ka", "kitö" * 200_000]
    )
    logits, counts, _ = model.evidence(texts)
    for i, (buckets, bucket_counts) in enumerate(build_subword_bags(texts)):
        hidden = model.embeddings[:, buckets] @ bucket_counts / bucket_counts.sum()
        np.testing.assert_allclose(
            logits[i], hidden @ model.output, rtol=1e-3, atol=1e-4
        )
        assert counts[i] == bucket_counts.sum()


def test_scores_are_calibrated_on_short_texts(model):
    texts = [prose(1_000 + n, 9, lang)[3:12] for n, lang in enumerate(LANGUAGES * 5)]
    predictions = model.judge(pa.array(texts))
    accuracy = np.mean(np.asarray(predictions.field("lang_pred")) == LANGUAGES * 5)
    assert accuracy > 0.95
    assert np.mean(predictions.field("score")) == pytest.approx(accuracy, abs=0.03)


def test_predicts_every_edge_case_row(spark, model):
    mixed_language_text = prose(1, 2_000, "aa") + prose(2, 300_000, "cc")
    rows = [
        (None, prose(9)),
        (1, prose(9, 9, "bb")),
        (1, prose(9, 9, "bb")),
        (2, mixed_language_text),
    ]
    rows += [
        (3, None),
        (4, ""),
        (5, "12 + 3 = 15"),
        (6, "Это совсем другой язык и другие буквы"),
    ]
    docs = with_conflicting_columns(make_df(spark, rows))
    predictions_df = identify_languages(docs, model)
    expected_accepted = [(None, "aa"), (1, "bb"), (1, "bb"), (2, "cc")]
    assert (
        collect_sorted_rows(predictions_df.filter("accepted"), "doc_id", "lang_pred")
        == expected_accepted
    )
    undetermined_df = predictions_df.filter("lang_pred = 'und'")
    assert collect_sorted_rows(undetermined_df, "doc_id", "score") == [
        (3, 0),
        (4, 0),
        (5, 0),
    ]
    filtered_df = filter_by_language_confidence(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "lang_pred") == [("mine",)] * 4


def test_model_is_independent_of_partitioning(training, model):
    retrained = fit_languages(training.repartition(3), max_examples=4_000)
    np.testing.assert_array_equal(retrained.embeddings, model.embeddings)
    assert (retrained.languages, retrained.calibration) == (
        ("aa", "bb", "cc"),
        model.calibration,
    )


def test_training_deduplicates_rows(spark):
    rows = [(n, prose(n, 20, lang), lang) for n, lang in enumerate(LANGUAGES[:6])]
    baseline, with_duplicates = (
        fit_languages(make_df(spark, rows + rows[:1] * n)) for n in (0, 20)
    )
    np.testing.assert_array_equal(with_duplicates.embeddings, baseline.embeddings)


def test_empty_model_rejects_only_texts_without_letters(spark):
    model = fit_languages(make_df(spark, []))
    predictions_df = identify_languages(make_df(spark, [(1, "word"), (2, "?")]), model)
    assert collect_sorted_rows(predictions_df, "doc_id", "accepted") == [
        (1, True),
        (2, False),
    ]
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0)] * 2
    assert identify_languages(make_df(spark, []), model).isEmpty()


def test_training_excludes_holdout_documents(spark):
    docs = make_df(spark, [(n, prose(n, 5)) for n in range(12)])
    labelled_df = docs.withColumn(
        "lang", when(LANGUAGE_HOLDOUT.holds(), "secret").otherwise("aa")
    )
    assert train_language_model(labelled_df).languages == ("aa",)


def test_holdout_accuracy_exceeds_threshold(spark, corpus_dir):
    docs = read_corpus(spark, str(corpus_dir), "documents").dropna()
    holdout_df = (
        document_languages(spark, str(corpus_dir))
        .filter("held_out")
        .join(docs, "doc_id")
    )
    is_correct = (col("lang_pred") == col("lang")) & col("accepted")
    assert holdout_df.agg(avg(is_correct.cast("double"))).first()[0] > 0.98


@pytest.mark.parametrize("doc_id", [None, 7], ids=["null", "repeated"])
def test_trains_on_documents_with_null_or_duplicate_ids(spark, doc_id):
    rows = [
        (doc_id, prose(n, 40, lang), lang) for n in range(3_000) for lang in SYLLABLES
    ]
    model = fit_languages(make_df(spark, rows), max_examples=600)
    unseen_texts = pa.array([prose(-1, 80, lang) for lang in SYLLABLES])
    assert model.judge(unseen_texts).field("lang_pred").to_pylist() == list(SYLLABLES)
