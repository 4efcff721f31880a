"""Language identification using averaged subword embeddings and calibrated rejection thresholds.

The model is trained on a bounded sample, then scores full texts in a single pass without a
shuffle. Each distinct word in a batch of texts is embedded only once.
"""

import itertools
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    dense_rank,
    explode,
    floor,
    greatest,
    least,
    lit,
    make_valid_utf8,
    sequence,
    substr,
    xxhash64,
)

from voltape.llm.arrays import softmax
from voltape.llm.corpus import uniform
from voltape.llm.subwords import (
    N_BUCKETS,
    NO_SUBWORD,
    build_subword_bags,
    sum_subword_values,
    train_softmax,
)
from voltape.llm.texts import TextSegments, map_texts, iter_text_slices

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, accepted: boolean>"
_LETTER_PATTERN = r"\p{L}"
_SHORTEST_PASSAGE, _LONGEST_PASSAGE = 8, 512
_PASSAGES_PER_DOCUMENT = 64
_CALIBRATION_STRIDE = 5
_SCALES = np.geomspace(0.25, 16, 25)
_EXPONENTS = (0.0, 0.25, 0.5, 0.75, 1.0)
_LOWEST_THRESHOLD, _HIGHEST_THRESHOLD = 0.5, 0.9


@dataclass(frozen=True)
class Calibration:
    """Logit scaling parameters, plus acceptance thresholds for score and vocabulary coverage.

    An average over few subwords is noisy, so logits are scaled by a power of the subword count,
    capped at ``full_count``, the maximum count seen during calibration.
    """

    scale: float = 1.0
    exponent: float = 0.0
    full_count: float = 1.0
    min_score: float = _LOWEST_THRESHOLD
    min_familiar: float = 0.0

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        length_factor = np.minimum(counts / self.full_count, 1) ** self.exponent
        return softmax(logits * (self.scale * length_factor)[:, None])


@dataclass(frozen=True)
class LanguageModel:
    """Embeddings with one row per dimension, the output layer, and the buckets seen in training."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    seen: np.ndarray
    calibration: Calibration = Calibration()

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's logits, subword count and fraction of subwords seen in training."""
        words = TextSegments.words(texts)
        lookup_tables = np.arange(N_BUCKETS) != NO_SUBWORD, self.seen, *self.embeddings
        counts, n_seen, *hidden = map(
            words.total, sum_subword_values(words.distinct, lookup_tables)
        )
        denominator = np.maximum(counts, 1)
        return (hidden / denominator).T @ self.output, counts, n_seen / denominator

    def judge(self, texts: pa.Array) -> pa.StructArray:
        has_letter = np.asarray(
            pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        )
        predictions = UNDETERMINED
        scores = 0.0
        accepted = True
        if self.languages:
            logits, counts, vocab_coverage = self.evidence(texts)
            calibration = self.calibration
            probabilities = calibration.probabilities(logits, counts)
            predictions = np.array(self.languages)[probabilities.argmax(axis=1)]
            scores = probabilities.max(axis=1)
            accepted = (scores > calibration.min_score) & (
                vocab_coverage >= calibration.min_familiar
            )
        fields = [
            np.where(has_letter, predictions, UNDETERMINED),
            has_letter * scores,
            has_letter & accepted,
        ]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "accepted"])

    def verdict(self, text: Column | str = "text") -> Column:
        """Return a struct column with the fields ``lang_pred``, ``score`` and ``accepted``."""
        return map_texts(text, self.judge, _PREDICTION_SCHEMA)


def fit_languages(
    docs: DataFrame,
    max_examples: int = 16_000,
    dimensions: int = 16,
    n_epochs: int = 3,
    false_rejection_rate: float = 0.005,
) -> LanguageModel:
    """Train a classifier on at most ``max_examples`` passages from ``docs`` (doc_id, text, lang).

    Sampling is stratified with an equal quota per language. Passages of 8 to 512 characters are
    taken at random offsets from documents sampled by a hash of id and text. Every fifth document
    is held out to calibrate the probabilities and choose a score threshold that rejects about
    ``false_rejection_rate`` of correct predictions. The threshold is clipped to [0.5, 0.9].

    Ids may be null or non-unique, and duplicate rows count once. Rows with a null or ``und``
    language, or with no letters, are ignored. A model with no languages always predicts ``und``
    and rejects only texts with no letters.
    """
    examples = _sample_passages(docs, max_examples)
    languages, labels = np.unique(examples["lang"].to_pylist(), return_inverse=True)
    passages = examples["passage"].combine_chunks()
    is_holdout = np.asarray(examples["kept_back"])
    train_passages = passages.filter(~is_holdout)
    bags = [
        bag
        for text_slice in iter_text_slices(train_passages)
        for bag in build_subword_bags(train_passages[text_slice])
    ]
    embeddings, output = train_softmax(
        bags, labels[~is_holdout], len(languages), dimensions, n_epochs
    )
    seen = np.zeros(len(embeddings), bool)
    for buckets, _ in bags:
        seen[buckets] = True
    if len(languages) < dimensions:
        # Averaging is linear, so apply the output layer first to reduce the dimensions to sum.
        embeddings = embeddings @ output
        output = np.eye(len(languages))
    model = LanguageModel(tuple(languages.tolist()), embeddings.T.copy(), output, seen)
    if not is_holdout.any():
        return model
    holdout_outputs = model.evidence(passages.filter(is_holdout))
    return replace(
        model,
        calibration=_calibrate(
            *holdout_outputs, labels[is_holdout], false_rejection_rate
        ),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred``, its probability ``score`` and an ``accepted`` flag.

    A text is rejected if its score or vocabulary coverage is too low, e.g. for a script not seen
    in training. Null texts and texts with no letters are labelled ``und``, scored 0 and rejected.
    Invalid UTF-8 bytes do not count as letters. Ties go to the language that sorts first. All rows
    are preserved, including duplicates, and existing columns with these names are overwritten.
    """
    return docs.withColumn("lang_pred", model.verdict()).withColumns(
        {name: col("lang_pred")[name] for name in ("lang_pred", "score", "accepted")}
    )


def filter_by_language_confidence(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows whose text the model accepts, leaving all columns unchanged."""
    return docs.filter(model.verdict()["accepted"])


def _sample_passages(docs: DataFrame, max_examples: int) -> pa.Table:
    """Sample passages per language in deterministic order, flagging holdouts as ``kept_back``.

    Passages are extracted and deduplicated before the shuffle, so each language's task receives
    bounded input regardless of document length or duplication.
    """
    labelled_df = docs.select("doc_id", "text", "lang").filter(
        col("lang") != UNDETERMINED
    )
    language_counts = (
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow()
    )
    if language_counts.num_rows > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    quota = max_examples // max(language_counts.num_rows, 1)
    n_docs = col("count")
    passages_per_doc = greatest(floor(quota / n_docs), lit(1))
    passage_numbers = sequence(
        lit(1), least(passages_per_doc, lit(_PASSAGES_PER_DOCUMENT))
    )
    passages_df = (
        labelled_df.join(
            broadcast(docs.sparkSession.createDataFrame(language_counts)), "lang"
        )
        .withColumn("identity", xxhash64("doc_id", "text"))
        .filter(uniform("identity", lit("sample")) * n_docs < quota)
        .withColumn("n", explode(passage_numbers))
        .select(
            "lang", "identity", "n", _extract_passage("identity", "n").alias("passage")
        )
        .filter(col("passage").rlike(_LETTER_PATTERN))
        .distinct()
        .withColumn(
            "place", dense_rank().over(Window.partitionBy("lang").orderBy("identity"))
        )
        .filter(col("place") <= quota)
        .withColumn("kept_back", col("place") % _CALIBRATION_STRIDE == 0)
    )
    return passages_df.toArrow().sort_by(
        [(name, "ascending") for name in ("lang", "place", "n")]
    )


def _extract_passage(*seed_cols: str) -> Column:
    """Extract a substring of log-uniform length, so short texts are represented in training."""
    length_factor = lit(_LONGEST_PASSAGE / _SHORTEST_PASSAGE) ** uniform(
        *seed_cols, lit("size")
    )
    length = (_SHORTEST_PASSAGE * length_factor).cast("int")
    n_starts = greatest(F.length("text") - length + 1, lit(1))
    start = (uniform(*seed_cols, lit("start")) * n_starts).cast("int") + 1
    return make_valid_utf8(substr("text", start, length))


def _calibrate(
    logits: np.ndarray,
    counts: np.ndarray,
    vocab_coverage: np.ndarray,
    labels: np.ndarray,
    false_rejection_rate: float,
) -> Calibration:
    def log_loss(calibration: Calibration) -> float:
        true_label_probs = calibration.probabilities(logits, counts)[
            np.arange(len(labels)), labels
        ]
        # Smoothing keeps a few mislabelled passages from flattening all probabilities.
        return -np.log(true_label_probs + 1 / len(labels)).mean()

    param_grid = itertools.product(_SCALES, _EXPONENTS)
    best = min(
        (Calibration(*params, counts.max()) for params in param_grid), key=log_loss
    )
    is_correct = logits.argmax(axis=1) == labels
    if not is_correct.any():
        return best
    scores = best.probabilities(logits, counts).max(axis=1)
    min_score = np.quantile(scores[is_correct], false_rejection_rate)
    return replace(
        best,
        min_score=float(np.clip(min_score, _LOWEST_THRESHOLD, _HIGHEST_THRESHOLD)),
        min_familiar=float(
            np.quantile(vocab_coverage[is_correct], false_rejection_rate) / 2
        ),
    )
