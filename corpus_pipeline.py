"""Corpus pipeline: quality filtering, language filtering, deduplication, mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result
is materialized in the shared checkpoint directory, so losing an executor recomputes at most part
of one stage. Every stage except the last preserves its input columns, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from voltape.llm.corpus import read_corpus
from voltape.llm.jobs import (
    train_language_model,
    train_quality_model,
    build_weighted_mixture,
)
from voltape.llm.language import filter_by_language_confidence
from voltape.llm.quality import filter_by_quality_score
from voltape.llm.simhash import drop_near_duplicates
from voltape.llm.tokenizing import Vocabulary, encode
from voltape.workspace.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null, empty and blank texts."""
    return filter_by_quality_score(docs, train_quality_model(spark, docs, sf_dir))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a low-confidence language prediction. A null ``lang`` is allowed."""
    return filter_by_language_confidence(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents so each source, including null, meets its word target."""
    return build_weighted_mixture(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates. Null text yields null ids; empty text, no ids."""
    return encode(docs, Vocabulary.load(), keep=["doc_id", "lang", "source"])


STAGES = [
    ("quality_classifier", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", deduplicate),
    ("mix_sources", mix),
    ("sentencepiece_encode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
