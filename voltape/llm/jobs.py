"""Jobs that run the corpus operators with production settings on full tables in a data directory."""

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    greatest,
    size,
    sort_array,
    when,
)

from voltape.llm.chat import format_transcripts
from voltape.llm.corpus import Fold, read_corpus
from voltape.llm.language import LanguageModel, fit_languages, identify_languages
from voltape.llm.licenses import scan_licenses
from voltape.llm.minhash import as_hex, with_fingerprints
from voltape.llm.mixing import Mixture, build_token_streams, mix_sources
from voltape.llm.neighbours import build_index, nearest_neighbours, select_valid_vectors
from voltape.llm.quality import QualityModel, fit_quality, score_quality
from voltape.llm.simhash import find_near_duplicate_groups
from voltape.llm.tokenizing import Vocabulary, encode
from voltape.llm.urls import ALLOW, BLOCK, JUNK_RULES, Rule, classify_urls

QUALITY_HOLDOUT = Fold(modulus=5, remainder=0)
LANGUAGE_HOLDOUT = Fold(modulus=3, remainder=1)
SOURCE_WEIGHT_CYCLE = (1, 2, 3)
QUERY_STRIDE, N_NEIGHBOURS = 20, 20
SITE_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the holdout fold."""
    return fit_quality(
        docs, read_corpus(spark, data_dir, "labels").filter(~QUALITY_HOLDOUT.holds())
    )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language identifier on ``docs``, excluding the holdout fold."""
    return fit_languages(docs.filter(~LANGUAGE_HOLDOUT.holds()))


def build_weighted_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture with the same word count as ``docs``, cycling source weights 1, 2, 3."""
    streams = build_token_streams(docs)
    return mix_sources(
        streams, dict(zip(streams.sizes, itertools.cycle(SOURCE_WEIGHT_CYCLE)))
    )


def tokenized_documents(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    return encode(read_corpus(spark, data_dir, "documents"), Vocabulary.load(model))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, prediction and holdout flag."""
    docs = read_corpus(spark, data_dir, "documents")
    scored_df = score_quality(docs, train_quality_model(spark, docs, data_dir))
    return scored_df.select(
        "doc_id", QUALITY_HOLDOUT.holds().alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups_df.withColumn("fingerprint", as_hex(array("fingerprint")))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours among all embeddings for each id divisible by 20."""
    index = build_index(
        select_valid_vectors(read_corpus(spark, data_dir, "embeddings"))
    )
    queries_df = index.rows.filter(col("vec_id") % QUERY_STRIDE == 0)
    return nearest_neighbours(index, queries_df, N_NEIGHBOURS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out of training."""
    docs = read_corpus(spark, data_dir, "documents")
    return identify_languages(docs, train_language_model(docs)).select(
        "doc_id",
        LANGUAGE_HOLDOUT.holds().alias("held_out"),
        "lang_pred",
        "score",
        "accepted",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's license phrases and notices, scored by their maximum coverage."""
    scanned_df = scan_licenses(read_corpus(spark, data_dir, "documents"))
    n_phrases = size("phrases").cast("long")
    return scanned_df.select(
        "doc_id",
        "n_words",
        n_phrases.alias("n_base"),
        array_min("phrases.first_word").alias("first_word"),
        array_max("phrases.first_word").alias("last_word"),
        _format_labels(col("phrases.label")).alias("base_labels"),
        _format_labels(concat("phrases.label", "spans.label")).alias("labels"),
        greatest(array_max("spans.coverage"), (n_phrases > 0).cast("double")).alias(
            "score"
        ),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single text with its loss mask spans."""
    return format_transcripts(read_corpus(spark, data_dir, "conversations"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's packed MinHash fingerprint."""
    docs = read_corpus(spark, data_dir, "documents")
    return with_fingerprints(docs).select("doc_id", "fingerprint")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by the site rules, falling back to the junk rules if none match."""
    pages_df = read_corpus(spark, data_dir, "pages")
    classified_df = classify_urls(
        pages_df, [*SITE_RULES, *JUNK_RULES], bare_hosts=False
    )
    is_site_rule = col("rule").isin([rule.name for rule in SITE_RULES])
    return classified_df.select(
        "page_id",
        "host",
        "path",
        when(is_site_rule, col("rule")).alias("rule"),
        "verdict",
        when(~is_site_rule, col("rule")).alias("junk_rule"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the weighted mixture and its source's target count."""
    usage_df = build_weighted_mixture(read_corpus(spark, data_dir, "documents")).usage()
    return usage_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
