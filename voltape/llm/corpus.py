"""Shared corpus utilities: table reading, folds, bounded sampling and document keys."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    isnull,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    transform,
    xxhash64,
)

_UNIT_STEPS = 1 << 53


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@dataclass(frozen=True)
class Fold:
    """A hash-based fold: the documents where ``crc32(str(doc_id)) % modulus == remainder``."""

    modulus: int
    remainder: int

    def holds(self) -> Column:
        """Return whether the row's ``doc_id`` is in this fold. Null ids belong to no fold."""
        checksum = crc32(col("doc_id").cast("string").cast("binary"))
        return (checksum % self.modulus).eqNullSafe(self.remainder)


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return pmod(xxhash64(*columns), lit(_UNIT_STEPS)) / _UNIT_STEPS


def deterministic_sample(df: DataFrame, key: str, n_rows: int, limit: int) -> DataFrame:
    """Sample at most ``limit`` of a table's ``n_rows`` rows, independently of partitioning.

    Rows are prefiltered so that the final sort handles only slightly more than ``limit`` rows.
    """
    random_value = uniform(key, lit("sample"))
    return (
        df.filter(random_value * n_rows < 1.2 * limit + 100)
        .orderBy(random_value, key)
        .limit(limit)
    )


def document_key(*extra_columns: str) -> Column:
    """Build a key from the id and a text hash to distinguish documents with null or duplicate ids.

    The hash also covers any ``extra_columns``. Keys sort by id with nulls last, and are null-safe
    as join keys.
    """
    content_hash = xxhash64("text", *extra_columns)
    return struct(
        isnull("doc_id").alias("anonymous"), "doc_id", content_hash.alias("content")
    )


def deduplicate_documents(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one full row, as the struct ``document``, for each distinct ``key``.

    Duplicates are merged before the shuffle, and a later join on ``key`` needs no extra shuffle.
    """
    attributes = [quoted(name) for name in docs.columns if name != "text"]
    document = min_by(struct(*map(quoted, docs.columns)), to_json(struct(*attributes)))
    # Keys read back from storage have nullable fields. Match that schema to avoid another shuffle.
    key = document_key(*extra_columns)
    key = key.cast(docs.select(key).schema[0].dataType.toNullable())
    return docs.groupBy(key.alias("key")).agg(document.alias("document"))


def quoted(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots."""
    return col("`" + name.replace("`", "``") + "`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for each element of any array that the body iterates over.
    """
    return transform(array(value), lambda x: body(x))[0]
