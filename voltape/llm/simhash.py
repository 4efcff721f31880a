"""Detect and remove near-duplicate documents using SimHash fingerprints.

Texts are scanned once to compute fingerprints. Identical fingerprints are then merged by partial
aggregation, so any number of exact duplicates enters the search as a single row.
"""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from voltape.llm.components import connected_components
from voltape.llm.corpus import document_key, deduplicate_documents
from voltape.llm.hamming import hamming_links
from voltape.llm.texts import map_texts, encode_utf8
from voltape.operators.groups import join_groups
from voltape.workspace.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's 64-bit SimHash as a long: the bits set in over half its XXH64 shingle hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and duplicate shingles count
    each time. A text shorter than ``shingle_words`` is one shingle. Null or blank text gives 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text, shingle_words) for text in encode_utf8(texts)
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return map_texts(text, compute_fingerprints, "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's lowest id).

    A group is a connected component of fingerprints linked within Hamming distance
    ``max_distance``. Texts with no words have fingerprint 0 and so share a group. Duplicate rows
    each get a result. ``component_id`` is null only if every id in the group is null. Columns
    other than doc_id and text are ignored.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    representatives = _find_group_representatives(fingerprints, max_distance).drop(
        "key"
    )
    return join_groups(fingerprints, representatives, ["fingerprint"]).select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per ``find_near_duplicate_groups`` group, choosing the lowest id.

    Null ids sort last. Ties on the id are broken deterministically.
    """
    representatives = _find_group_representatives(
        _fingerprint_documents(docs, shingle_words), max_distance
    )
    representative_keys = representatives.filter(col("key") == col("leader")).select(
        "key"
    )
    return (
        deduplicate_documents(docs)
        .join(representative_keys, "key", "left_semi")
        .select("document.*")
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash("text", shingle_words)
    return materialize(
        docs.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return each distinct fingerprint, its minimum ``key``, and its group's as ``leader``."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    components = connected_components(hamming_links(distinct, max_distance))
    components = components.withColumnRenamed("node", "fingerprint")
    min_keys = (
        components.join(distinct, "fingerprint").groupBy("component").agg(F.min("key"))
    )
    representatives = join_groups(
        components, min_keys.toDF("component", "least"), ["component"]
    )
    return distinct.join(representatives, "fingerprint", "left").select(
        "fingerprint", "key", coalesce("least", "key").alias("leader")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        itertools.islice(words, n, None) for n in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED)), "u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
