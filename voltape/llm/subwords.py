"""Hashed character n-gram features, and a softmax classifier over their averaged embeddings."""

import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from voltape.llm.arrays import segment_sums, softmax
from voltape.llm.texts import map_characters

N_BUCKETS = 1 << 18
NO_SUBWORD = 0

_MAX_SUBWORD_LENGTH = 4
_POSITION_BATCH_SIZE = 1 << 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMBEDDING_RATE, _OUTPUT_RATE = 4.0, 0.05


def sum_subword_values(strings: pa.Array, tables: Sequence[np.ndarray]) -> np.ndarray:
    """Sum the subword values of each string, returning one row per bucket-indexed lookup table.

    Characters are hashed in batches to keep memory usage low even for very long words.
    """
    codes, lengths = _encode_letters(strings)
    offsets = np.append(0, np.cumsum(lengths))
    sums = np.zeros((len(tables), len(strings)))
    for start in range(0, len(codes), _POSITION_BATCH_SIZE):
        end = start + _POSITION_BATCH_SIZE
        buckets = _hash_ngrams(codes[start : end + _MAX_SUBWORD_LENGTH])[
            :, :_POSITION_BATCH_SIZE
        ].copy()
        batch_lengths = np.diff(np.clip(offsets, start, end))
        for row, table in zip(sums, tables):
            row += segment_sums(
                table.take(buckets).sum(axis=0, dtype=np.float32), batch_lengths
            )
    return sums


def build_subword_bags(strings: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each string's distinct hash buckets and the number of subwords in each."""
    codes, lengths = _encode_letters(strings)
    bucket_ids = np.split(_hash_ngrams(codes), np.cumsum(lengths)[:-1], axis=1)
    bags = (np.unique(ids[ids != NO_SUBWORD], return_counts=True) for ids in bucket_ids)
    return [
        (buckets.astype(np.int32), counts.astype(np.float32))
        for buckets, counts in bags
    ]


def train_softmax(
    bags: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_labels: int,
    dimensions: int,
    n_epochs: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Train bucket embeddings and output weights by stochastic gradient descent on the log loss.

    The learning rate decays linearly to zero. Embeddings are initialized to zero, so a subword
    not seen in training favors no label.
    """
    rng = np.random.default_rng(0)
    embeddings = np.zeros((N_BUCKETS, dimensions), np.float32)
    output_weights = rng.standard_normal((dimensions, n_labels), np.float32)
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(n_epochs)])
    for step, example in enumerate(order):
        buckets, counts = bags[example]
        freqs = counts / counts.sum()
        vectors = embeddings.take(buckets, axis=0)
        hidden = freqs @ vectors
        error = softmax(hidden @ output_weights)
        error[labels[example]] -= 1
        error *= 1 - step / len(order)
        embeddings[buckets] = vectors - np.outer(
            freqs, _EMBEDDING_RATE * (output_weights @ error)
        )
        output_weights -= np.outer(hidden, _OUTPUT_RATE * error)
    return embeddings, output_weights


def _hash_ngrams(codes: np.ndarray) -> np.ndarray:
    """Return the hash bucket of the n-gram starting at each position, with one row per n.

    An n-gram may begin or end with a word boundary; one that crosses it maps to ``NO_SUBWORD``.
    """
    size = len(codes)
    codes = np.pad(codes, (0, _MAX_SUBWORD_LENGTH)).astype(np.uint64)
    is_letter = codes > 0
    hashes = np.ones(size, np.uint64)
    within_word = np.ones(size, bool)
    buckets = np.empty((_MAX_SUBWORD_LENGTH, size), np.intp)
    for offset in range(_MAX_SUBWORD_LENGTH):
        hashes = (hashes + codes[offset : offset + size]) * _HASH_MULTIPLIER
        if offset < 2:
            valid = is_letter[:size] | is_letter[offset : offset + size]
        else:
            valid = within_word = (
                within_word & is_letter[offset - 1 : offset - 1 + size]
            )
        scaled = ((hashes >> 32) * (N_BUCKETS - 1) >> 32) + 1
        buckets[offset] = np.where(valid, scaled, NO_SUBWORD)
    return buckets


def _encode_letters(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each string with word boundaries and return the concatenated codes and padded lengths.

    Letter codes are case-insensitive. Any non-letter is a boundary and is encoded as 0.
    """
    padded = pc.binary_join_element_wise(" ", strings.cast(pa.string()), " ", "")
    return map_characters(padded, _encode_letter), np.asarray(
        pc.utf8_length(padded), np.int64
    )


def _encode_letter(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )
