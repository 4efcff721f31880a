"""Text helpers for Spark tasks: size-bounded Arrow slices, segmentation and character mapping."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from voltape.llm.arrays import batch_slices, segment_sums

SLICE_BYTES = 2 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at two slices, unless the user has configured a size.

    Each task holds several copies of a batch outside the JVM heap and doesn't release that memory.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, 2 * SLICE_BYTES)


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to about ``SLICE_BYTES`` of whole texts at a time.

    Only the text column is sent to Python; the other columns stay in the JVM. Spark strings can
    contain invalid UTF-8, as crawled text does. Invalid bytes become replacement characters.
    """

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[span]) for span in iter_text_slices(texts)])

    limit_arrow_batch_size(SparkSession.active())
    # asNondeterministic() stops Spark from duplicating the UDF in each filter and column using it.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()(
        make_valid_utf8(text)
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Iterate over slices of whole texts, about ``SLICE_BYTES`` each, to bound memory usage."""
    return batch_slices(np.asarray(pc.binary_length(texts).fill_null(0)), SLICE_BYTES)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.fill_null("").cast(pa.binary()).to_pylist()


def map_characters(strings: pa.Array, encode_char: Callable[[str], int]) -> np.ndarray:
    """Return a flat array of character codes, encoding each distinct character only once."""
    code_points = np.frombuffer(
        "".join(strings.to_numpy(False)).encode("utf-32-le"), np.uint32
    )
    lookup = np.zeros(code_points.max(initial=0) + 1, np.int32)
    lookup[code_points] = 1
    distinct = np.flatnonzero(lookup)
    lookup[distinct] = [encode_char(chr(code_point)) for code_point in distinct]
    return lookup[code_points]


@dataclass(frozen=True)
class TextSegments:
    """The dictionary-encoded, non-empty segments of a batch of texts, such as words or lines.

    For every segment, in text order, ``codes`` holds its index into ``distinct`` and ``owners``
    the index of its source text. ``counts`` is the number of segments in each text.
    """

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def words(cls, texts: pa.Array) -> Self:
        return cls._of(pc.utf8_split_whitespace(texts.fill_null("")))

    @classmethod
    def lines(cls, texts: pa.Array) -> Self:
        return cls._of(pc.split_pattern(texts.fill_null(""), "\n"))

    @classmethod
    def _of(cls, lists: pa.ListArray) -> Self:
        encoded = lists.flatten().dictionary_encode()
        codes = np.asarray(encoded.indices)
        parents = np.asarray(lists.value_parent_indices())
        non_empty = (np.asarray(pc.binary_length(encoded.dictionary)) > 0)[codes]
        codes = codes[non_empty]
        parents = parents[non_empty]
        return cls(
            encoded.dictionary,
            codes,
            parents,
            np.bincount(parents, minlength=len(lists)),
        )

    def lengths(self) -> np.ndarray:
        """Return the length in characters of each distinct segment."""
        return np.asarray(pc.utf8_length(self.distinct), np.int64)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per distinct segment, over the segments of each text."""
        return segment_sums(
            np.asarray(values, np.float64).take(self.codes), self.counts
        )

    def tally(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count segment occurrences per text, returning (text indices, segment codes, counts)."""
        n_codes = max(len(self.distinct), 1)
        pairs, counts = np.unique(
            self.owners * n_codes + self.codes, return_counts=True
        )
        return *np.divmod(pairs, n_codes), counts
