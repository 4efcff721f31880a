"""One-permutation MinHash document fingerprints, built from native Spark expressions.

Each shingle is hashed once. The hash's leading bits select a bin, and each bin keeps its minimum
hash. Empty bins are filled by optimal densification (Shrivastava, 2017): each copies the first
non-empty bin in its own random probe sequence. Only a few low-order bits per bin are stored, and
the similarity estimate is corrected for random collisions (Li and König, 2010).

Fingerprints are computed per row, with no explode or shuffle.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_remove,
    bit_count,
    coalesce,
    concat,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from voltape.llm.corpus import let

# Drop two hash bits so the bin upper bounds can be generated without overflow.
_HASH_BITS = 62
_SINGLE_PROBES = 4
_PROBES_PER_BIN = 32


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters. Fingerprints are comparable only if built with the same parameters."""

    n_bins: int = 256
    bits_per_bin: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if self.n_bins < 64 or self.n_bins.bit_count() != 1:
            raise ValueError("n_bins must be a power of two, 64 at least")
        if self.bits_per_bin not in (1, 2, 4, 8, 16):
            raise ValueError("bits_per_bin must be 1, 2, 4, 8 or 16")

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text, with its bins packed into an array of longs.

        Text is lowercased and split on ASCII whitespace. A text shorter than one shingle is
        treated as a single shingle, so null, empty and blank texts have the same fingerprint.
        """
        words = array_remove(split(lower(coalesce(text, lit(""))), r"\s"), "")
        minima = self._bin_minima(let(words, self._shingle_hashes))
        return let(let(minima, self._densified_bits), self._packed)

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Estimate shingle Jaccard similarity (0 to 1), or null if either fingerprint is null."""
        lowest_bits = sum(1 << bit for bit in range(0, 64, self.bits_per_bin))
        bin_mask = lit(int.from_bytes(lowest_bits.to_bytes(8), signed=True)).cast(
            "long"
        )

        def count_mismatched_bins(a: Column, b: Column) -> Column:
            shifted = (
                shiftrightunsigned(a.bitwiseXOR(b), n) for n in range(self.bits_per_bin)
            )
            return bit_count(
                reduce(lambda acc, x: acc.bitwiseOR(x), shifted).bitwiseAND(bin_mask)
            )

        n_mismatches = aggregate(
            zip_with(left, right, count_mismatched_bins), lit(0), lambda acc, x: acc + x
        )
        collision_prob = 0.5**self.bits_per_bin
        estimate = (1 - n_mismatches / self.n_bins - collision_prob) / (
            1 - collision_prob
        )
        return let(estimate, lambda value: when(value < 0, 0.0).otherwise(value))

    def _shingle_hashes(self, words: Column) -> Column:
        starts = sequence(
            lit(1), greatest(size(words) - self.shingle_words + 1, lit(1))
        )
        return transform(
            starts,
            lambda start: shiftrightunsigned(
                xxhash64(F.slice(words, start, self.shingle_words)), 64 - _HASH_BITS
            ),
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Return each bin's minimum hash, or null if the bin is empty.

        Bin upper bounds are added as sentinels before sorting, so every bin has an entry.
        """
        width = (1 << _HASH_BITS) // self.n_bins
        upper_bounds = sequence(lit(width - 1), lit((1 << _HASH_BITS) - 1), lit(width))

        def select_first_per_bin(sorted_hashes: Column) -> Column:
            def is_first_in_bin(value: Column, index: Column) -> Column:
                return when(
                    index > 0, value.bitwiseXOR(sorted_hashes[index - 1]) >= width
                ).otherwise(True)

            return F.filter(sorted_hashes, is_first_in_bin)

        minima = let(sort_array(concat(upper_bounds, hashes)), select_first_per_bin)
        return transform(minima, lambda value: when(value % width != width - 1, value))

    def _densified_bits(self, minima: Column) -> Column:
        """Fill empty bins and return the bits to store for each bin.

        Probing runs in rounds of increasing size and stops once it finds a non-empty bin. Each
        value is rehashed with its bin index, so bins that copy the same hash collide independently,
        as the bias correction assumes.
        """

        def probe(bin_index: Column, attempt: Column) -> Column:
            return minima[
                xxhash64(bin_index, attempt).bitwiseAND(self.n_bins - 1).cast("int")
            ]

        def probe_range(bin_index: Column, first: int, last: int) -> Column:
            return aggregate(
                sequence(lit(first), lit(last)),
                lit(None).cast("long"),
                lambda acc, attempt: coalesce(acc, probe(bin_index, attempt)),
            )

        def compute_bin_bits(bin_min: Column, bin_index: Column) -> Column:
            round_ends = [
                _SINGLE_PROBES,
                32,
                self.n_bins,
                4 * self.n_bins,
                _PROBES_PER_BIN * self.n_bins,
            ]
            value = coalesce(
                bin_min,
                *(probe(bin_index, lit(attempt)) for attempt in range(_SINGLE_PROBES)),
                *(
                    probe_range(bin_index, start, end - 1)
                    for start, end in zip(round_ends, round_ends[1:])
                ),
                array_min(minima),
            )
            return xxhash64(value, bin_index).bitwiseAND((1 << self.bits_per_bin) - 1)

        return transform(minima, compute_bin_bits)

    def _packed(self, bins: Column) -> Column:
        bins_per_long = 64 // self.bits_per_bin
        return transform(
            sequence(lit(1), lit(self.n_bins), lit(bins_per_long)),
            lambda start: aggregate(
                F.slice(bins, start, bins_per_long),
                lit(0).cast("long"),
                lambda acc, bits: shiftleft(acc, self.bits_per_bin).bitwiseOR(bits),
            ),
        )


def with_fingerprints(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add or overwrite the ``fingerprint`` column with the MinHash of ``text``.

    Identical texts, including those in duplicate rows, get identical fingerprints.
    """
    return docs.withColumn("fingerprint", minhash.fingerprint("text"))


def as_hex(longs: Column | str) -> Column:
    """Encode an array of longs as a lowercase hex string, with 16 digits per element."""
    return lower(array_join(transform(longs, lambda n: lpad(F.hex(n), 16, "0")), ""))
