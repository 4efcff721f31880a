"""Test one-permutation MinHash against a reference implementation and exact Jaccard similarity."""

import itertools

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import avg, lit, stddev

from tests.builders import collect_sorted_rows
from tests.llm.samples import make_df, prose, uses_python_udf, with_conflicting_columns
from voltape.llm.minhash import MinHash, as_hex, with_fingerprints


def chained_hash(*parts: bytes) -> int:
    digest = 42
    for part in parts:
        digest = xxhash.xxh64_intdigest(part, digest)
    return digest


def reference_fingerprint(text: str | None) -> str:
    words = (text or "").lower().encode().split()
    bin_minima = {}
    for start in range(max(len(words) - 4, 1)):
        digest = chained_hash(*words[start : start + 5]) >> 2
        bin_minima[digest >> 54] = min(digest, bin_minima.get(digest >> 54, digest))
    hex_digits = ""
    for bin_id in range(256):
        bin_bytes = bin_id.to_bytes(4, "little")
        probes = (
            chained_hash(bin_bytes, n.to_bytes(4, "little")) % 256
            for n in itertools.count()
        )
        source_bin = next(
            probe for probe in itertools.chain([bin_id], probes) if probe in bin_minima
        )
        hex_digits += f"{chained_hash(bin_minima[source_bin].to_bytes(8, 'little'), bin_bytes) % 16:x}"
    return hex_digits


def test_edge_case_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "É b\tc  d e f",
        *(prose(n, n) for n in (30, 300, 200_000)),
    ]
    rows = [(None, "no id"), (0, "twice"), (0, "twice"), *enumerate(texts, 1)]
    fingerprints_df = with_fingerprints(with_conflicting_columns(make_df(spark, rows)))
    assert not uses_python_udf(fingerprints_df)
    hex_df = fingerprints_df.select("doc_id", as_hex("fingerprint").alias("hex"))
    assert collect_sorted_rows(hex_df) == [
        (doc_id, reference_fingerprint(text)) for doc_id, text in rows
    ]
    assert with_fingerprints(make_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(128, 1), MinHash(64, 16)], ids=str
)
def test_estimates_are_unbiased_for_short_and_long_texts(spark, minhash):
    rows = []
    for n_shingles, pair_id in itertools.product([6, 60, 1_500], range(60)):
        words = [f"w{pair_id}-{n}" for n in range(2 * n_shingles + 4)]
        starts = 0, n_shingles // 3
        rows.append(
            (
                n_shingles,
                *(" ".join(words[start : start + n_shingles + 4]) for start in starts),
            )
        )
    pairs_df = make_df(spark, rows, "n int, a string, b string")
    estimate = minhash.similarity(minhash.fingerprint("a"), minhash.fingerprint("b"))
    stats_df = (
        pairs_df.select("n", estimate.alias("e"))
        .groupBy("n")
        .agg(avg("e"), stddev("e"))
    )
    _, means, stddevs = np.array(stats_df.collect()).T
    np.testing.assert_allclose(means, 0.5, atol=0.04)
    assert stddevs.max() < 0.11


def test_similarity_of_identical_unrelated_and_null_fingerprints(spark):
    minhash = MinHash()
    pairs_df = make_df(
        spark, [(f"a{n}", f"b{n}") for n in range(40)], "a string, b string"
    )
    fingerprints_df = pairs_df.select(
        *(minhash.fingerprint(name).alias(name) for name in "ab")
    )
    null_fingerprint = lit(None).cast("array<long>")
    scores_df = fingerprints_df.select(
        *(minhash.similarity("a", other) for other in ("a", "b", null_fingerprint))
    )
    for identical_score, unrelated_score, null_score in scores_df.collect():
        assert (
            identical_score == 1 and 0 <= unrelated_score < 0.1 and null_score is None
        )
