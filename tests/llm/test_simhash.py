"""Tests for SimHash grouping against brute force: dense clusters, long chains and edge cases."""

import random
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.builders import collect_sorted_rows
from tests.llm.samples import make_df, prose, with_conflicting_columns
from voltape.llm.components import connected_components
from voltape.llm.hamming import hamming_links
from voltape.llm.jobs import simhash_groups
from voltape.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64(" ".join(words[i : i + shingle_size]), seed=42).intdigest()
        for i in starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_component_ids(adjacency: np.ndarray, labels: np.ndarray) -> list[int]:
    while (
        (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = np.minimum(min_labels, labels)
    return labels.tolist()


def within(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    bits = fingerprints.view(np.uint64)
    return np.bitwise_count(bits[:, None] ^ bits) <= max_distance


@pytest.mark.parametrize("size", [1, 3])
def test_fingerprints_match_reference_implementation(spark, size):
    texts = [
        None,
        "",
        " \t",
        "One",
        "a B",
        "É\x0bé\x0c\u00a0x\r\ny z",
        "a b c d",
        prose(1, 40_000),
    ]
    result_df = make_df(spark, list(enumerate(texts))).select(
        "doc_id", simhash("text", size).alias("f")
    )
    assert [value % 2**64 for _, value in collect_sorted_rows(result_df)] == [
        reference_simhash(t, size) for t in texts
    ]


@pytest.mark.parametrize(
    ("distance", "bucket_limit"),
    [(0, 10**6), (1, 10**6), (3, 10**6), (3, 4_000), (4, 10**6)],
)
def test_hamming_link_components_match_brute_force(spark, distance, bucket_limit):
    rng, values = random.Random(distance), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]:
        noisy_bits = [0, 63, *rng.sample(range(1, 63), 22)]
        flips = (rng.sample(noisy_bits, rng.randint(0, 6)) for _ in range(60))
        values |= {centre ^ sum(1 << bit for bit in bits) for bits in flips}
    nodes = np.sort(np.array(list(values), np.uint64).view(np.int64))
    fingerprints = make_df(
        spark, [(node,) for node in nodes.tolist()], "fingerprint long"
    )
    edges = hamming_links(fingerprints, distance, bucket_limit).toArrow()
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    adjacency[
        np.searchsorted(nodes, edges["node"]), np.searchsorted(nodes, edges["parent"])
    ] = True
    expected = reference_component_ids(within(nodes, distance), nodes)
    assert reference_component_ids(adjacency | adjacency.T, nodes) == expected


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] * 2
    edges += [(500, leaf) for leaf in range(200, 400)]
    result_df = connected_components(make_df(spark, edges, "node long, parent long"))
    expected_star = [(node, 200) for node in [*range(200, 400), 500]]
    assert (
        collect_sorted_rows(result_df)
        == [(node, 0) for node in range(100)] + expected_star
    )


def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    long_text, other_text = prose(1, 20_000), prose(2)
    rows = [
        (5, long_text),
        (3, long_text.upper() + " more"),
        (None, long_text),
        (7, other_text),
        (7, other_text),
    ]
    rows += [(7, prose(3)), (None, prose(4)), (8, None), (9, " ")]
    docs = with_conflicting_columns(make_df(spark, rows))
    expected = [
        (None, None),
        (None, 3),
        (3, 3),
        (5, 3),
        (7, 7),
        (7, 7),
        (7, 7),
        (8, 8),
        (9, 8),
    ]
    assert (
        collect_sorted_rows(find_near_duplicate_groups(docs), "doc_id", "component_id")
        == expected
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "key") == [
        (n, "mine") for n in (None, 3, 7, 7, 8)
    ]


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(make_df(spark, [])).isEmpty()


def test_corpus_groups_match_brute_force(spark, corpus_dir, tmp_path):
    texts = pq.read_table(corpus_dir / "documents.parquet")["text"].to_pylist()
    texts += [
        f"{text} {suffix}" for text in texts[:100] for suffix in ("a", "a near copy")
    ]
    ids = np.arange(len(texts))
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), tmp_path / "documents.parquet"
    )
    fingerprints = np.array([reference_simhash(text) for text in texts], np.uint64)
    components = reference_component_ids(within(fingerprints, 3), ids)
    expected = zip(ids, (f"{value:016x}" for value in fingerprints), components)
    assert len(set(components)) < len(set(fingerprints))
    assert collect_sorted_rows(simhash_groups(spark, str(tmp_path))) == list(expected)
