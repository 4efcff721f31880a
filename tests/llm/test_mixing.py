"""Test source mixing: target allocation, sampling, permutations and reported word counts."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.builders import collect_sorted_rows
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    run_reference_sql,
    make_df,
    prose,
    with_conflicting_columns,
)
from voltape.llm.draws import SamplingSchedule, allocate_with_caps, permute
from voltape.llm.jobs import source_mixture, build_weighted_mixture
from voltape.llm.mixing import build_token_streams, mix_sources

WEIGHTS = {"large": 1, "small": 5, None: 1}
# Each word encodes its document id and its position in that document.
TEXTS = {n: "\t ".join(f"{n}:{pos}" for pos in range(n % 23)) for n in range(120)}
SOURCES = {
    n: "small" if n % 20 == 1 else None if n % 5 == 0 else "large" for n in TEXTS
}


def make_numbered_mixture(spark, n_partitions: int):
    docs = make_df(
        spark, [(n, text, None, SOURCES[n], len(text)) for n, text in TEXTS.items()]
    )
    streams = build_token_streams(docs.repartition(n_partitions))
    return mix_sources(streams, WEIGHTS, block_length=8, shard_blocks=25)


@pytest.fixture(scope="module")
def mixture(spark):
    return make_numbered_mixture(spark, 1)


def test_allocation_redistributes_excess_within_caps():
    assert allocate_with_caps(100, [1, 2, 3, 4], [90, 25, 0, 10]) == [65, 25, 0, 10]
    assert allocate_with_caps(100, [1, 0], [30, 500]) == [30, 0]


@pytest.mark.parametrize("size", [1, 2, 5, 64, 65, 1_000])
def test_each_key_produces_a_valid_permutation(size):
    permutations = [
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 1_000)
    ]
    assert sorted(permutations[0]) == sorted(permutations[1]) == list(range(size))
    assert size < 64 or permutations[0] != permutations[1]


def test_shard_counts_vary_but_sum_to_exact_quotas():
    sizes = np.array([50_000, 0, 30_000, 20_001])
    schedule = SamplingSchedule(
        sizes, sizes, block_length=1, shard_blocks=1_000, seed=0
    )
    offsets, counts = np.array([schedule.counts(n) for n in range(101)]).transpose(
        1, 0, 2
    )
    assert counts.sum(axis=0).tolist() == sizes.tolist()
    assert counts.sum(axis=1).tolist() == [1_000] * 100 + [1]
    assert (offsets == np.cumsum(counts, axis=0) - counts).all()
    assert 10 < counts[:-1, 0].std() < 32


def test_samples_single_shard_independently_at_trillion_token_scale():
    sizes = np.array([2 * 10**13, 10**13])
    slots = SamplingSchedule(sizes, sizes[::-1], 1_024, 4_096, seed=0).slots(5_000_000)
    assert len(set(zip(slots["source"], slots["block"]))) == 4_096
    assert slots["source"].mean() == pytest.approx(2 / 3, abs=0.05)


def test_word_counts_match_across_blocks_documents_and_usage(mixture):
    blocks = mixture.blocks().collect()
    docs = mixture.documents().collect()
    word_counts = Counter(word for block in blocks for word in block.text.split())
    assert word_counts == Counter(word for doc in docs for word in doc.text.split())
    words_per_doc = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert collect_sorted_rows(mixture.usage(), "doc_id", "taken") == [
        (n, words_per_doc[n]) for n in TEXTS
    ]

    assert all(
        doc.text in TEXTS[doc.doc_id] and doc.n_chars == len(doc.text) for doc in docs
    )
    assert all(len(block.text.split()) == block.n_tokens <= 8 for block in blocks)
    assert sorted(25 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert mixture.targets["small"] == 3 * mixture.streams.sizes["small"]
    for source, target in mixture.targets.items():
        counts = [
            word_counts[word]
            for n in TEXTS
            if SOURCES[n] == source
            for word in TEXTS[n].split()
        ]
        assert sum(counts) == round(target) and max(counts) - min(counts) <= 1


def test_mixture_is_independent_of_partitioning(spark, mixture):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        repartitioned_blocks = collect_sorted_rows(
            make_numbered_mixture(spark, 5).blocks()
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert repartitioned_blocks == collect_sorted_rows(mixture.blocks())


def test_single_source_samples_each_edge_case_row_once(spark):
    rows = [(None, " a "), (1, "b c"), (1, "b c"), (1, "d"), (2, prose(1, 300_000))]
    docs = with_conflicting_columns(make_df(spark, [*rows, (3, None), (4, " \n")]))
    mixture = build_weighted_mixture(docs)
    expected_usage = [(None, 1), (1, 1), (1, 2), (1, 2), (2, 300_000), (3, 0), (4, 0)]
    assert collect_sorted_rows(mixture.usage(), "doc_id", "taken") == expected_usage
    assert mixture.documents().columns == docs.columns
    assert collect_sorted_rows(mixture.documents(), "doc_id", "text") == rows


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no_rows", "no_words"])
def test_mixture_is_empty_when_input_has_no_words(spark, rows):
    mixture = build_weighted_mixture(make_df(spark, rows))
    assert mixture.blocks().isEmpty()
    assert collect_sorted_rows(mixture.usage(), "target", "taken") == [(0, 0)] * len(
        rows
    )


def test_targets_match_reference_sql_and_are_met(spark, corpus_dir):
    usage_df = source_mixture(spark, str(corpus_dir))
    expected = run_reference_sql(corpus_dir, "mixture_targets")
    assert_same_rows(usage_df.select(expected.column_names), expected)
    source_totals_df = usage_df.groupBy("source", "target").agg(
        F.sum("taken").alias("taken"),
        F.max(col("taken") - 3 * col("size")).alias("excess"),
    )
    assert (
        collect_sorted_rows(
            source_totals_df.filter("abs(taken - target) > 0.5 OR excess > 0")
        )
        == []
    )
