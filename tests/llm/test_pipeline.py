"""Tests for each stage of the corpus pipeline."""

import pytest

from corpus_pipeline import STAGES, run
from tests.builders import collect_sorted_rows
from tests.llm.samples import make_df, prose, with_conflicting_columns
from voltape.llm.corpus import read_corpus
from voltape.workspace.files import session_settings
from voltape.workspace.scratch import materialize

COPY, NEAR_COPY, SHOUTING, FOREIGN, EMPTY, TWICE, LONG = range(10_001, 10_008)


@pytest.fixture(scope="module")
def results(spark, corpus_dir):
    """Return the input and each stage's output, injecting rows derived from clean documents."""
    docs, labels = (
        read_corpus(spark, str(corpus_dir), name) for name in ("documents", "labels")
    )
    clean_df = (
        docs.join(labels.filter("quality = 1"), "doc_id").filter("lang = 'en'").dropna()
    )
    texts = [
        row.text for row in clean_df.orderBy(-clean_df.n_chars, "doc_id").collect()
    ]
    to_cyrillic = {code: code + 0x3CF for code in [*range(65, 91), *range(97, 123)]}
    reversed_text = " ".join(reversed(texts[1].split(" ")))
    injected = [(COPY, texts[0]), (NEAR_COPY, f"{texts[0]} The."), (None, texts[0])]
    injected += [(SHOUTING, texts[0].upper().replace(" ", "!! ")), (EMPTY, "")]
    injected += [
        (FOREIGN, texts[0].translate(to_cyrillic)),
        (TWICE, reversed_text),
        (TWICE, reversed_text),
    ]
    injected += [(LONG, "\n".join(texts))]
    results = [
        materialize(
            with_conflicting_columns(docs.unionByName(make_df(spark, injected)))
        )
    ]
    for _, stage in STAGES:
        results.append(materialize(stage(spark, results[-1], str(corpus_dir))))
    return results


def collect_injected_ids(docs):
    return [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            docs.filter("nvl(doc_id > 10000, true)"), "doc_id"
        )
    ]


def test_each_filter_drops_expected_injected_rows(results):
    assert collect_injected_ids(results[1]) == [
        None,
        COPY,
        NEAR_COPY,
        FOREIGN,
        TWICE,
        TWICE,
        LONG,
    ]
    assert collect_injected_ids(results[2]) == [
        None,
        COPY,
        NEAR_COPY,
        TWICE,
        TWICE,
        LONG,
    ]
    assert collect_injected_ids(results[3]) == [TWICE, LONG]


def test_clean_documents_pass_both_filters(spark, corpus_dir, results):
    positive_labels = read_corpus(spark, str(corpus_dir), "labels").filter(
        "quality = 1"
    )
    counts = [
        docs.filter("text != ''").join(positive_labels, "doc_id", "semi").count()
        for docs in results[:3]
    ]
    assert counts[2] >= 0.99 * counts[0]


def test_all_stages_except_last_preserve_schema(results):
    assert all(docs.dtypes == results[0].dtypes for docs in results[1:-1])


def test_mixing_resamples_documents_and_preserves_word_count(results):
    agg_exprs = r"sum(regexp_count(text, '\\S+'))", "count(DISTINCT doc_id)"
    before, after = (docs.selectExpr(*agg_exprs).first() for docs in results[3:5])
    rounding_tolerance = results[3].select("source").distinct().count() / 2
    assert abs(after[0] - before[0]) <= rounding_tolerance and after[1] < before[1]
    assert (
        not results[4].groupBy("doc_id", "text").count().filter("count > 1").isEmpty()
    )


@pytest.mark.parametrize("name", ["simhash_near_dedup", "mix_sources"])
def test_text_column_is_shuffled_only_once(spark, corpus_dir, results, name):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = dict(STAGES)[name](spark, results[3], str(corpus_dir))
        node, n_shuffles = (
            result_df._jdf.queryExecution().executedPlan().executedPlan(),
            0,
        )
    # Follow the first child because the text column is on the left side of each join.
    while node.children().nonEmpty():
        node, n_shuffles = node.children().head(), n_shuffles + (
            node.nodeName() == "Exchange"
        )
    assert "text" in node.schema().fieldNames() and n_shuffles == 1


def test_every_mixed_row_is_encoded(results):
    assert (
        results[5].filter("round_trip AND n_tokens > 0").count() == results[4].count()
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_classifier", [None, 1, 1, 4]),
        ("language_id", [None, 1, 1, 4]),
        ("simhash_near_dedup", [None, 1, 2, 4]),
        ("mix_sources", [None, 1, 1, 4]),
        ("sentencepiece_encode", [None, None, 1, 1, 2, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, kept):
    make_df(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows = [(), (None, prose(0)), (1, prose(1)), (1, prose(1)), (2, None), (3, "")]
    docs = with_conflicting_columns(make_df(spark, [*rows, (4, prose(4, 100_000))]))
    result_df = dict(STAGES)[name](spark, docs, str(tmp_path))
    assert collect_sorted_rows(result_df, "doc_id") == [(doc_id,) for doc_id in kept]


def test_empty_tables_produce_no_rows(spark, tmp_path):
    make_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert run(spark, str(tmp_path)).isEmpty()
