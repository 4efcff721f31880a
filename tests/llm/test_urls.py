"""Tests for the Shift-And automaton against regexes, and for URL rules on synthetic URLs."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tests.builders import collect_sorted_rows
from tests.comparing import assert_same_rows
from tests.llm.samples import run_reference_sql, make_df, with_conflicting_columns
from voltape.llm.jobs import SITE_RULES, url_verdicts
from voltape.llm.shift_and import GlobSet
from voltape.llm.urls import ALLOW, BLOCK, JUNK_RULES, Rule, classify_urls

PAGES_SCHEMA = "page_id long, url string"


def glob_to_regex(glob: str) -> str:
    host, slash, path = glob.partition("/")
    host = host.replace("?", "[^/]").replace("*", "[^/]*")
    return host + slash + path.replace("?", ".").replace("*", ".*")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abé/*?", max_size=8), max_size=40),
    st.lists(st.text("abéz/", max_size=9)),
)
def test_first_match_agrees_with_regex(globs, texts):
    expected = [
        next(
            (
                n
                for n, glob in enumerate(globs)
                if re.fullmatch(glob_to_regex(glob), text)
            ),
            None,
        )
        for text in texts
    ]
    assert (
        GlobSet(globs).first_match(pa.array(texts, pa.string())).to_pylist() == expected
    )


def test_patterns_can_span_multiple_machine_words():
    globs = ["a" * 200 + "*b", *(f"*.site{n}.test/*" for n in range(3_000))]
    texts = [
        "a" * 201 + "b",
        "a" * 199 + "b",
        *(f"w.site{n}.test/x" for n in range(0, 3_000, 7)),
    ]
    actual = GlobSet(globs).first_match(pa.array(texts))
    assert actual.to_pylist() == [0, None, *range(1, 3_001, 7)]


def test_applies_longest_matching_rule_to_host_and_subdomains(spark):
    cases = {
        "HTTP://A.Example.ORG/es/x?q=/a#b": ("example.org/es/", BLOCK),
        "https://me@example.org.:8080/en/19": ("example.org/en/1", BLOCK),
        "http://example.org/ES/": ("org/", ALLOW),
        "http://notexample.org/es/": ("org/", ALLOW),
        "http://casino.org/login/": ("org/", ALLOW),
        "http://example.org?/es/": (None, "review"),
        "http://a.net/x.com/de/": (None, "review"),
        "http://a.net/casino/a.exe.html": (None, "review"),
        "http://a.net/x/a.exe?v=1": ("*/*.exe$", BLOCK),
        "http://a.com/de/" + "x" * 50_000: ("com/de/", BLOCK),
    }
    pages = make_df(spark, list(enumerate(cases)), PAGES_SCHEMA)
    classified_df = classify_urls(pages, [*JUNK_RULES, *SITE_RULES], default="review")
    assert [
        row[1:]
        for row in collect_sorted_rows(classified_df, "page_id", "rule", "verdict")
    ] == [*cases.values()]


def test_classifies_all_edge_case_rows(spark):
    rows = [(None, "x://a/"), (1, None), (2, ""), (3, "a/b"), (4, "://"), (4, "://")]
    pages = with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA))
    classified_df = classify_urls(pages, [Rule(ALLOW, "A", "/"), Rule(BLOCK, "a", "/")])
    invalid_url_rows = [(n, "", "", None, ALLOW) for n in (1, 2, 3, 4, 4)]
    actual = collect_sorted_rows(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    )
    assert actual == [(None, "a", "/", "a/", BLOCK), *invalid_url_rows]
    assert collect_sorted_rows(classify_urls(pages, []), "rule") == [(None,)] * 6
    assert classify_urls(make_df(spark, [], PAGES_SCHEMA), SITE_RULES).isEmpty()


def test_rule_rejects_invalid_verdict_or_host():
    for fields in ("maybe", "a"), (BLOCK, ""), (BLOCK, "a/b"):
        with pytest.raises(ValueError):
            Rule(*fields)


def test_verdicts_match_reference_sql(spark, corpus_dir):
    result_df = url_verdicts(spark, str(corpus_dir))
    site_verdicts = result_df.withColumn(
        "verdict", when(col("rule").isNotNull(), col("verdict"))
    )
    assert_same_rows(
        site_verdicts.drop("junk_rule"), run_reference_sql(corpus_dir, "url_site_rules")
    )
    assert result_df.filter(col("verdict").isin(ALLOW, BLOCK)).count() == 250
