"""Test the suffix automaton against brute force, and license detection on synthetic texts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import collect_sorted_rows
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    run_reference_sql,
    make_df,
    prose,
    with_conflicting_columns,
)
from voltape.llm.jobs import license_findings
from voltape.llm.license_texts import TEMPLATES
from voltape.llm.licenses import LicenseScanner, scan_licenses
from voltape.llm.suffix_automaton import SuffixAutomaton

SCANNER = LicenseScanner()
MIT = max((text for label, text in TEMPLATES if label == "mit"), key=len)


def span_labels(text: str) -> list[str]:
    return [span[0] for span in SCANNER.scan(text.encode())[2]]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("abc", max_size=9), max_size=4), st.text("abcd", max_size=20))
def test_matching_statistics_and_occurrences_match_brute_force(sequences, text):
    expected = {}
    for end in range(1, len(text) + 1):
        for seq_id, sequence in enumerate(sequences):
            for seq_end in range(1, len(sequence) + 1):
                n = max(
                    n
                    for n in range(end + 1)
                    if sequence[:seq_end].endswith(text[end - n : end])
                )
                if n:
                    expected.setdefault(end, {})[seq_id, seq_end] = n
    automaton = SuffixAutomaton(sequences)
    statistics = automaton.matching_statistics(text)
    assert {
        end: automaton.occurrences(state, n, 1) for end, state, n in statistics
    } == expected


@pytest.mark.parametrize(
    ("label", "text"), TEMPLATES, ids=[label for label, _ in TEMPLATES]
)
def test_distinguishes_similar_license_templates(label, text):
    n_words, _, spans = SCANNER.scan(f"one two {text.upper()} three".encode())
    assert spans == [(label, 2, n_words - 1, 1.0)]


def test_matches_are_chained_across_small_edits_only():
    edited = MIT.replace("any person", "Example Ltd and friends").replace("merge, ", "")
    [(label, start, _, coverage)] = SCANNER.scan(edited.encode())[2]
    assert (label, start) == ("mit", 0) and 0.9 < coverage < 1
    first_half, second_half = MIT.split("distribute, ")
    assert span_labels(first_half) == []
    assert span_labels(f"{second_half} {first_half}") == []
    assert span_labels(f"{first_half} {prose(1, 50)} {second_half}") == []
    assert span_labels(f"{MIT} {MIT}") == ["mit", "mit"]
    assert span_labels("GNU General Public License, version 4") == []


def test_finds_overlapping_and_nested_phrases():
    scanner = LicenseScanner([("x", "a a"), ("y", "a a b"), ("z", "b")], [])
    assert sorted(scanner.scan(b"A a-a b")[1]) == [
        ("x", 0),
        ("x", 1),
        ("y", 1),
        ("z", 3),
    ]
    assert SCANNER.scan("cc byé, acc by; CC_BY".encode())[:2] == (6, [("cc-by", 4)])


def test_scans_every_edge_case_row(spark):
    long_text = f"{prose(1, 400_000)} All rights\nreserved."
    rows = [
        (None, "cc by"),
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "cc by cc by"),
        (4, "cc by cc by"),
    ]
    scanned_df = scan_licenses(with_conflicting_columns(make_df(spark, rows)))
    actual = collect_sorted_rows(
        scanned_df.selectExpr("doc_id", "n_words", "phrases.first_word AS at", "spans")
    )
    assert actual[:3] == [(None, 2, [0], []), (1, 0, [], []), (2, 0, [], [])]
    assert actual[3:] == [
        (3, 400_003, [400_000], []),
        (4, 4, [0, 2], []),
        (4, 4, [0, 2], []),
    ]
    assert scan_licenses(make_df(spark, [])).isEmpty()


def test_findings_match_reference_sql(spark, corpus_dir):
    actual = license_findings(spark, str(corpus_dir)).toArrow()
    expected = run_reference_sql(corpus_dir, "license_phrases")
    assert_same_rows(actual.select(expected.column_names), expected)
    assert {"", "mit", "apache-2.0", "gpl,gpl-3.0", "reserved"} <= set(
        actual["labels"].to_pylist()
    )
    assert all((row["score"] > 0) == bool(row["labels"]) for row in actual.to_pylist())
