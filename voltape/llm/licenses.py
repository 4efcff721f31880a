"""Scan full texts for licenses using one word-level suffix automaton over all license texts.

Each text passes through the automaton once, regardless of the number of licenses. The matching
statistics identify both short phrases and longer template matches. Matches that occur in order
in both the text and the template are chained, so a notice is still detected when a name is
filled in or a few words change. The scan is a single pass over the rows, without a shuffle.
"""

import string
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_type

from voltape.llm.license_texts import PHRASES, TEMPLATES
from voltape.llm.suffix_automaton import SuffixAutomaton
from voltape.llm.texts import map_texts, encode_utf8

_WORD_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)}
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else 0x20 for byte in range(0x100)
).lower()
_SHORT_TEMPLATE_WORDS = 12

_MATCH_FIELDS = {"label": pa.string(), "first_word": pa.int64()}
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "phrases": pa.list_(pa.struct(_MATCH_FIELDS)),
        "spans": pa.list_(
            pa.struct(
                {**_MATCH_FIELDS, "end_word": pa.int64(), "coverage": pa.float64()}
            )
        ),
    }
)


class _MatchChain(NamedTuple):
    """A chain of matches against one template, with its matched word count and word offsets."""

    covered: int
    first_word: int
    end_word: int
    template_end: int


class LicenseScanner:
    """Match texts against license phrases and templates, given as (label, text) pairs.

    Matches of at least ``min_match`` words are chained across gaps of up to ``max_gap`` words. A
    chain is reported if it covers at least ``min_coverage`` of its template and at least 12 words
    (or the whole template, if shorter). When chains overlap, only the best-scoring one is kept.
    """

    def __init__(
        self,
        phrases: Sequence[tuple[str, str]] = PHRASES,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        min_match: int = 4,
        max_gap: int = 20,
        min_coverage: float = 0.7,
    ):
        self._labels = [label for label, _ in (*templates, *phrases)]
        sequences = [_split_words(text.encode()) for _, text in (*templates, *phrases)]
        self._sizes = [len(sequence) for sequence in sequences]
        self._n_templates = len(templates)
        self._min_match = min_match
        self._max_gap = max_gap
        self._needed = [
            max(min_coverage * n, min(n, _SHORT_TEMPLATE_WORDS)) for n in self._sizes
        ]
        self._shortest = min([min_match, *self._sizes])
        if self._shortest < 1 or any(
            n < min_match for n in self._sizes[: len(templates)]
        ):
            raise ValueError(
                "a phrase needs a word, and a template at least min_match words"
            )
        self._automaton = SuffixAutomaton(sequences)
        self._phrases_at = [
            list(self._whole_phrases(*state))
            for state in enumerate(self._automaton.lengths)
        ]

    def scan(self, text: bytes) -> tuple[int, list[tuple], list[tuple]]:
        """Return a text's word count, phrase matches and template spans; see ``scan_licenses``."""
        words = _split_words(text)
        phrases = []
        matches = defaultdict(dict)
        for end, state, length in self._automaton.matching_statistics(
            words, self._shortest
        ):
            phrases += [
                (label, end - n) for label, n in self._phrases_at[state] if n <= length
            ]
            occurrences = self._automaton.occurrences(state, length, self._min_match)
            for (template_id, template_end), n in occurrences.items():
                if template_id < self._n_templates:
                    # An extended match has the same start offsets, so it overwrites the shorter one.
                    matches[template_id][end - n, template_end - n] = n
        return len(words), phrases, self._best_spans(matches, len(words))

    def _whole_phrases(self, state: int, length: int) -> Iterator[tuple[str, int]]:
        for (sequence_id, _), n in self._automaton.occurrences(
            state, length, self._shortest
        ).items():
            if sequence_id >= self._n_templates and n == self._sizes[sequence_id]:
                yield self._labels[sequence_id], n

    def _chains(self, matches: dict[tuple[int, int], int]) -> Iterator[_MatchChain]:
        """Yield the highest-coverage chain ending at each match against a single template."""
        active_chains: deque[_MatchChain] = deque()
        for (start, template_start), n in sorted(matches.items()):
            while active_chains and active_chains[0].end_word < start - self._max_gap:
                active_chains.popleft()
            best = single_match = _MatchChain(n, start, start + n, template_start + n)
            for chain in active_chains:
                gaps = start - chain.end_word, template_start - chain.template_end
                gain = n + min(*gaps, 0)
                if gain > 0 and max(gaps) <= self._max_gap:
                    best = max(
                        best,
                        _MatchChain(
                            chain.covered + gain, chain.first_word, *single_match[2:]
                        ),
                    )
            active_chains.append(best)
            yield best

    def _best_spans(self, matches: dict[int, dict], n_words: int) -> list[tuple]:
        """Greedily select non-overlapping spans, ranked by matched minus missing word count."""
        ranked_chains = sorted(
            (self._sizes[template_id] - 2 * chain.covered, template_id, chain)
            for template_id, template_matches in matches.items()
            for chain in self._chains(template_matches)
            if chain.covered >= self._needed[template_id]
        )
        selected_mask, spans = bytearray(n_words), []
        for _, template_id, (covered, start, end, _) in ranked_chains:
            if not any(selected_mask[start:end]):
                selected_mask[start:end] = b"\1" * (end - start)
                spans.append(
                    (
                        self._labels[template_id],
                        start,
                        end,
                        covered / self._sizes[template_id],
                    )
                )
        return sorted(spans, key=lambda span: span[1])


def scan_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Scan each full text and add ``n_words``, matched ``phrases`` and template ``spans``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Word
    offsets are zero-based. Each phrase occurrence has a ``label`` and a ``first_word`` offset.
    Spans also have an exclusive ``end_word`` offset and ``coverage``.

    Null text is treated as empty, giving zero words and empty lists. All rows are preserved,
    including duplicates, and existing columns with these names are overwritten.
    """
    scanner = scanner or LicenseScanner()

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.scan(text) for text in encode_utf8(texts)], _SCAN_RESULT_TYPE
        )

    scan_result = map_texts(
        "text", scan_batch, from_arrow_type(_SCAN_RESULT_TYPE).simpleString()
    )
    fields = {field.name: col("n_words")[field.name] for field in _SCAN_RESULT_TYPE}
    return docs.withColumn("n_words", scan_result).withColumns(fields)


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()
