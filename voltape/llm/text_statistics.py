"""Text quality statistics that separate prose from junk, transformed to be roughly normal."""

import numpy as np
import pyarrow as pa

from voltape.llm.arrays import segment_sums
from voltape.llm.texts import TextSegments, map_characters

_LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL = range(5)
_PROSE_PUNCTUATION = frozenset(".,;:'\"-()’“”«»。、，")
_SHORT_WORD_LENGTH = 3
_PRIOR_WORDS, _PRIOR_CHARACTERS = 4, 20

STATISTICS = (
    "log_words",
    "log_word_length",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "letterless_word_share",
    "symbol_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_line_share",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a row of finite ``STATISTICS`` per text. ``log_words`` is 0 if there are no words.

    Counts are log-transformed, and shares use the variance-stabilizing arcsine square root.
    Each share's denominator is smoothed with a pseudocount, so that one unusual character
    doesn't make a short text an outlier.
    """
    words = TextSegments.words(texts)
    lengths = words.lengths()
    categories = map_characters(words.distinct, _kind)
    lower, upper, digits, punctuation, symbols = (
        segment_sums((categories == category).astype(np.int32), lengths)
        for category in range(5)
    )
    n_characters = words.total(lengths)
    char_denom = n_characters + _PRIOR_CHARACTERS
    word_denom = words.counts + _PRIOR_WORDS
    shares = [
        *(
            words.total(count) / char_denom
            for count in (upper, digits, punctuation, symbols)
        ),
        words.total((lengths <= _SHORT_WORD_LENGTH) & (lower > 0)) / word_denom,
        words.total(lower + upper == 0) / word_denom,
        words.total(symbols > 0) / word_denom,
        _count_top_word_repeats(words) / word_denom,
        _count_consecutive_repeats(words) / word_denom,
        _compute_repeated_line_share(TextSegments.lines(texts)),
    ]
    log_sizes = [np.log1p(words.counts), np.log(char_denom / word_denom)]
    return np.column_stack([*log_sizes, *np.arcsin(np.sqrt(shares))])


def _kind(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character.isdigit():
        return _DIGIT
    return _PUNCTUATION if character in _PROSE_PUNCTUATION else _SYMBOL


def _count_top_word_repeats(words: TextSegments) -> np.ndarray:
    text_indices, _, counts = words.tally()
    repeats = np.zeros(len(words.counts), np.int64)
    np.maximum.at(repeats, text_indices, counts - 1)
    return repeats


def _count_consecutive_repeats(words: TextSegments) -> np.ndarray:
    is_repeat = (words.codes[1:] == words.codes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    return np.bincount(words.owners[1:][is_repeat], minlength=len(words.counts))


def _compute_repeated_line_share(lines: TextSegments) -> np.ndarray:
    text_indices, codes, counts = lines.tally()
    lengths = lines.lengths()
    repeated_chars = np.bincount(
        text_indices, lengths[codes] * (counts - 1), len(lines.counts)
    )
    return repeated_chars / (lines.total(lengths) + _PRIOR_CHARACTERS)
