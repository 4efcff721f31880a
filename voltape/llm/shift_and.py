"""Match many glob patterns at once with a bit-parallel Shift-And automaton.

Each pattern gets a start bit and one bit per non-star character, packed contiguously into as many
64-bit words as needed. A set bit means the input so far matches the pattern up to that position.
Each input character shifts the bits by one, carrying between words, and keeps those whose
pattern expects that character next. A ``*`` adds a self-loop, so its bit can also remain set.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from voltape.llm.texts import map_characters

SEPARATOR = "/"

_MAX_STATE_WORDS = 1 << 16


class GlobSet:
    """Full-string glob patterns, where ``?`` matches any character and ``*`` any sequence.

    Wildcards before a pattern's first separator don't match a separator, so that a host pattern
    can't match text in the path.
    """

    def __init__(self, patterns: Sequence[str]):
        alphabet = sorted({SEPARATOR, *"".join(patterns)} - {"*", "?"})
        self._codes = {character: code for code, character in enumerate(alphabet, 1)}
        sizes = [len(pattern) - pattern.count("*") + 1 for pattern in patterns]
        self._last_bits = np.cumsum(sizes, dtype=np.int64) - 1
        n_words = sum(sizes) // 64 + 1
        self._enter, self._stay = np.zeros((2, len(alphabet) + 1, n_words), np.uint64)
        self._start, self._accept = np.zeros((2, n_words), np.uint64)
        for pattern, size, last_bit in zip(patterns, sizes, self._last_bits.tolist()):
            self._add(pattern, last_bit - size + 1)

    def first_match(self, strings: pa.Array) -> pa.Array:
        """Return the index of the first matching pattern for each string, or null if none match."""
        codes = map_characters(strings, lambda character: self._codes.get(character, 0))
        lengths = np.asarray(pc.utf8_length(strings), np.int64)
        offsets = np.cumsum(lengths) - lengths
        matches = np.empty(len(strings), np.int32)
        longest_first = np.argsort(-lengths)
        batch_size = max(_MAX_STATE_WORDS // len(self._start), 1)
        for start in range(0, len(strings), batch_size):
            rows = longest_first[start : start + batch_size]
            matches[rows] = self._first_accepted(
                self._run(codes, offsets[rows], lengths[rows])
            )
        return pa.array(matches, mask=matches < 0)

    def _add(self, pattern: str, bit: int) -> None:
        def set_bit(masks: np.ndarray, *rows: np.ndarray | int) -> None:
            masks[(*rows, bit // 64)] |= np.uint64(1 << bit % 64)

        all_codes = np.arange(len(self._enter))
        wildcard_codes = all_codes[all_codes != self._codes[SEPARATOR]]
        set_bit(self._start)
        for character in pattern:
            if character == "*":
                set_bit(self._stay, wildcard_codes)
                continue
            bit += 1
            set_bit(
                self._enter,
                wildcard_codes if character == "?" else self._codes[character],
            )
            if character == SEPARATOR:
                wildcard_codes = all_codes
        set_bit(self._accept)

    def _run(
        self, codes: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run the automaton on a batch of strings sorted longest first and return final states."""
        states = np.tile(self._start, (len(lengths), 1))
        active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
        for position, n_active in enumerate(active_counts):
            state = states[:n_active]
            input_codes = codes[offsets[:n_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state &= self._stay[input_codes]
            state |= shifted & self._enter[input_codes]
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._accept
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(states)), word_index]
        lowest_set_bit = 64 * word_index + np.bitwise_count(
            ~bits & (bits - np.uint64(1))
        )
        return np.where(bits != 0, np.searchsorted(self._last_bits, lowest_set_bit), -1)
