"""Streaming Viterbi segmentation of a text into vocabulary pieces.

The text is read one character at a time. Each boundary between characters gets a backpointer to
the boundary where the last piece of its best path begins. A boundary survives only while the
text after it is still a prefix of some piece, so the number of survivors is bounded by the
maximum piece length. Once all survivor paths pass through the same boundary, no later character
can change the pieces before it, and they are committed.

For a unigram vocabulary, the best path maximizes the sum of scores. For a BPE vocabulary, scores
are merge ranks, and the best path is the only one where running BPE on any two adjacent pieces
reproduces those two pieces. This is the same result as running BPE on the whole text.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import Self

import numpy as np

_UNKNOWN_PENALTY = 10.0
_NEG_INF = float("-inf")


@dataclass(eq=False)
class _Boundary:
    """The end of a best path. ``first`` is the position of its first boundary after a commit."""

    position: int = 0
    first: int = 0
    score: float = 0.0
    piece: str = ""
    back: "_Boundary | None" = None


class StreamingViterbi:
    """A per-task encoder. ``piece_to_ids`` maps a piece or an unknown character to token ids.

    The state after a commit depends only on the uncommitted text, so transitions between windows
    are memoized. The cache is cleared once it holds ``max_steps`` transitions. A window is a dict
    from the next character to its transition; the key None holds the window's text and survivors.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        is_bpe: bool,
        piece_to_ids: Callable[[str], Sequence[int]],
        max_steps: int = 400_000,
    ):
        self._scores, self._max_steps = scores, max_steps
        memoize = lru_cache(max_steps // 4)
        self._bytes_of = memoize(
            lambda piece: np.array(piece_to_ids(piece), np.int32).tobytes()
        )
        self._last_merged = memoize(lambda text: _last_merged(text, scores))
        self._choose = self._choose_by_merges if is_bpe else self._choose_by_score
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._prefixes = {
            piece[:end] for piece in scores for end in range(1, len(piece))
        }
        self._empty: dict = {None: ("", _Boundary())}
        self._windows, self._n_steps = [], 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._forget()

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of the best path through the whole text."""
        ids, window = self._read(text, may_forget=True)
        return np.frombuffer(
            ids + self._packed(_backtrack_pieces(window[None][-1])), np.int32
        )

    def _read(self, text: str, may_forget: bool = False) -> tuple[bytearray, dict]:
        ids, window = bytearray(), self._empty
        for character in text:
            try:
                committed, window = window[character]
            except KeyError:
                if may_forget and self._n_steps >= self._max_steps:
                    self._forget()
                window[character] = transition = self._step(
                    *window[None], character=character
                )
                committed, window = transition
            if committed:
                ids += committed
        return ids, window

    def _step(
        self, text: str, *survivors: _Boundary, character: str
    ) -> tuple[bytes, dict]:
        self._n_steps += 1
        text, position = text + character, survivors[-1].position + 1
        arcs = [(start, text[start.position - position :]) for start in survivors]
        backpointer, piece, score = self._choose(arcs)
        current = _Boundary(
            position, backpointer.first or position, score, piece, backpointer
        )
        survivors = (
            *(start for start, piece in arcs if piece in self._prefixes),
            current,
        )
        if any(survivor.first != current.first for survivor in survivors):
            self._windows.append(
                {None: (text[survivors[0].position - position :], *survivors)}
            )
            return b"", self._windows[-1]
        ancestor = _find_common_ancestor(survivors)
        suffix_ids, window = self._read(
            "".join(_backtrack_pieces(current, ancestor.position))
        )
        return self._packed(_backtrack_pieces(ancestor)) + bytes(suffix_ids), window

    def _choose_by_score(
        self, arcs: list[tuple[_Boundary, str]]
    ) -> tuple[_Boundary, str, float]:
        def score_path(start: _Boundary, piece: str) -> float:
            fallback_score = self._unknown_score if len(piece) == 1 else _NEG_INF
            return start.score + self._scores.get(piece, fallback_score)

        return max(
            ((*arc, score_path(*arc)) for arc in arcs),
            key=lambda candidate: candidate[2],
        )

    def _choose_by_merges(
        self, arcs: list[tuple[_Boundary, str]]
    ) -> tuple[_Boundary, str, float]:
        for start, piece in arcs[:-1]:
            if (
                piece in self._scores
                and self._last_merged(start.piece + piece) == piece
            ):
                return start, piece, 0.0
        return *arcs[-1], 0.0

    def _packed(self, pieces: list[str]) -> bytes:
        return b"".join(map(self._bytes_of, pieces))

    def _forget(self) -> None:
        """Clear cached transitions, breaking reference cycles so windows are freed immediately."""
        for window in (self._empty, *self._windows):
            state = window[None]
            window.clear()
            window[None] = state
        self._windows, self._n_steps = [], 0


def _last_merged(text: str, scores: Mapping[str, float]) -> str:
    """Run BPE on a short text and return the last piece. Ties go to the leftmost merge."""
    symbols = list(text)
    ranks = [scores.get(left + right, _NEG_INF) for left, right in zip(text, text[1:])]
    while (best_rank := max(ranks, default=_NEG_INF)) > _NEG_INF:
        merge_index = ranks.index(best_rank)
        symbols[merge_index] += symbols.pop(merge_index + 1)
        del ranks[merge_index]
        for i in range(max(merge_index - 1, 0), min(merge_index + 1, len(ranks))):
            ranks[i] = scores.get(symbols[i] + symbols[i + 1], _NEG_INF)
    return symbols[-1]


def _find_common_ancestor(survivors: Sequence[_Boundary]) -> _Boundary:
    """Return the latest boundary shared by all survivor paths."""
    ancestor = survivors[0]
    for boundary in survivors[1:]:
        while boundary is not ancestor:
            if boundary.position > ancestor.position:
                boundary = boundary.back
            else:
                ancestor = ancestor.back
    return ancestor


def _backtrack_pieces(end: _Boundary, start: int = 0) -> list[str]:
    """Return the pieces on the path from position ``start`` to boundary ``end``."""
    pieces = []
    while end.position > start:
        pieces.append(end.piece)
        end = end.back
    return pieces[::-1]
