"""Detection of the first poll at which a delivery's trades trigger a signal."""

from bisect import bisect_right
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from voltape.functions.numbers import TOLERANCE
from voltape.kernels.scans import ScanSet

# In both dtypes, `poll` is the index of the first poll at which the record is visible. `spot` is
# NaN while the delivery is ineligible for a signal.
TRADE_RECORD = np.dtype(
    [
        ("executed", "i8"),
        ("trade_id", "i8"),
        ("poll", "i8"),
        ("price", "f8"),
        ("qt", "f8"),
    ]
)
CONDITION_RECORD = np.dtype(
    [("poll", "i8"), ("spot", "f8"), ("forecasted_delta", "f8")]
)

# (poll, scan state) pairs for a chunk of trades, starting at poll 0. Each applies until the next.
Timeline = list[tuple[int, dict]]


def records(table: pd.DataFrame | pa.Table | np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Copy the columns named in ``dtype`` into a structured array."""
    result = np.empty(len(table), dtype)
    for name in dtype.names:
        result[name] = np.asarray(table[name])
    return result


@dataclass(frozen=True)
class PollRule:
    """Momentum rule evaluated at each poll on the trades received so far."""

    indicators: ScanSet
    threshold: float
    n_polls: int

    @property
    def no_trades(self) -> Timeline:
        return [(0, self.indicators.empty)]

    def first_signal(
        self,
        trades: np.ndarray,
        conditions: np.ndarray,
        history: Timeline | None = None,
    ) -> dict | None:
        """Return the first triggering trade of the earliest poll with a signal, or None.

        ``history`` holds the scan state of any preceding trades. While trades arrive in execution
        order, each poll reads a longer prefix of the same indicator values. These are recomputed
        only when an out-of-order trade invalidates them.
        """
        if np.isnan(conditions["spot"]).all():
            return None
        history = history or self.no_trades
        poll_conditions = self._in_force(conditions)
        trades = _sort_by_execution(trades)
        suffix_min_poll = np.minimum.accumulate(trades["poll"][::-1])[::-1]
        late_polls = trades["poll"][trades["poll"] > suffix_min_poll]
        bounds = np.unique(
            [*np.unique(late_polls), *(poll for poll, _ in history), self.n_polls]
        )

        for start, end in pairwise(bounds):
            spot = poll_conditions["spot"][start:end]
            if np.isnan(spot).all() or not len(visible := trades[trades["poll"] < end]):
                continue
            values = self.indicators.run(
                visible,
                np.zeros(len(visible), dtype=bool),
                _lookup_as_of(history, start),
            )
            rising = (
                values["vwap_short"] - (values["vwap_long"] + self.threshold)
                > TOLERANCE
            ) & (values["ema_short"] - values["ema_long"] > TOLERANCE)
            peak_vwap = np.maximum.accumulate(
                np.where(rising, values["vwap_short"], -np.inf)
            )
            arrival_polls = np.maximum(visible["poll"], start)
            n_visible = np.searchsorted(
                arrival_polls, np.arange(start, end), side="right"
            )
            hits = np.flatnonzero(
                (n_visible > 0) & (peak_vwap[n_visible - 1] - spot > TOLERANCE)
            )
            if len(hits):
                poll, row_idx = start + hits[0], np.argmax(
                    peak_vwap - spot[hits[0]] > TOLERANCE
                )
                return {
                    "poll": poll,
                    **{
                        name: visible[name][row_idx]
                        for name in ("trade_id", "executed")
                    },
                    **{name: column[row_idx] for name, column in values.items()},
                    **{
                        name: poll_conditions[name][poll]
                        for name in ("spot", "forecasted_delta")
                    },
                }
        return None

    def summarize(self, trades: np.ndarray) -> Timeline:
        """Build the per-poll scan state needed to resume after these trades."""
        trades = _sort_by_execution(trades)
        timeline = []
        for poll in np.union1d(trades["poll"], [0]):
            is_visible = trades["poll"] <= poll
            visible = {
                name: trades[name][is_visible] for name in self.indicators.inputs
            }
            timeline.append(
                (poll, self.indicators.summarize(visible, is_visible.sum()))
            )
        return timeline

    def combine(self, left: Timeline, right: Timeline) -> Timeline:
        """Merge the timelines of two consecutive chunks, where ``left`` precedes ``right``."""
        polls = sorted({poll for poll, _ in left + right})
        merged = (
            self.indicators.combine(
                _lookup_as_of(left, poll), _lookup_as_of(right, poll)
            )
            for poll in polls
        )
        return list(zip(polls, merged, strict=True))

    def _in_force(self, conditions: np.ndarray) -> np.ndarray:
        """Forward-fill the conditions to one record per poll."""
        sentinel = np.array([(-1, np.nan, np.nan)], CONDITION_RECORD)
        changes = np.concatenate([sentinel, conditions[np.argsort(conditions["poll"])]])
        return changes[
            np.searchsorted(changes["poll"], np.arange(self.n_polls), "right") - 1
        ]


def _sort_by_execution(trades: np.ndarray) -> np.ndarray:
    return trades[np.lexsort((trades["trade_id"], trades["executed"]))]


def _lookup_as_of(timeline: Timeline, poll: int) -> dict:
    return timeline[bisect_right(timeline, poll, key=lambda entry: entry[0]) - 1][1]
