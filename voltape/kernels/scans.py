"""Running indicators over ordered rows that can resume from the state of earlier rows.

A scan evaluates many groups in one vectorised step. States of consecutive chunks merge exactly,
so a group can be split at any row, across Arrow batches or across tasks.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Protocol

import numpy as np

Columns = Mapping[str, np.ndarray]

_LIMB_BASE = 2.0**32
_MAX_LOTS = 2**31 - 1


class Scan(Protocol):
    """A running computation of one column, with a small state of plain values and arrays."""

    inputs: tuple[str, ...]
    sql_type: str
    empty: Any

    def run(self, batch: Columns, starts: np.ndarray, state: Any) -> np.ndarray:
        """Compute each row's value. Rows before the first group start resume from ``state``."""

    def summarize(self, batch: Columns, n_rows: int) -> Any:
        """Return the state needed to resume after this chunk of a single group."""

    def combine(self, left: Any, right: Any) -> Any:
        """Merge the states of two consecutive chunks, where ``left`` precedes ``right``."""


@dataclass(frozen=True)
class RowNumber:
    """One-based row number within each group. The state is the row count."""

    inputs = ()
    sql_type = "bigint"
    empty = 0

    def run(self, batch: Columns, starts: np.ndarray, state: int) -> np.ndarray:
        row_idx = np.arange(len(starts))
        return row_idx + 1 - np.maximum.accumulate(np.where(starts, row_idx, -state))

    def summarize(self, batch: Columns, n_rows: int) -> int:
        return n_rows

    def combine(self, left: int, right: int) -> int:
        return left + right


@dataclass(frozen=True)
class VolumeVwap:
    """Rolling VWAP over the last ``window`` units of volume, prorating the oldest trade.

    The result is NaN if the window would extend before the group's start, or span a trade with
    a missing price or a missing or negative quantity. Quantities are rounded to whole lots, and
    prices that are whole ticks are summed without rounding error.

    The state holds the trades that can still fall in the next window, at most one per lot.
    """

    window: float
    price: str = "price"
    quantity: str = "qt"
    ticks_per_unit: int = 100
    lots_per_unit: int = 1000

    sql_type = "double"
    empty = (np.empty(0), np.empty(0, dtype=np.int64))

    def __post_init__(self):
        if not 1 <= self.window * self.lots_per_unit <= _MAX_LOTS:
            raise ValueError(
                f"a volume window must be positive, from 1 to {_MAX_LOTS} lots; got {self.window}"
            )

    @property
    def inputs(self) -> tuple[str, ...]:
        return self.price, self.quantity

    @property
    def _width(self) -> int:
        return round(self.window * self.lots_per_unit)

    def run(self, batch: Columns, starts: np.ndarray, state: tuple) -> np.ndarray:
        ticks, lots = map(np.concatenate, zip(state, self._ticks_and_lots(batch)))
        n_buffered = len(ticks) - len(starts)
        is_reset = np.isnan(ticks)
        is_reset[n_buffered:] |= starts
        cum_lots = np.cumsum(lots)
        cutoff = cum_lots - self._width
        is_full = cutoff >= np.maximum.accumulate(
            np.where(is_reset, cum_lots - lots, 0)
        )
        oldest = np.searchsorted(cum_lots, cutoff, side="right")

        def compute_turnover(prices: np.ndarray) -> np.ndarray:
            prefix_sum = np.cumsum(prices * lots)
            return (
                prefix_sum
                - prefix_sum[oldest]
                + prices[oldest] * (cum_lots[oldest] - cutoff)
            )

        # Integer prefix sums may overflow, but their differences stay exact. Splitting prices into
        # 32-bit limbs keeps the differences in range, so outliers can't degrade later windows.
        frac_part, int_part = np.modf(np.nan_to_num(ticks))
        total, scale = compute_turnover(frac_part), 1.0
        while int_part.any():
            limb = np.fmod(int_part, _LIMB_BASE)
            total += scale * compute_turnover(limb.astype(np.int64))
            int_part = (int_part - limb) / _LIMB_BASE
            scale = scale * _LIMB_BASE
        return np.where(is_full, total / self._width / self.ticks_per_unit, np.nan)[
            n_buffered:
        ]

    def summarize(self, batch: Columns, n_rows: int) -> tuple:
        return self._within_reach(*self._ticks_and_lots(batch))

    def combine(self, left: tuple, right: tuple) -> tuple:
        return self._within_reach(*map(np.concatenate, zip(left, right)))

    def _ticks_and_lots(self, batch: Columns) -> tuple[np.ndarray, np.ndarray]:
        """Convert to ticks and lots, capping lots at one window. Invalid trades get (NaN, 0)."""
        price = batch[self.price]
        quantity = batch[self.quantity]
        ticks = price * self.ticks_per_unit
        rounded_ticks = np.rint(ticks)
        ticks = np.where(
            rounded_ticks / self.ticks_per_unit == price, rounded_ticks, ticks
        )
        lots = np.minimum(np.rint(quantity * self.lots_per_unit), self._width)
        valid = np.isfinite(ticks) & (quantity >= 0)
        return np.where(valid, ticks, np.nan), np.where(valid, lots, 0).astype(np.int64)

    def _within_reach(self, ticks: np.ndarray, lots: np.ndarray) -> tuple:
        invalid = np.isnan(ticks)
        volume_after = lots.sum() - np.cumsum(lots)
        n_invalid_after = invalid.sum() - np.cumsum(invalid)
        in_window = (
            (volume_after < self._width)
            & (n_invalid_after == 0)
            & (invalid | (lots > 0))
        )
        return ticks[in_window], lots[in_window]


@dataclass(frozen=True)
class Ema:
    """Exponential moving average with one step per row and alpha = 2 / (span + 1).

    The first price seeds the average. A missing price carries the average forward but decays its
    weight: after g such rows, it has weight (1 - alpha)^(g + 1) and the next price has weight
    alpha. With ``lagged``, each row gets the average as of the previous row.

    The state is (leading missing count, first price, trailing missing count, last average, weight
    of the first price in that average). The average is linear in its initial value, so that
    weight is sufficient to merge in earlier history.
    """

    span: float
    price: str = "price"
    lagged: bool = False

    sql_type = "double"
    empty = (0, math.nan, 0, math.nan, 1.0)

    def __post_init__(self):
        if not self.span >= 1:
            raise ValueError(f"a span must be at least 1; got {self.span}")

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.price,)

    def run(self, batch: Columns, starts: np.ndarray, state: tuple) -> np.ndarray:
        _, _, n_trailing, prev_ema, _ = state
        has_price = np.isfinite(batch[self.price])
        group_ids = np.cumsum(starts)
        # Index 0 holds the previous EMA as a seed price, or a placeholder outside any group.
        has_history = not math.isnan(prev_ema)
        prices = np.concatenate(
            [[prev_ema if has_history else 0.0], batch[self.price][has_price]]
        )
        price_group_ids = np.concatenate(
            [[0 if has_history else -1], group_ids[has_price]]
        )
        steps = np.diff(np.flatnonzero(has_price), prepend=-1 - n_trailing)
        decay = np.where(
            price_group_ids[1:] == price_group_ids[:-1], self._memory(steps), 0.0
        )
        # Solve for the offset from the price so that a constant series stays exactly constant.
        ema = prices.copy()
        ema[1:] += _solve_recurrence(decay, -decay * np.diff(prices))
        ema_idx = np.cumsum(has_price) - (has_price if self.lagged else 0)
        return np.where(price_group_ids[ema_idx] == group_ids, ema[ema_idx], np.nan)

    def summarize(self, batch: Columns, n_rows: int) -> tuple:
        idx = np.flatnonzero(np.isfinite(batch[self.price]))
        if not len(idx):
            return n_rows, math.nan, n_rows, math.nan, 1.0
        prices = batch[self.price][idx]
        weights = np.cumprod(self._memory(np.diff(idx))[::-1])[::-1]
        ema = prices[-1] - (weights * np.diff(prices)).sum()
        return (
            idx[0],
            prices[0],
            n_rows - 1 - idx[-1],
            ema,
            weights[0] if len(weights) else 1.0,
        )

    def combine(self, left: tuple, right: tuple) -> tuple:
        n_leading, first_price, n_trailing, ema, weight = left
        (
            right_n_leading,
            right_first_price,
            right_n_trailing,
            right_ema,
            right_weight,
        ) = right
        if math.isnan(first_price):
            return n_leading + right_n_leading, *right[1:]
        if math.isnan(right_first_price):
            return n_leading, first_price, n_trailing + right_n_leading, ema, weight
        decay = right_weight * self._memory(n_trailing + right_n_leading + 1)
        ema = right_ema + decay * (ema - right_first_price)
        return n_leading, first_price, right_n_trailing, ema, weight * decay

    def _memory(self, steps: np.ndarray | int) -> np.ndarray | float:
        """Return the weight of the previous EMA when the last price was ``steps`` rows earlier."""
        alpha = 2 / (self.span + 1)
        old_weight = (1 - alpha) ** steps
        return old_weight / (old_weight + alpha)


@dataclass(frozen=True)
class ScanSet:
    """A collection of scans over the same rows, keyed by output column name."""

    scans: Mapping[str, Scan]

    @property
    def inputs(self) -> list[str]:
        return list(
            dict.fromkeys(name for scan in self.scans.values() for name in scan.inputs)
        )

    @property
    def empty(self) -> dict:
        return {name: scan.empty for name, scan in self.scans.items()}

    def run(
        self, batch: Columns, starts: np.ndarray, state: dict
    ) -> dict[str, np.ndarray]:
        return {
            name: scan.run(batch, starts, state[name])
            for name, scan in self.scans.items()
        }

    def summarize(self, batch: Columns, n_rows: int) -> dict:
        return {
            name: scan.summarize(batch, n_rows) for name, scan in self.scans.items()
        }

    def combine(self, left: dict, right: dict) -> dict:
        return {
            name: scan.combine(left[name], right[name])
            for name, scan in self.scans.items()
        }


def _solve_recurrence(factor: np.ndarray, term: np.ndarray) -> np.ndarray:
    """Solve y[i] = factor[i] * y[i - 1] + term[i] with y[-1] = 0 by recursive doubling."""
    factor, result = factor.copy(), term.copy()
    stride = 1
    while factor[stride:].any():
        result[stride:] += factor[stride:] * result[:-stride]
        factor[stride:] *= factor[:-stride]
        stride *= 2
    return result
