"""Brute-force reference implementations of the indicators and Huber regression."""

from collections.abc import Callable
from fractions import Fraction

import numpy as np

_BISECTION_ITERATIONS = 50


def volume_vwaps(trades: list[tuple], window: float) -> list[float | None]:
    """Return the rolling VWAP over the last ``window`` MW at each (price, MW) trade."""
    vwaps, segment, cum_volume = [], [], Fraction(0)
    for price, quantity in trades:
        if price is None or quantity is None or quantity < 0:
            segment, cum_volume = [], Fraction(0)
        else:
            size = Fraction(str(quantity))
            segment.append((Fraction(price), cum_volume, cum_volume + size))
            cum_volume += size
        cutoff = cum_volume - Fraction(str(window))
        turnover = sum(
            price * max(end - max(start, cutoff), 0) for price, start, end in segment
        )
        vwaps.append(float(turnover / (cum_volume - cutoff)) if cutoff >= 0 else None)
    return vwaps


def exponential_moving_averages(
    prices: list[float | None], span: int
) -> list[float | None]:
    alpha = 2 / (span + 1)
    ema = None
    weight = 1.0
    emas = []
    for price in prices:
        weight *= 1 - alpha
        if price is not None:
            prev_ema = price if ema is None else ema
            ema = (weight * prev_ema + alpha * price) / (weight + alpha)
            weight = 1.0
        emas.append(ema)
    return emas


def first_momentum_index(trades: list[tuple], spot: float) -> int | None:
    """Return the index of the first (price, MW) trade with momentum under the default strategy."""
    prices = [price for price, _ in trades]
    indicators = [volume_vwaps(trades, 5), volume_vwaps(trades, 20)]
    indicators += [
        exponential_moving_averages(prices, 5),
        exponential_moving_averages(prices, 20),
    ]
    for index, values in enumerate(zip(*indicators, strict=True)):
        short, long, fast, slow = values
        if (
            None not in values
            and min(short - long - 5, short - spot, fast - slow) > 1e-9
        ):
            return index
    return None


def fit_huber_line(
    x: np.ndarray, y: np.ndarray, delta: float
) -> tuple[float, float, float]:
    """Fit a Huber regression and return (intercept, slope, mean loss). ``x`` must not be constant.

    The loss is convex, so each derivative changes sign once and bisection finds its root. Unlike
    iteratively reweighted least squares, this does not slow down on just a few extreme outliers.
    """
    x_centred = x - x.mean()

    def fit_offset(slope: float) -> float:
        residuals = y - slope * x_centred
        return _find_root(
            lambda offset: np.clip(residuals - offset, -delta, delta).sum(),
            np.median(residuals),
        )

    def negative_gradient(slope: float) -> float:
        return (
            np.clip(y - slope * x_centred - fit_offset(slope), -delta, delta)
            * x_centred
        ).sum()

    slope = _find_root(negative_gradient, 1.0)
    intercept = fit_offset(slope) - slope * x.mean()
    abs_residuals = np.abs(y - intercept - slope * x)
    clipped = np.minimum(abs_residuals, delta)
    return intercept, slope, (clipped * (abs_residuals - clipped / 2)).mean()


def _find_root(func: Callable[[float], float], guess: float) -> float:
    """Find a root of a non-increasing function by bracketing and bisection."""
    radius = 1.0
    while func(guess - radius) < 0 or func(guess + radius) > 0:
        radius *= 4
    for _ in range(_BISECTION_ITERATIONS):
        radius /= 2
        guess += radius * np.sign(func(guess))
    return guess
