"""Tests for executor-side kernels against hand-computed examples and brute force."""

from functools import reduce
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from voltape.kernels.networks import imports_by_origin, label_components
from voltape.kernels.polling import CONDITION_RECORD, TRADE_RECORD, PollRule
from voltape.kernels.scans import Ema, RowNumber, ScanSet, VolumeVwap
from voltape.plans.signal.strategy import DEFAULT_STRATEGY

hypothesis_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)

PRICES = st.sampled_from(
    [None, -20.5, 0.0, 60.01, 80.1234, 100.0, 100.0, 120.0, 150.0, 9999.0]
)
QUANTITIES = st.sampled_from(
    [None, -1.0, 0.0, 0.001, 0.1, 2.0, 5.0, 5.0, 12.5, 20.0, 1e9]
)
TAPES = st.lists(st.tuples(PRICES, QUANTITIES), max_size=30)
SCANS = [
    RowNumber(),
    VolumeVwap(5),
    VolumeVwap(20),
    Ema(1),
    Ema(5),
    Ema(20, lagged=True),
]


def trades_to_columns(trades):
    return dict(
        zip(
            ["price", "qt"], np.array(trades, dtype=float).reshape(-1, 2).T, strict=True
        )
    )


def run(scan, trades, state=None):
    group_starts = np.zeros(len(trades), dtype=bool)
    return scan.run(
        trades_to_columns(trades), group_starts, scan.empty if state is None else state
    )


def assert_values_close(actual, expected):
    np.testing.assert_allclose(
        actual, np.array(expected, dtype=float), rtol=1e-12, atol=1e-10
    )


@pytest.mark.parametrize(
    "trades, expected",
    [
        (
            [(100, 2), (110, 2), (120, 3), (90, 0), (130, 10), (140, 1)],
            [None, None, 116, 116, 130, 132],
        ),
        ([(100, 5), (None, 1), (110, 4), (120, 1)], [100, None, None, 112]),
        ([(100, 5), (105, None), (110, 4), (120, 1)], [100, None, None, 112]),
        ([(100, 5), (None, 0), (110, 5)], [100, None, 110]),
        ([(100, 5), (100, -1), (110, 4)], [100, None, None]),
    ],
)
def test_volume_vwap_prorates_oldest_trade(trades, expected):
    assert_values_close(run(VolumeVwap(5), trades), expected)


@pytest.mark.parametrize(
    "prices, expected",
    [([90, 120, 130], [90, 100, 110]), ([None, 70, None, 140], [None, 70, 70, 100])],
)
def test_ema_weights_decay_across_null_prices(prices, expected):
    assert_values_close(run(Ema(5), [(price, 1) for price in prices]), expected)


def test_outlier_trade_does_not_affect_later_windows():
    assert run(VolumeVwap(5), [(9e16, 9e15), (100.1, 2), (100.1, 3)])[-1] == 100.1


def test_ema_of_constant_price_does_not_drift():
    assert set(run(Ema(20), [(100.1, 1)] * 50_000)) == {100.1}


@pytest.mark.parametrize("window", [0, -5, float("nan"), 1e-6])
def test_windows_must_be_positive(window):
    with pytest.raises(ValueError, match="must be positive"):
        VolumeVwap(window)


@hypothesis_settings
@given(st.lists(TAPES.filter(bool), min_size=1, max_size=4))
def test_groups_in_one_batch_match_brute_force(groups):
    batch = trades_to_columns([trade for group in groups for trade in group])
    group_starts = np.concatenate([np.arange(len(group)) == 0 for group in groups])
    for window in (0.1, 5, 20):
        expected = [
            value
            for group in groups
            for value in brute_force.volume_vwaps(group, window)
        ]
        assert_values_close(
            VolumeVwap(window).run(batch, group_starts, VolumeVwap.empty), expected
        )
    for span in (1, 3, 20):
        averages = [
            brute_force.exponential_moving_averages([p for p, _ in group], span)
            for group in groups
        ]
        assert_values_close(
            Ema(span).run(batch, group_starts, Ema.empty), sum(averages, [])
        )
        lagged = sum(([None, *values[:-1]] for values in averages), [])
        assert_values_close(
            Ema(span, lagged=True).run(batch, group_starts, Ema.empty), lagged
        )


@hypothesis_settings
@given(st.lists(TAPES, min_size=1, max_size=4), TAPES)
def test_scan_resumes_from_associatively_combined_summaries(prior_chunks, last_chunk):
    for scan in SCANS:
        expected = run(scan, sum(prior_chunks, []) + last_chunk)[
            sum(map(len, prior_chunks)) :
        ]
        summaries = [
            scan.summarize(trades_to_columns(chunk), len(chunk))
            for chunk in prior_chunks
        ]
        left_grouped = reduce(scan.combine, summaries, scan.empty)
        right_grouped = scan.combine(
            summaries[0], reduce(scan.combine, summaries[1:], scan.empty)
        )
        assert_values_close(run(scan, last_chunk, left_grouped), expected)
        assert_values_close(run(scan, last_chunk, right_grouped), expected)


@pytest.mark.parametrize("seed", range(60))
def test_polling_matches_full_recomputation_at_each_poll(seed):
    rng = np.random.default_rng(seed)
    n_trades = 24
    n_polls = 12
    trades = np.zeros(n_trades, TRADE_RECORD)
    trades["executed"], trades["trade_id"] = np.arange(n_trades) // 2, np.arange(
        n_trades
    )
    trades["poll"] = (
        trades["executed"] + rng.choice([0, 0, 0, 1, 5], n_trades)
    ) % n_polls
    trades["price"] = 100 + np.cumsum(rng.integers(-9, 11, n_trades))
    trades["qt"] = rng.choice([0, 2, 5, 12], n_trades)
    spot_prices = rng.choice([np.nan, 90, 110, 130], 3)
    changes = [(4 * i, spot, -400) for i, spot in enumerate(spot_prices)]
    conditions = np.array(changes, CONDITION_RECORD)

    expected = None
    for poll in reversed(range(n_polls)):
        visible_trades, spot = trades[trades["poll"] <= poll], spot_prices[poll // 4]
        tape = visible_trades[["price", "qt"]].tolist()
        signal_index = (
            None if np.isnan(spot) else brute_force.first_momentum_index(tape, spot)
        )
        expected = (
            expected
            if signal_index is None
            else (poll, visible_trades["trade_id"][signal_index])
        )

    rule = PollRule(ScanSet(DEFAULT_STRATEGY.indicators()), 5, n_polls)
    for boundaries in ([0, n_trades], [0, 5, 6, 15, n_trades]):
        state, signals = rule.no_trades, []
        for start, end in pairwise(boundaries):
            chunk = rng.permutation(trades[start:end])
            if signal := rule.first_signal(chunk, conditions, state):
                signals.append((signal["poll"], signal["trade_id"]))
            state = rule.combine(state, rule.summarize(chunk))
        assert min(signals, default=None) == expected


def test_long_chain_forms_single_component():
    chain = np.random.default_rng(1).permutation(np.arange(1, 500))
    assert label_components(501, chain[:-1], chain[1:]).tolist() == [0, *[1] * 499, 500]


def test_import_tracing_follows_cycles_and_ignores_isolated_loops():
    flows = [
        (0, 2, 30),
        (1, 3, 10),
        (2, 3, 50),
        (3, 2, 20),
        (3, 4, 40),
        (5, 6, 7),
        (6, 5, 7),
    ]
    sender, receiver, flow = np.array(flows).T
    expected = np.zeros((7, 7))
    expected[4, :2] = 30, 10
    np.testing.assert_allclose(
        imports_by_origin(7, sender, receiver, flow), expected, atol=1e-9
    )


@pytest.mark.parametrize("n_points", [2, 3, 5, 200])
def test_huber_fit_is_local_minimum(n_points):
    rng = np.random.default_rng(n_points)
    x = rng.uniform(3000, 6000, n_points)
    y = 1.02 * x + 300 * rng.standard_cauchy(n_points)
    intercept, slope, loss = brute_force.fit_huber_line(x, y, 200)

    def huber_loss(intercept, slope):
        abs_error = np.abs(y - intercept - slope * x)
        return np.where(
            abs_error <= 200, abs_error * abs_error / 2, 200 * (abs_error - 100)
        ).mean()

    assert loss == pytest.approx(huber_loss(intercept, slope), abs=1e-9)
    step_sizes = 10 ** rng.uniform(-3, 2, (300, 1))
    for y_offset, slope_delta in rng.normal(size=(300, 2)) * [1, 1e-3] * step_sizes:
        assert (
            huber_loss(
                intercept + y_offset - slope_delta * x.mean(), slope + slope_delta
            )
            >= loss * (1 - 1e-9) - 1e-9
        )
