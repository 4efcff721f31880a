"""Test the reports against hand-calculated results on a small synthetic market.

The data covers Sunday 26 October 2025, a 25-hour local day, and targets boundary conditions.
"""

import math
from datetime import timedelta

import pytest

from tests.builders import (
    RISING_TAPE,
    at,
    load,
    price,
    collect_sorted_rows,
    make_trade,
    write_tables,
)
from voltape.catalog import all_jobs
from voltape.plans.signal.strategy import HOURLY_PRODUCT

TEN_AM = at("10:00")
LABELS = [
    *(
        ("data_provider", "OWN_DESK"),
        ("granularity", "60_MIN"),
        ("product_type", "XBID"),
    ),
    *(
        ("direction", "BUY"),
        ("direction", "SELL"),
        ("strategy", "ALPHA"),
        ("strategy", "BETA"),
    ),
]
LABEL_KEYS = {label: key for key, (_, label) in enumerate(LABELS, 100)}


def make_contract(contract_id, area, start, minutes=60):
    product = HOURLY_PRODUCT if minutes == 60 else "Quarter_Power"
    return contract_id, area, product, at(start), at(start) + timedelta(minutes=minutes)


def make_signal_fact(fact_id, strategy, direction, value_type, value, inserted_at):
    dimension_keys = (
        LABEL_KEYS["OWN_DESK"],
        1,
        LABEL_KEYS["60_MIN"],
        LABEL_KEYS[strategy],
        LABEL_KEYS["XBID"],
        None,
        LABEL_KEYS[direction],
    )
    return fact_id, TEN_AM, value_type, value, *dimension_keys, at(inserted_at)


MARKET = {
    "dim_power_price_area": [(1, "A", "EIC-A", "G"), (2, "B", "EIC-B", None)],
    "dim_power_grid": [(20, "G", "EIC-G")],
    "dim_labels": [(LABEL_KEYS[label], name, label) for name, label in LABELS],
    "contract_info": [
        *(
            make_contract(1, "A", "10:00"),
            make_contract(2, "B", "10:00"),
            make_contract(3, "A", "11:00"),
        ),
        *(make_contract(4 + n, "A", f"10:{15 * n:02}", minutes=15) for n in range(4)),
    ],
    "trades": [
        *(make_trade(n, *row) for n, row in enumerate(RISING_TAPE, 1)),
        *(
            make_trade(4, "09:00", 140, 20),
            make_trade(5, "10:00", 160, 200),
            make_trade(5, "10:00", 160, 200),
        ),
        make_trade(6, "06:15", 90, 1) | {"contract_id": 2},
        make_trade(7, "07:44:59.999999", 95, 1) | {"contract_id": 2},
        *(
            make_trade(8 + n, "09:45", 100 + 10 * n, 1 + n) | {"contract_id": 4 + n}
            for n in range(4)
        ),
        *(
            make_trade(20 + n, "07:00", value, 1) | {"contract_id": 99}
            for n, value in enumerate([150.01, 150, *[100] * 8])
        ),
    ],
    "day_ahead": [
        *(price(1, "00:00", -10), price(2, "01:00", 25), price(3, "10:00", 75)),
        *(
            price(n, "10:00", value, inserted_at) | {"power_price_area": "B"}
            for n, value, inserted_at in [
                (4, 999, "00:00"),
                (5, 50, "01:00"),
                (6, 70, "01:00"),
            ]
        ),
    ],
    "load_forecast": [
        *(
            load(1, "00:00", 4000),
            load(2, "03:00", 4500) | {"datetime_forecast": at("00:00:01")},
        ),
        *(
            load(3, "04:00", 4500),
            load(4, "10:00", 3500, "04:00"),
            load(5, "10:00", 3600),
        ),
    ],
    "load_actual": [load(1, "03:00", 5000), load(2, "10:00", 4100, "11:00")],
    "fact_power_flow": [
        (fact_id, TEN_AM, *area_keys, 20, LABEL_KEYS["OWN_DESK"], value, at("06:00"))
        for fact_id, area_keys, value in [
            (1, (1, 2), 100),
            (2, (1, 2), 40),
            (3, (2, 1), -10),
        ]
    ],
    "flow_batches": [
        (batch_id, TEN_AM, code, "EIC-B", "EIC-G", "OWN_DESK", value)
        for batch_id, code, value in [
            *((1, "EIC-A", 40), (2, "EIC-A", 40), (3, "EIC-A", 7)),
            *((4, "EIC-A", 40), (4, " eic-a", 1)),
        ]
    ],
    "fact_signal": [
        make_signal_fact(1, "ALPHA", "BUY", "price", 999, "05:00"),
        make_signal_fact(2, "ALPHA", "BUY", "price", 130, "06:00"),
        make_signal_fact(3, "ALPHA", "BUY", "REGULATION_STATE", 1, "05:00"),
        make_signal_fact(4, "BETA", "SELL", "REGULATION_STATE", 1, "05:00"),
    ],
    "tape_lines": [
        (line_id, "a.csv", f"A,{begin},2025-10-26,Local_Hour_Power,{fields}")
        for line_id, (begin, fields) in enumerate(
            [
                *(
                    ("2025-10-26 12:00+0200", "50,125"),
                    ("2025/10/26T08:30:00.0-0130", "70,125"),
                ),
                *(
                    ("2025-10-26 10:00", "1,0"),
                    ("2025-10-26 10:00", "NA,1"),
                    ("noon", "1,1"),
                ),
            ]
        )
    ],
}

# Job name -> (filter condition, selected columns, expected distinct rows in sorted order).
CASES = {
    "upsert_current_flows": (
        "true",
        "from_area to_area mw",
        [("A", "B", 40), ("B", "A", -10)],
    ),
    "area_net_position": (
        "true",
        "power_price_area export_mw import_mw n_neighbours",
        [("A", 50, 0, 1), ("B", 0, 50, 1)],
    ),
    "border_congestion_rent": (
        "true",
        "energy_mwh n_priced n_adverse rent",
        [(40, 1, 1, -600)],
    ),
    "forecast_accuracy_by_horizon": (
        "true",
        "horizon_hours bias rmse mape",
        [(2, -500, 500, 10)],
    ),
    "bias_correction_skill": (
        "true",
        "n_hours raw_mae corrected_mae n_hits",
        [(1, 500, 100, 1)],
    ),
    "bias_corrected_forecast": ("is_carried", "datetime_begin", [(at("04:00"),)]),
    "load_actual_vs_forecast": (
        "true",
        "forecast_revision_id forecast actual",
        [(1, 4000, None), (2, 4500, 5000), (3, 4500, None), (5, 3600, 4100)],
    ),
    "load_forward_fill": (
        "true",
        "observation_count actual_filled age_minutes",
        [(0, None, None), (1, 5000, 0), (1, 5000, 60), (2, 4100, 0)],
    ),
    "forecast_revision_history": (
        "revision_id > 3",
        "version valid_to value_change",
        [(1, at("05:00"), None), (2, None, 100)],
    ),
    "load_gap_report": (
        "true",
        "gap_start gap_end n_missing",
        [(at("03:15"), TEN_AM, 27)],
    ),
    "local_time_lookback": (
        "in_local_window != in_elapsed_window",
        "datetime_begin in_local_window",
        [(at("00:00"), True)],
    ),
    "trade_bars": (
        "contract_id > 9 OR volume > 100",
        "bar_start open_price high_price close_price n_trades",
        [(at("07:00"), 150.01, 150.01, 100, 10), (TEN_AM, 160, 160, 160, 1)],
    ),
    "volume_bars": (
        "contract_id = 1",
        "bar_number n_trades volume vwap",
        [(1, 5, 100, 140.5), (2, 1, 100, 160), (3, 1, 50, 160)],
    ),
    "liquidity_by_lead_time": (
        f"power_price_area = 'A' AND prod = '{HOURLY_PRODUCT}'",
        "lead_minutes cumulative_share",
        [(0, 1), (60, 0.2), (120, 0.12), (210, 0.1), (240, 0.08)],
    ),
    "traded_volume_rollup": (
        "detail = 0",
        "n_trades n_contracts energy_mwh turnover",
        [(11, 6, 254.5, 38_535)],
    ),
    "intraday_price_indices": (
        "power_price_area = 'A'",
        "index_full index_3h index_1h volatility premium",
        [(152.2, 35_450 / 225, 34_800 / 220, math.sqrt(1_000), 77.2)],
    ),
    "price_spike_trades": (
        "true",
        "trade_id median_price mad deviation",
        [(20, 100, 0, 50.01)],
    ),
    "quarter_hour_spread": (
        "true",
        "quarters_price spread matched_volume",
        [(115, 37.2, 1)],
    ),
    "cross_border_spread": (
        "true",
        "power_price_area n_trades mean_spread max_abs_spread",
        [("A", 1, 30, 30), ("B", 1, -10, 10)],
    ),
    "consolidate_venue_tapes": (
        "true",
        "exchange_trades export_trades export_volume export_price consolidated_price",
        [(2, 0, 0, None, 92.5), (5, 2, 250, 60, 106.1)],
    ),
    "current_day_ahead": (
        "power_price_area = 'B'",
        "fact_value n_tied n_revisions",
        [(50, 2, 3), (70, 2, 3)],
    ),
    "base_and_peak_prices": (
        "power_price_area = 'A'",
        "n_hours hours_in_day base_price peak_price n_negative",
        [(3, 25, 30, None, 1)],
    ),
    "signal_funnel": (
        "true",
        "n_trades n_flagged stage",
        [(0, 0, "no_trades"), (2, 0, "thin_volume"), (3, 2, "signal")],
    ),
    "signal_lookahead_audit": (
        "true",
        "verdict known_limit_price",
        [("same_trade", 140)],
    ),
    "momentum_markouts": (
        "horizon_minutes > 5",
        "trade_id horizon_minutes markout",
        [(2, 15, None), (2, 60, None), (3, 15, None), (3, 60, 10)],
    ),
    "momentum_episodes": (
        "true",
        "first_seq n_trades volume peak_gap",
        [(2, 2, 10, 17.5)],
    ),
    "load_error_price_response": (
        "true",
        "n_deliveries slope premium_gate_open premium_gate_closed",
        [(1, None, 77.2, None)],
    ),
    "signal_outcomes": ("true", "entry_trade_id exit_price profit", [(3, 160, 30)]),
    "signal_equity_curve": ("true", "n_wins cumulative_profit drawdown", [(1, 30, 0)]),
    "signal_parameter_sweep": (
        "true",
        "long_window n_signals total_profit mean_limit_price",
        [(20, 1, 30, 140), (50, 0, 0, None)],
    ),
    "walk_forward_threshold": (
        "true",
        "power_price_area threshold training_profit n_signals profit",
        [("A", 5, 0, 1, 30), ("B", 5, 0, 0, 0)],
    ),
    "fit_ema_span": (
        "is_best",
        "span n_scored mae",
        [(2, 1, 5), (2, 2, (20 + 50 / 3) / 2)],
    ),
    "current_signals": (
        "true",
        "strategy limit_price regulation_state",
        [("ALPHA", 130, 1), ("BETA", None, 1)],
    ),
    "published_limit_fills": (
        "true",
        "n_matches matched_volume first_trade_id",
        [(2, 10, 2)],
    ),
    "strategy_agreement": (
        "true",
        "strategy_a n_same n_opposed overlap",
        [("ALPHA", 0, 1, 1)],
    ),
    "flow_batch_dry_run": (
        "true",
        "batch_id n_stored n_unresolved n_appended",
        [(1, 3, 0, 0), (2, 3, 0, 0), (3, 3, 0, 1), (4, 3, 1, 1)],
    ),
    "unknown_dimension_members": (
        "true",
        "member_text n_rows suggested_sk",
        [(" eic-a", 1, 1)],
    ),
    "stream_load_flow_facts": (
        "true",
        "batch_id fact_value",
        [(3, 7), (4, 1), (4, 40)],
    ),
    "stream_latest_indicators": (
        "true",
        "n_trades trade_id vwap_short vwap_long",
        [(2, 7, None, None), (3, 3, 130, 112.5)],
    ),
    # The job restarts after 07:00, during the two longest gaps between trades.
    "stream_feed_silences": (
        "true",
        "power_price_area silent_seconds",
        [("A", 1800), ("A", 2700), ("A", 3600), ("A", 5400), ("B", 5399.999999)],
    ),
}


def round_floats(rows):
    return [
        [round(value, 9) if type(value) is float else value for value in row]
        for row in rows
    ]


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), MARKET)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_calculated_result(spark, market_dir, name):
    condition, columns, expected = CASES[name]
    result = (
        all_jobs()[name](spark, market_dir)
        .filter(condition)
        .select(columns.split())
        .distinct()
    )
    assert round_floats(collect_sorted_rows(result)) == round_floats(expected)
