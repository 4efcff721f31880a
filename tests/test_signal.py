"""Test the momentum signal and its inputs against hand-calculated results."""

from dataclasses import fields, replace
from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from tests.builders import (
    at,
    load,
    make_single_delivery_market,
    price,
    collect_sorted_rows,
    table,
    make_trade,
)
from voltape.functions.columns import MissingColumnsError
from voltape.plans.load.as_known import compute_error_at_deadline
from voltape.plans.load.error import MEASURES, compute_forecast_error
from voltape.plans.signal.momentum import find_signals, momentum_signal
from voltape.plans.signal.poll import poll_once
from voltape.plans.signal.publish import build_signal_facts
from voltape.plans.signal.refresh import (
    find_affected_deliveries,
    refresh_signals,
    store_signals,
)
from voltape.plans.signal.strategy import DEFAULT_STRATEGY, INDICATORS, Strategy
from voltape.plans.signal.tape import build_flagged_tape, tape_indicators
from voltape.plans.spot.hourly import compute_hourly_spot, hourly_spot_price
from voltape.sources.tables import MarketTables, read_table


def test_spot_includes_tied_revisions_and_lets_missing_value_supersede(spark):
    revisions = [
        price(1, "10:00", 40, "01:00"),
        price(2, "10:00", 50, "02:00"),
        price(3, "10:15", 60, "02:00"),
        price(4, "10:15", 80, "02:00"),
        price(5, "10:30", 110, "01:00"),
        price(6, "11:00", 70, "09:00"),
        price(7, "11:00", float("nan"), None),
    ]
    spot_df = compute_hourly_spot(table(spark, "day_ahead", revisions))
    assert collect_sorted_rows(spot_df, "datetime_begin", "spot") == [
        (at("10:00"), 75),
        (at("11:00"), None),
    ]


def test_load_error_is_forward_filled(spark):
    expected_by_hour = {
        8: (None, 4000, None, None, None, None),
        9: (5000, 4500, -10, -10, 5000, -500),
        10: (None, 3600, None, -10, 4000, -400),
        11: (0, 1800, None, -10, 2000, -200),
        12: (4000, 0, -100, -100, None, None),
        13: (None, 4000, None, -100, None, None),
        14: (4000, 5000, 25, 25, 4000, 1000),
    }
    actual_df, forecast_df = (
        table(
            spark,
            name,
            [
                load(hour, f"{hour:02}:00", row[i])
                for hour, row in expected_by_hour.items()
            ],
        )
        for i, name in enumerate(["load_actual", "load_forecast"])
    )
    result = collect_sorted_rows(
        compute_forecast_error(forecast_df, actual_df), "datetime_begin", *MEASURES
    )
    assert [row[1:] for row in result] == [
        pytest.approx(row) for row in expected_by_hour.values()
    ]


def test_revision_at_deadline_is_excluded(spark):
    market = make_single_delivery_market(spark)
    late_revisions = [
        load(8, "10:00", 1800, "07:59:59.999999"),
        load(9, "10:00", 900, "08:00"),
    ]
    forecast_df = market.load_forecast.union(
        table(spark, "load_forecast", late_revisions)
    )
    errors_df = compute_error_at_deadline(forecast_df, market.load_actual)
    assert collect_sorted_rows(errors_df, "source_hour", "forecasted_delta") == [
        (at("03:00"), pytest.approx(-200))
    ]


def test_tape_window_bounds_are_inclusive(spark):
    market = make_single_delivery_market(spark)
    out_of_window_trades = [
        make_trade(8, "05:59:59.999", 1, 50),
        make_trade(9, "08:00:00.001", 1, 50),
    ]
    out_of_window_df = table(spark, "trades", out_of_window_trades)
    tape_df = build_flagged_tape(
        market.trades.union(out_of_window_df), market.contract_info, market.day_ahead
    )
    expected = [
        (1, 100, 100, 100, 100, False),
        (2, 120, 105, 106.6667, 101.9048, True),
        (3, 130, 112.5, 114.4444, 104.5805, True),
    ]
    result = collect_sorted_rows(tape_df, "trade_id", *INDICATORS, "signal")
    assert result == [pytest.approx(row, abs=1e-4) for row in expected]


@pytest.mark.parametrize(
    "inputs, strategy, signalling_trades",
    [
        ({}, DEFAULT_STRATEGY, [(2,)]),
        ({"spot": 120}, DEFAULT_STRATEGY, [(3,)]),
        ({}, Strategy(threshold=15), [(3,)]),
        ({"spot": None}, DEFAULT_STRATEGY, []),
        ({"forecast": 2700}, DEFAULT_STRATEGY, []),
        ({"forecast": 2700}, Strategy(gate=-299), [(2,)]),
    ],
)
def test_signal_thresholds_are_exclusive(spark, inputs, strategy, signalling_trades):
    signals_df = find_signals(make_single_delivery_market(spark, **inputs), strategy)
    assert collect_sorted_rows(signals_df, "trade_id") == signalling_trades


def test_signal_produces_limit_price_and_direction_facts(spark):
    facts_df = build_signal_facts(find_signals(make_single_delivery_market(spark)))
    expected = [("REGULATION_STATE", 1, "DIRECTION"), ("price", 140, "LIMIT_PRICE")]
    assert (
        collect_sorted_rows(facts_df, "value_type", "fact_value", "dim_signal_type_sk")
        == expected
    )


@pytest.mark.parametrize("name", [field.name for field in fields(MarketTables)])
def test_any_empty_input_produces_no_signal(spark, name):
    assert find_signals(
        replace(make_single_delivery_market(spark), **{name: table(spark, name, [])})
    ).isEmpty()


def test_poll_requires_actual_load_within_lookback(spark):
    def poll(hours):
        result_df = poll_once(
            make_single_delivery_market(spark),
            at("06:10"),
            at("07:00"),
            timedelta(hours=hours),
        )
        return collect_sorted_rows(result_df, "deadline", "n_trades", "trade_id")

    assert poll(4) == [(at("08:00"), 2, 2)]
    assert poll(3) == [(at("08:00"), 2, None)]


def test_missing_input_table_or_columns_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="trades.parquet"):
        momentum_signal(spark, str(tmp_path))
    make_single_delivery_market(spark).trades.drop("px", "qty").write.parquet(
        str(tmp_path / "trades.parquet")
    )
    with pytest.raises(
        MissingColumnsError, match="trades is missing required columns: px, qty"
    ):
        read_table(spark, str(tmp_path), "trades")


@pytest.mark.parametrize(
    "parameters",
    [{"short_window": 0}, {"ema_long_span": 0}, {"opens": timedelta(hours=2)}],
)
def test_strategy_rejects_invalid_parameters(parameters):
    with pytest.raises(ValueError, match="must"):
        Strategy(**parameters)


def test_revised_actual_load_retracts_later_signal_idempotently(spark, tmp_path):
    market = make_single_delivery_market(spark)
    signals_table = store_signals(market, str(tmp_path / "signals"))
    empty_tables = {
        field.name: table(spark, field.name, []) for field in fields(MarketTables)
    }
    revision_df = table(spark, "load_actual", [load(2, "03:00", 4500, "09:00")])
    updates = MarketTables(**empty_tables | {"load_actual": revision_df})
    updated_market = replace(market, load_actual=market.load_actual.union(revision_df))

    errors_df = compute_forecast_error(market.load_forecast, market.load_actual)
    assert find_affected_deliveries(
        market, MarketTables(**empty_tables), errors_df, DEFAULT_STRATEGY
    ).isEmpty()
    assert signals_table.read().count() == 1
    assert refresh_signals(signals_table, updated_market, updates) == 1
    assert signals_table.read().isEmpty()
    assert refresh_signals(signals_table, updated_market, updates) == 0


def test_all_indicators_share_one_shuffle_and_one_python_stage(spark, odd_dir, capsys):
    tape_indicators(spark, odd_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == plan.count("MapInArrow") == 1
    assert "received_at" not in plan and "NestedLoop" not in plan


def test_series_and_area_filters_are_pushed_down(spark, odd_dir, capsys):
    hourly_spot_price(spark, odd_dir).filter(col("power_price_area") == "A").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "EqualTo(auction,DA)" in plan and "EqualTo(power_price_area,A)" in plan
