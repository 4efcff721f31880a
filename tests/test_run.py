"""Tests for a signal polling run from start to deadline, and for CLI argument handling."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit

from tests.builders import (
    at,
    load,
    make_single_delivery_market,
    collect_sorted_rows,
    make_small_dimensions,
    table,
    write_tables,
)
from tests.comparing import assert_same_rows
from voltape.arguments import parse_arguments, parse_strategy
from voltape.cli import main
from voltape.functions.times import EPOCH
from voltape.plans.signal.momentum import find_signals
from voltape.plans.signal.run import Run, run_signal_watch
from voltape.plans.signal.strategy import INDICATORS, Strategy
from voltape.plans.steps.series import lookback_filter
from voltape.plans.steps.trades import parameterized_query, target_delivery_filter
from voltape.sources.schemas import SCHEMAS
from voltape.sources.store import create_scratch_table
from voltape.sources.tables import MarketTables
from voltape.streaming.feeds import END_OF_FEED, Feed
from voltape.streaming.signals import (
    get_emitted_signals,
    watch_trades,
    join_static_conditions,
)

CLOSING_COLUMNS = ["outcome", "closed_at", "trade_id", "limit_price", "n_appended"]
TWENTY_MINUTE_POLL_STRATEGY = Strategy(poll_pause=timedelta(minutes=20))


@pytest.fixture
def facts(spark):
    return create_scratch_table(
        spark, "fact_signal", SCHEMAS["fact_signal"], "datetime_begin"
    )


@pytest.fixture(scope="module")
def market_dir(spark, tmp_path_factory):
    tables = {
        name: df.toArrow().to_pylist()
        for name, df in vars(make_single_delivery_market(spark)).items()
    }
    return write_tables(tmp_path_factory.mktemp("market"), tables)


def test_failed_poll_is_logged_and_next_poll_finds_signal(spark, facts, caplog):
    market = make_single_delivery_market(spark)
    read_market = Mock(side_effect=[market, OSError("made to fail"), market])
    wait = Mock(side_effect=lambda poll_time: poll_time)
    run = Run(at("06:10"), strategy=TWENTY_MINUTE_POLL_STRATEGY)
    outcomes_df = run.watch(
        spark, read_market, facts, make_small_dimensions(spark), wait
    )
    assert collect_sorted_rows(outcomes_df, *CLOSING_COLUMNS) == [
        ("signal", at("06:50"), 2, 140, 2)
    ]
    assert [call.args[0] for call in wait.call_args_list] == [
        *map(at, ["06:10", "06:30", "06:50"])
    ]
    assert [record.levelname for record in caplog.records if record.exc_info] == [
        "ERROR"
    ]


@pytest.mark.parametrize(("short_by", "outcome"), [(0, "signal"), (1, "expired")])
def test_lookback_window_slides_with_each_poll(spark, short_by, outcome):
    lookback = at("06:30") - at("03:00") - timedelta(microseconds=short_by)
    run = Run(at("06:10"), lookback, TWENTY_MINUTE_POLL_STRATEGY)
    assert (run.target, run.n_polls) == (at("10:00"), 6)
    assert collect_sorted_rows(
        run.outcomes(make_single_delivery_market(spark), range(6)), "outcome"
    ) == [(outcome,)]


def test_supports_arbitrary_poll_interval(spark):
    market = make_single_delivery_market(spark, forecast=1800)
    revision_df = table(spark, "load_forecast", [load(3, "10:00", 3600, "07:00:00.5")])
    market = replace(market, load_forecast=market.load_forecast.union(revision_df))
    run = Run(at("06:59:54"), strategy=Strategy(poll_pause=timedelta(seconds=7)))
    assert collect_sorted_rows(
        run.outcomes(market, range(run.n_polls)), "closed_at"
    ) == [(at("07:00:01"),)]


def test_streaming_matches_batch_with_custom_strategy(spark, data_root, tmp_path):
    strategy = Strategy(
        2, 11, ema_short_span=3, ema_long_span=8, threshold=1.5, gate=-50
    )
    market = MarketTables.read(spark, str(data_root / "sf0.01"))
    feed = Feed.of(spark, str(tmp_path), "trades")
    feed.publish(
        market.trades.withColumn("received_at", lit(EPOCH)), heartbeat=END_OF_FEED
    )
    conditions = join_static_conditions(market, strategy)
    outcomes = watch_trades(feed, f"{tmp_path}/job", conditions, strategy)
    columns = ["power_price_area", "datetime_begin", "trade_id", *INDICATORS]
    batch_signals = find_signals(market, strategy)[columns].toArrow()
    assert batch_signals.num_rows > 100
    assert_same_rows(get_emitted_signals(outcomes.read())[columns], batch_signals)


def test_watch_command_persists_signal(spark, market_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("voltape.cli.build_session", lambda master: spark)
    path_args = [
        "--data",
        market_dir,
        "--facts",
        f"{tmp_path}/facts",
        "--output",
        f"{tmp_path}/out",
    ]
    main(
        [
            "watch",
            *path_args,
            "--start",
            "2025-10-26T08:10+02:00",
            "--set",
            "limit_markup=7",
        ]
    )
    outcomes_df = spark.read.parquet(f"{tmp_path}/out")
    assert collect_sorted_rows(outcomes_df, *CLOSING_COLUMNS) == [
        ("signal", at("06:30"), 2, 127, 2)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/facts"), "fact_value"
    ) == [(1,), (127,)]


def test_watch_command_start_defaults_to_now(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("voltape.cli.build_session", lambda master: spark)
    monkeypatch.setattr("voltape.cli.Run", mock_run := Mock())
    main(
        [
            "watch",
            "--data",
            str(tmp_path),
            "--facts",
            f"{tmp_path}/facts",
            "--lookback",
            "2d",
        ]
    )
    started_at, lookback, _ = mock_run.call_args.args
    assert abs(datetime.now(UTC) - started_at) < timedelta(minutes=5)
    assert lookback == timedelta(days=2)


def test_arguments_are_parsed_by_declared_type():
    raw_args = {
        "started_at": "2025-10-26 06:10",
        "lookback": "1.5h",
        "ema_long_span": "9",
    }
    assert parse_arguments(run_signal_watch, raw_args) == {
        "started_at": at("06:10"),
        "lookback": timedelta(minutes=90),
        "strategy": Strategy(ema_long_span=9),
    }
    assert parse_strategy({"load_series": '{"value_type": "X"}'}).load_series == {
        "value_type": "X"
    }
    for job, raw_args in (lookback_filter, {"gate": "1"}), (
        run_signal_watch,
        {"lookback": "1"},
    ):
        with pytest.raises(ValueError):
            parse_arguments(job, raw_args)


def test_run_command_forwards_arguments_to_job(
    spark, market_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("voltape.cli.build_session", lambda master: spark)
    for as_of, n_rows in ("2025-10-26T11:00", 1), ("2025-10-26T11:00:01", 0):
        settings = ["--set", f"as_of={as_of}", "--set", "total_hours=1"]
        output = f"{tmp_path}/{n_rows}"
        main(
            [
                "run",
                "lookback_filter",
                "--data",
                market_dir,
                "--output",
                output,
                *settings,
            ]
        )
        assert spark.read.parquet(output).count() == n_rows
    for total_hours, n_rows in (1, 0), (2, 3):
        assert (
            parameterized_query(spark, market_dir, at("12:00"), total_hours).count()
            == n_rows
        )


def test_target_delivery_filter_pushes_down_trade_time_range(spark, market_dir, capsys):
    trades_df = target_delivery_filter(spark, market_dir, at("06:59"))
    assert (
        trades_df.count() == 3
        and target_delivery_filter(spark, market_dir, at("07:00")).isEmpty()
    )
    trades_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(trade_exec_time" in plan
    assert "LessThanOrEqual(trade_exec_time" in plan
