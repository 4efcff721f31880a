"""Incremental tests for the streaming jobs. Each run restarts from the checkpoint."""

from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from tests.builders import (
    at,
    load,
    make_single_delivery_market,
    price,
    collect_sorted_rows,
    make_small_dimensions,
    table,
    make_trade,
)
from tests.comparing import assert_same_rows, run_sql
from voltape.catalog import sql_definition
from voltape.cli import main
from voltape.operators.spans import compute_time_span
from voltape.sources.schemas import SCHEMAS
from voltape.sources.store import create_scratch_table
from voltape.streaming.feeds import END_OF_FEED, Feed
from voltape.streaming.monitors import publish_bars, publish_scores
from voltape.streaming.signals import (
    SIGNAL_FEEDS,
    stream_signal_live_revisions,
    watch_all_feeds,
    watch_and_publish,
    watch_trades,
    join_static_conditions,
)
from voltape.streaming.tables import ingest_trades, update_load_errors, update_spot
from voltape.workspace.files import Folder
from voltape.workspace.scratch import materialize

OUTCOME_COLUMNS = ["outcome", "closed_at", "trade_id", "n_trades"]


class StreamingHarness:
    """Input feeds and a working directory for a single test."""

    def __init__(self, spark, root):
        self.spark, self.folder = spark, str(root / "job")
        self.feeds = {name: Feed.of(spark, str(root), name) for name in SIGNAL_FEEDS}

    def send(self, name, *rows, until=None):
        self.feeds[name].publish(table(self.spark, name, list(rows)), heartbeat=until)
        return self.feeds[name]

    def n_state_rows(self, query, **options):
        reader = self.spark.read.format("statestore").options(**options)
        return reader.load(f"{self.folder}/{query}/checkpoint").count()


@pytest.fixture
def desk(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


@pytest.fixture(scope="module")
def watched(spark):
    return materialize(join_static_conditions(make_single_delivery_market(spark)))


@pytest.mark.parametrize("limit", [1000, 1], ids=["whole", "in_pieces"])
def test_out_of_order_trade_triggers_signal_exactly_once(
    desk, watched, group_limit, limit
):
    def run_batch(*trades, until):
        feed = desk.send("trades", *trades, until=at(until))
        return collect_sorted_rows(
            watch_trades(feed, desk.folder, watched).read(), *OUTCOME_COLUMNS
        )

    group_limit(limit)
    signal = [("signal", at("06:45"), 2, 2)]
    assert run_batch(make_trade(2, "06:30", 120, 5), until="06:40") == []
    assert (
        run_batch(
            make_trade(1, "06:00", 100, 20, received="06:44:31"), until="06:44:59"
        )
        == []
    )
    assert run_batch(until="06:45") == []
    assert run_batch(until="06:45:00.000001") == signal
    assert (
        run_batch(make_trade(3, "06:10", 500, 5, received="07:00"), until="08:01")
        == signal
    )


def test_restart_skips_processed_loads_and_closed_deliveries(
    spark, desk, watched, tmp_path
):
    def run_batch(*trades, until):
        feed = desk.send("trades", *trades, until=until)
        return collect_sorted_rows(
            watch_trades(feed, desk.folder, watched).read(), *OUTCOME_COLUMNS
        )

    tomorrow = at("12:00") + timedelta(days=1)
    expired = [("expired", at("08:00"), None, 1)]
    desk.send("trades", make_trade(1, "06:00", 100, 20))
    assert run_batch(until=tomorrow) == expired
    tape_files = list(Path(desk.folder).glob("tape/rows/*/*.parquet"))
    for file in [*tape_files, tmp_path / "trades" / "load=1" / "unread.parquet"]:
        file.write_text(
            "Deliberately corrupted for this test: opening the file would fail."
        )
    late_trade = make_trade(2, "06:30", 120, 5)
    assert (
        tape_files
        and run_batch(late_trade, until=tomorrow + timedelta(seconds=30)) == expired
    )


def test_trade_arriving_at_deadline_is_excluded(spark, desk):
    market = make_single_delivery_market(spark, spot=120)
    desk.feeds["trades"].publish(market.trades)
    outcomes = watch_trades(
        desk.feeds["trades"], desk.folder, join_static_conditions(market)
    )
    assert collect_sorted_rows(outcomes.read(), *OUTCOME_COLUMNS) == [
        ("expired", at("08:00"), None, 2)
    ]


def test_revision_triggers_signal_when_slowest_feed_catches_up(spark, desk):
    market = make_single_delivery_market(spark, forecast=1800)

    def run_batch():
        static_dfs = market.contract_info, market.dim_power_price_area
        return collect_sorted_rows(
            watch_all_feeds(*desk.feeds.values(), desk.folder, *static_dfs).read(),
            *OUTCOME_COLUMNS,
        )

    for name, feed in desk.feeds.items():
        feed.publish(
            getattr(market, name),
            at("07:00") if name == "load_forecast" else END_OF_FEED,
        )
    assert run_batch() == []
    desk.send("load_forecast", load(3, "10:00", 3600, "07:14:45"), until=at("07:20"))
    assert run_batch() == [("signal", at("07:15"), 2, 2)]


def test_signals_match_sql_with_different_batching_and_split_groups(
    spark, odd_dir, group_limit
):
    group_limit(30)
    expected = run_sql(odd_dir, sql_definition("stream_signal_live_revisions"))
    assert_same_rows(stream_signal_live_revisions(spark, odd_dir, n_loads=3), expected)


def test_facts_with_null_keys_are_written_exactly_once_after_failed_write(
    spark, desk, watched, monkeypatch
):
    facts = create_scratch_table(
        spark, "fact_signal", SCHEMAS["fact_signal"], "datetime_begin"
    )
    trades = desk.feeds["trades"]
    original_rename = Folder.rename_to
    trades.publish(make_single_delivery_market(spark).trades)

    def run_batch():
        return watch_and_publish(
            trades, desk.folder, watched, facts, make_small_dimensions(spark)
        )

    def fail_on_fact_write(folder, target):
        if target.path.startswith(facts.path):
            raise OSError("made to fail")
        original_rename(folder, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(Folder, "rename_to", fail_on_fact_write)
        run_batch()
    assert facts.read().isEmpty()
    assert [run_batch().n_appended for _ in range(2)] == [2, 0]
    assert collect_sorted_rows(facts.read(), "fact_value", "dim_strategy_sk") == [
        (1, None),
        (140, None),
    ]


def test_live_command_publishes_signal_exactly_once(spark, desk, tmp_path, monkeypatch):
    market = make_single_delivery_market(spark)
    data_dir = tmp_path / "data"
    facts_path = str(tmp_path / "fact_signal")
    for name, feed in desk.feeds.items():
        feed.publish(getattr(market, name), heartbeat=at("07:00"))
    for name in ("contract_info", "dim_power_price_area", "dim_labels"):
        getattr(market, name, table(spark, name, [])).write.parquet(
            f"{data_dir}/{name}.parquet"
        )

    monkeypatch.setattr("voltape.cli.build_session", lambda master: spark)
    monkeypatch.setattr(
        "voltape.cli.time", Mock(sleep=Mock(side_effect=[None, InterruptedError]))
    )
    path_args = [
        "--data",
        str(data_dir),
        "--feeds",
        str(tmp_path),
        "--work",
        desk.folder,
    ]
    with pytest.raises(InterruptedError):
        main(["live", *path_args, "--facts", facts_path, "--pause", "30"])
    assert collect_sorted_rows(spark.read.parquet(facts_path), "fact_value") == [
        (1,),
        (140,),
    ]


def test_bars_close_by_arrival_time_and_late_trades_go_to_side_output(desk):
    def run_batch(*trades, until):
        bars, late_trades = publish_bars(
            desk.send("trades", *trades, until=at(until)), desk.folder
        )
        return collect_sorted_rows(
            bars, "bar_start", "open_price", "n_trades"
        ), collect_sorted_rows(late_trades, "trade_id")

    first_trade = make_trade(1, "06:04", 100, 1)
    future_trade = make_trade(2, "09:00", 1, 1, received="06:05")
    assert run_batch(first_trade, first_trade, future_trade, until="06:14") == ([], [])
    on_time_trade = make_trade(3, "06:00", 90, 1, received="06:14:59.999999")
    late_trade = make_trade(4, "06:00", 80, 1, received="06:15")
    assert run_batch(on_time_trade, late_trade, until="06:16") == (
        [(at("06:00"), 90, 2)],
        [(4,)],
    )


def test_open_bars_are_buffered_on_disk_and_written_exactly_once_after_failed_write(
    desk, group_limit, monkeypatch
):
    def run_batch():
        bars, _ = publish_bars(desk.feeds["trades"], desk.folder)
        return collect_sorted_rows(bars, "contract_id", "close_price", "n_trades")

    group_limit(2)
    first_trade = make_trade(1, "06:00", 100, 1)
    tomorrow = at("06:00") + timedelta(days=1)
    timestamps = dict.fromkeys(["trade_exec_time", "received_at"], tomorrow)
    next_day_trade = make_trade(3, "06:00", 70, 1) | timestamps | {"contract_id": 2}
    rows = (
        first_trade,
        first_trade,
        make_trade(2, "06:01", 90, 1),
        next_day_trade,
        next_day_trade,
    )
    desk.send("trades", *rows, until=tomorrow + timedelta(hours=1))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(Folder, "rename_to", Mock(side_effect=OSError("made to fail")))
        run_batch()
    assert run_batch() == [(1, 90, 2), (2, 70, 1)]
    processed_files = list(
        Path(desk.folder).glob("bar_trades/rows/*=2025-10-26/*.parquet")
    )
    for file in processed_files:
        file.write_text(
            "Deliberately corrupted for this test: opening the file would fail."
        )
    assert processed_files and run_batch() == [(1, 90, 2), (2, 70, 1)]


@pytest.mark.parametrize("n_parts", [1, 3], ids=["plain", "salted"])
def test_scoring_evicts_expired_join_state(desk, n_parts):
    revisions = load(1, "03:00", 4500), load(2, "03:00", 5500)
    readings = (
        load(1, "03:00", 5000),
        load(2, "03:00", 0, "04:59"),
        load(3, "03:00", 0, "06:00"),
    )
    forecast = desk.send("load_forecast", *revisions, until=END_OF_FEED)
    actual = desk.send("load_actual", *readings, until=END_OF_FEED)
    scores = publish_scores(forecast, actual, desk.folder, n_parts)
    expected = [(1, -500, -10), (1, 500, 10), (3, 4500, None), (3, 5500, None)]
    assert (
        collect_sorted_rows(scores, "actual_revision_id", "error_mw", "pct_delta")
        == expected
    )
    assert [
        desk.n_state_rows("scores", joinSide=side) for side in ("left", "right")
    ] == [0, 0]


def test_pending_forecasts_share_state_rows_but_expire_independently(desk):
    revisions = [load(i, "03:00", 4500, f"00:{i:02}") for i in range(60)]
    forecast = desk.send(
        "load_forecast", *revisions, until=at("00:00") + timedelta(days=2)
    )
    actual = desk.send("load_actual", until=at("00:57") + timedelta(days=2))
    assert publish_scores(forecast, actual, desk.folder).isEmpty()
    assert desk.n_state_rows("scores", joinSide="left") == 9

    at_deadline = {"row_insert_datetime": at("00:58") + timedelta(days=2)}
    desk.send(
        "load_actual",
        *(load(1, start, 5000) | at_deadline for start in ("03:00", "03:15")),
    )
    scores = publish_scores(forecast, actual, desk.folder)
    assert collect_sorted_rows(scores, "forecast_revision_id", "error_mw") == [
        (58, -500),
        (59, -500),
    ]


def test_ingestion_deduplicates_trades_across_restarts(spark, desk):
    contracts = make_single_delivery_market(spark).contract_info
    duplicate = make_trade(1, "06:00", 100, 1)
    for rows in (
        [duplicate, duplicate, make_trade(2, "23:00", 1, 1)],
        [duplicate, make_trade(3, "01:00", 1, 1)],
    ):
        stored = ingest_trades(desk.send("trades", *rows), desk.folder, contracts)
    assert collect_sorted_rows(stored.read(), "trade_id", "power_price_area") == [
        (1, "A"),
        (2, "A"),
        (3, "A"),
    ]


def test_update_spot_handles_out_of_order_revisions(desk):
    def run_batch(*rows):
        return collect_sorted_rows(
            update_spot(desk.send("day_ahead", *rows), desk.folder).read(), "spot"
        )

    assert run_batch() == []
    assert run_batch(
        price(1, "10:00", 50, "02:00"), price(2, "10:45", 70, "02:00")
    ) == [(60,)]
    assert run_batch(
        price(3, "10:00", 999, "01:00"), price(4, "10:45", 90, "02:00")
    ) == [(70,)]


def test_retracted_reading_updates_forward_filled_hours(desk):
    def run_batch(*readings):
        actual = desk.send("load_actual", *readings)
        errors = update_load_errors(forecast, actual, desk.folder).read()
        return (
            errors.filter(col("datetime_begin") == at("10:00")).first().pct_delta_filled
        )

    forecast_rows = [
        load(i, f"{hour:02}:00", 4500) for i, hour in enumerate([2, 3, 10])
    ]
    forecast = desk.send("load_forecast", *forecast_rows)
    assert run_batch(load(1, "02:00", 9000), load(2, "03:00", 5000)) == -10
    assert run_batch(load(3, "03:00", None, "06:00")) == -50


def test_load_error_is_forward_filled_without_reading_old_partitions(desk):
    def run_batch(n_days):
        forecast_row = load(n_days, "03:00", 900) | {
            "datetime_begin": at("03:00") + timedelta(n_days)
        }
        errors = update_load_errors(
            desk.send("load_forecast", forecast_row), actual, desk.folder
        )
        time_span = compute_time_span(
            table(desk.spark, "load_forecast", [forecast_row]), "datetime_begin"
        )
        return collect_sorted_rows(errors.read(time_span), "pct_delta_filled")

    actual = desk.send("load_actual", load(1, "03:00", 1000))
    assert run_batch(0) == run_batch(5) == [(-10,)]
    [old_file] = Path(desk.folder).glob("errors/load=1/*/*.parquet")
    old_file.write_text(
        "Deliberately corrupted for this test: opening the file would fail."
    )
    assert run_batch(6) == [(-10,)]
