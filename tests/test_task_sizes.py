"""Check query plans to verify that the rows sorted or hashed per task stay bounded as feeds grow."""

import re
from collections import Counter
from dataclasses import fields

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, least, lit, spark_partition_id, when

from tests.builders import (
    RISING_TAPE,
    at,
    load,
    make_single_delivery_market,
    price,
    collect_sorted_rows,
    table,
    make_trade,
    write_tables,
)
from voltape.catalog import all_jobs
from voltape.functions.times import MAX_TIMESTAMP, EPOCH
from voltape.operators.groups import TASK_ROWS_CONF, Ordering, split_groups
from voltape.operators.picking import first_match, get_first_rows
from voltape.plans.load.error import compute_forecast_error
from voltape.plans.market.averages import compute_trailing_averages
from voltape.plans.market.prices import compute_border_spreads
from voltape.plans.market.validation import get_contract_trades, clean_trades
from voltape.plans.research.diagnostics import find_signal_episodes
from voltape.plans.signal.strategy import HOURLY_PRODUCT
from voltape.plans.signal.tape import build_flagged_tape
from voltape.plans.spot.hourly import compute_hourly_spot
from voltape.streaming.feeds import Feed
from voltape.streaming.tables import ingest_trades
from voltape.workspace.files import session_settings

JOBS_WITH_JOINS = [
    "signal_parameter_sweep",
    "first_match_per_group",
    "join_load_error",
    "momentum_flag",
    "tape_indicators",
    "momentum_episodes",
    "signal_funnel",
    "liquidity_by_lead_time",
    "momentum_markouts",
    "walk_forward_threshold",
]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_rows(df) -> int:
    return max(
        Counter(df.select("*", spark_partition_id()).toArrow()[-1].to_pylist()).values()
    )


def shuffle_partition_counts(df, *keys: str) -> list[int]:
    """Return the partition count of each shuffle whose hash keys start with ``keys``."""
    key_prefix = "".join(rf"{key}#\w+, " for key in keys)
    return [
        int(n)
        for n in re.findall(
            rf"hashpartitioning\({key_prefix}[^)]*?(\d+)\)", get_executed_plan(df)
        )
    ]


@pytest.fixture(scope="module")
def market_dir(spark, tmp_path_factory):
    market = make_single_delivery_market(spark)
    tables = {
        field.name: getattr(market, field.name).toArrow() for field in fields(market)
    }
    rows = {name: arrow_table.to_pylist() for name, arrow_table in tables.items()}
    return write_tables(tmp_path_factory.mktemp("market"), rows)


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of every DataFrame that a test writes to Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan)
    return plans


@pytest.mark.parametrize("name", JOBS_WITH_JOINS)
def test_contract_join_uses_shuffled_hash_join_without_broadcast(
    spark, market_dir, written, name
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        final_plan = get_executed_plan(all_jobs()[name](spark, market_dir))
    plans = "".join([*written, final_plan])
    assert "ShuffledHashJoin [contract_id" in plans
    assert "SortMergeJoin [contract_id" not in plans


def test_first_match_finds_earliest_row_without_sorting(spark):
    times = [
        EPOCH.replace(year=1900),
        at("06:00"),
        at("06:00:00.000001"),
        MAX_TIMESTAMP,
        None,
    ]
    sort_keys = [
        (time, row_id) for time in times for row_id in (-(2**63), 0, 2**63 - 1, None)
    ]
    rows = [
        (key, *sort_keys[i], i) for key in range(20) for i in reversed(range(key, 20))
    ]
    df = spark.createDataFrame(rows, "key int, time timestamp, id bigint, nth int")
    ordering = Ordering(["key"], ["time", "id"])
    matches = first_match(df, ordering, lit(True))
    assert collect_sorted_rows(matches, "key", "nth") == [
        (key, key) for key in range(20)
    ]
    assert matches.exceptAll(get_first_rows(df, ordering)).isEmpty()
    assert "Sort" not in get_executed_plan(matches)


def test_split_groups_uses_concurrent_output_writers(spark, group_limit, monkeypatch):
    writer_limits = []
    original_write = DataFrameWriter.parquet

    def record_writer_limit(writer, path):
        if "is_large" in writer._df.columns:
            writer_limits.append(
                int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_writer_limit)
    group_limit(10)
    df = spark.range(40).withColumn("key", least("id", lit(20)))
    small_groups, large_groups = split_groups(df, Ordering(["key"], ["id"]))
    assert (small_groups.count(), large_groups.count()) == (20, 20)
    assert min(writer_limits) > 2


def test_trade_deduplication_partitions_scale_with_input(spark):
    trades = table(
        spark, "trades", [make_trade(i % 500, "06:00", 100, 1) for i in range(1000)]
    )
    with session_settings(spark, {TASK_ROWS_CONF: "40"}):
        valid_trades = clean_trades(trades)
    assert collect_sorted_rows(valid_trades, "trade_id") == [(i,) for i in range(500)]
    assert max_partition_rows(valid_trades) <= 40


def test_border_spreads_replicate_only_skewed_deliveries(
    spark, group_limit, monkeypatch
):
    row_counts = []
    original_write = DataFrameWriter.parquet

    def record_row_count(writer, path):
        original_write(writer, path)
        row_counts.append(spark.read.parquet(path).count())

    areas = "AB"
    hours = [at(f"{hour}:00") for hour in range(10, 20)]
    contracts = [(i, areas[i % 2], HOURLY_PRODUCT, hours[i // 2]) for i in range(20)]
    trade_contract_ids = enumerate([*range(20), *[0] * 5])
    rows = [
        make_trade(i, "06:00", 100 + key % 2, 1) | {"contract_id": key}
        for i, key in trade_contract_ids
    ]
    borders = spark.createDataFrame(["AB", "BA"], "string").selectExpr(
        "left(value, 1) AS power_price_area", "right(value, 1) AS neighbour_area"
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", record_row_count)
    group_limit(4)
    tables = table(spark, "trades", rows), table(spark, "contract_info", contracts)
    spreads = collect_sorted_rows(
        compute_border_spreads(*tables, borders), "n_trades", "mean_spread"
    )
    assert spreads == [*[(1, -1)] * 9, *[(1, 1)] * 10, (6, -1)]
    assert max(row_counts) == len(rows)


def test_trailing_window_partitions_account_for_three_events_per_trade(spark):
    rows = [make_trade(i, "06:00", 100, 1) | {"contract_id": i} for i in range(1000)]
    with session_settings(spark, {TASK_ROWS_CONF: "100"}):
        averages = compute_trailing_averages(table(spark, "trades", rows))
    assert collect_sorted_rows(averages, "n_trades", "vwap") == [(1, 100)] * 1000
    assert max_partition_rows(averages) <= 60


def test_trade_ingestion_partitions_scale_with_backlog(spark, tmp_path, written):
    feed = Feed.of(spark, str(tmp_path), "trades")
    contracts = make_single_delivery_market(spark).contract_info
    feed.publish(
        table(
            spark, "trades", [make_trade(i % 500, "06:00", 1, 1) for i in range(1000)]
        )
    )
    with session_settings(
        spark, {TASK_ROWS_CONF: "40", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        stored = ingest_trades(feed, str(tmp_path / "job"), contracts).read()
    assert collect_sorted_rows(stored, "trade_id", "power_price_area") == [
        (i, "A") for i in range(500)
    ]
    partition_counts = re.findall(
        r"hashpartitioning\(trade_id#\w+, (\d+)\)", written[-1]
    )
    assert min(map(int, partition_counts)) >= 25


def test_indicator_partitions_scale_with_tape_size(spark):
    contracts = [
        (key, f"area {key}", HOURLY_PRODUCT, at("10:00")) for key in range(500)
    ]
    rows = [
        make_trade(3 * key + i, *row) | {"contract_id": key}
        for key in range(500)
        for i, row in enumerate(RISING_TAPE)
    ]
    tables = table(spark, "trades", rows), table(spark, "contract_info", contracts)
    with session_settings(spark, {TASK_ROWS_CONF: "50"}):
        tape = build_flagged_tape(
            *tables, table(spark, "day_ahead", [price(1, "10:00", 75)])
        )
    assert collect_sorted_rows(tape, "seq", "vwap_long") == sorted(
        [(1, 100), (2, 105), (3, 112.5)] * 500
    )
    assert max_partition_rows(tape) <= 100


def test_signal_flagging_splits_skewed_delivery_across_partitions(spark, group_limit):
    market = make_single_delivery_market(spark)
    rows = [make_trade(i, "06:00", 100 + 20 * (i % 7), 5) for i in range(2000)]
    tables = table(spark, "trades", rows), market.contract_info, market.day_ahead
    unsplit_rows = collect_sorted_rows(
        build_flagged_tape(*tables), "seq", "trade_id", "signal"
    )
    group_limit(20)
    with session_settings(spark, {TASK_ROWS_CONF: "40"}):
        tape = build_flagged_tape(*tables)
    assert collect_sorted_rows(tape, "seq", "trade_id", "signal") == unsplit_rows
    assert {signal for *_, signal in unsplit_rows} == {False, True}
    assert max_partition_rows(tape) <= 60


def test_group_above_task_limit_is_split_regardless_of_relative_size(spark):
    key = when(col("id") < 120_000, -1).otherwise(col("id") % 100)
    df = spark.range(1_200_000).withColumn("key", key)
    with session_settings(spark, {TASK_ROWS_CONF: "110000"}):
        small_groups, large_groups = split_groups(df, Ordering(["key"], ["id"]))
    assert small_groups.count() == 1_080_000
    assert large_groups.count() == 120_000


def test_load_revision_sort_partitions_scale_with_input(spark):
    def make_revisions(name, values):
        rows = [
            load(2 * key + i, "03:00", value) | {"power_grid": f"grid {key}"}
            for key in range(300)
            for i, value in enumerate(values)
        ]
        return table(spark, name, rows)

    tables = make_revisions("load_forecast", [4000, 4500]), make_revisions(
        "load_actual", [5000]
    )
    with session_settings(spark, {TASK_ROWS_CONF: "30"}):
        errors = compute_forecast_error(*tables)
    assert collect_sorted_rows(errors, "forecast", "actual") == [(4500, 5000)] * 300
    assert shuffle_partition_counts(errors, "power_grid", "datetime_begin", "side") == [
        30
    ]


def test_episode_numbering_splits_skewed_delivery_across_partitions(spark, group_limit):
    times = dict.fromkeys(["datetime_begin", "trade_exec_time"], lit(at("10:00")))
    values = dict.fromkeys(["qt", "vwap_short", "vwap_long"], lit(1.0))
    flags = {
        "power_price_area": lit("A"),
        "seq": col("id"),
        "signal": col("id") % 501 > 0,
    }
    group_limit(20)
    with session_settings(spark, {TASK_ROWS_CONF: "40"}):
        episodes = find_signal_episodes(
            spark.range(1, 1002).withColumns(times | values | flags)
        )
    assert collect_sorted_rows(episodes, "first_seq", "n_trades") == [
        (1, 500),
        (502, 500),
    ]
    assert re.findall(
        r"direct_shuffle_partition_id\(_piece#\w+\), (\d+)", get_executed_plan(episodes)
    ) == ["25"]


def test_auction_result_sort_partitions_scale_with_input(spark):
    rows = [
        price(2 * key + i, "10:00", value, inserted_at)
        | {"power_price_area": f"area {key}"}
        for key in range(450)
        for i, (value, inserted_at) in enumerate([(75, "02:00"), (60, "01:00")])
    ]
    with session_settings(spark, {TASK_ROWS_CONF: "30"}):
        spot = compute_hourly_spot(table(spark, "day_ahead", rows))
    assert collect_sorted_rows(spot, "spot") == [(75,)] * 450
    assert shuffle_partition_counts(spot, "power_price_area", "datetime_begin")[1:] == [
        30
    ]


def test_deduplication_splits_skewed_contract_across_partitions(spark):
    trades = table(
        spark, "trades", [make_trade(i % 500, "09:30", 100, 1) for i in range(1000)]
    )
    with session_settings(spark, {TASK_ROWS_CONF: "40"}):
        contract_trades = get_contract_trades(
            trades, make_single_delivery_market(spark).contract_info
        )
    assert collect_sorted_rows(contract_trades, "trade_id", "power_price_area") == [
        (i, "A") for i in range(500)
    ]
    assert max_partition_rows(contract_trades) <= 40
