"""Test ordered operators against brute-force results on skewed data, with and without chunking."""

import random
import statistics
from collections import Counter
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, timestamp_seconds, when

from tests import brute_force
from tests.builders import at, collect_sorted_rows, table
from tests.comparing import assert_same_rows
from voltape.functions.columns import MissingColumnsError
from voltape.operators import running
from voltape.operators.asof import asof_join
from voltape.operators.groups import (
    CHUNK,
    Ordering,
    join_groups,
    get_max_group_rows,
    split_groups,
)
from voltape.operators.indicators import (
    compute_weighted_average_price,
    with_ema,
    with_volume_vwap,
)
from voltape.operators.medians import exact_median
from voltape.operators.neighbours import find_nearest_earlier_neighbours
from voltape.operators.spans import count_in_ranges, split_into_batches
from voltape.plans.market.validation import get_contract_trades, validate_trades
from voltape.workspace.files import session_settings

ARROW_BATCH_SIZE = "spark.sql.execution.arrow.maxRecordsPerBatch"
ORDER = Ordering(["key"], ["time", "id"])
parametrize_chunking = pytest.mark.parametrize(
    "limit", [10_000, 40], ids=["whole", "in_pieces"]
)


def nulls_last_key(*values):
    return [(value is None, value) for value in values]


@pytest.fixture(scope="module")
def ticks():
    """Return sorted rows, about half sharing one hot key, with nulls in every column except id."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 5 + ["a", "b", None, None, f"rare {i % 30}"]),
            rng.choice([None, 5, 5, rng.randrange(100)]),
            i,
            None if rng.random() < 0.05 else rng.randrange(-2000, 20_000) / 100,
            rng.choice([None, 0.0] + [0.1, 1.0, 2.5, 30.0] * 10),
        )
        for i in range(900)
    ]
    return sorted(rows, key=lambda row: nulls_last_key(*row[:3]))


@pytest.fixture
def frame(spark, ticks):
    shuffled = random.Random(2).sample(ticks, len(ticks))
    return spark.createDataFrame(
        shuffled, "key string, time int, id int, price double, qt double"
    )


def group_by_key(ticks):
    return [list(group) for _, group in groupby(ticks, key=lambda row: row[0])]


@parametrize_chunking
def test_running_values(frame, ticks, group_limit, limit):
    group_limit(limit)
    sparse_price = when(col("id") % 97 == 0, col("price"))
    columns = {
        "number": running.row_number(),
        "total": running.total("time"),
        "known": running.last_known(sparse_price),
        "before": running.lag("price"),
        "after": running.lead("price"),
    }
    expected = []
    for group in group_by_key(ticks):
        prices = [None, *(row[3] for row in group), None]
        total = 0
        last_known = None
        for i, (_, time, row_id, price, _) in enumerate(group, start=1):
            total += time or 0
            last_known = price if row_id % 97 == 0 and price is not None else last_known
            expected.append(
                (row_id, i, total, last_known, prices[i - 1], prices[i + 1])
            )
    assert collect_sorted_rows(
        running.with_running_columns(frame, ORDER, columns), "id", *columns
    ) == sorted(expected)


@parametrize_chunking
def test_indicators(frame, ticks, group_limit, limit):
    group_limit(limit)
    vwaps, emas = [], []
    for group in group_by_key(ticks):
        group_vwaps = brute_force.volume_vwaps([row[3:] for row in group], 60)
        group_emas = brute_force.exponential_moving_averages(
            [row[3] for row in group], 50
        )
        for i, (key, _, row_id, _, _) in enumerate(group):
            vwaps.append((row_id, i + 1, key and group_vwaps[i]))
            emas.append((row_id, i + 1, key and group_emas[i]))
    for result_df, expected in [
        (with_volume_vwap(frame, ORDER, {"value": 60}), vwaps),
        (with_ema(frame, ORDER, {"value": 50}), emas),
    ]:
        values = np.array(
            collect_sorted_rows(result_df, "id", "seq", "value"), dtype=float
        )
        np.testing.assert_allclose(
            values, np.array(sorted(expected), dtype=float), rtol=1e-11
        )


def test_chained_indicators_handle_single_row_arrow_batches(spark, frame, group_limit):
    def compute_indicators():
        return with_ema(
            with_volume_vwap(frame, ORDER, {"vwap": 5}), ORDER, {"ema": 5}
        ).toArrow()

    expected = compute_indicators()
    original_batch_size = spark.conf.get(ARROW_BATCH_SIZE)
    group_limit(100)
    spark.conf.set(ARROW_BATCH_SIZE, "1")
    try:
        assert_same_rows(compute_indicators(), expected)
    finally:
        spark.conf.set(ARROW_BATCH_SIZE, original_batch_size)


@parametrize_chunking
def test_asof_join(frame, ticks, group_limit, limit):
    group_limit(limit)
    left_df = frame.select("key", "id", (col("time") - 3).alias("asked"))
    expected = []
    for group in group_by_key(ticks):
        for _, time, row_id, _, _ in group:
            earlier_ids = [
                row[2]
                for row in group
                if None not in (time, row[1]) and row[1] <= time - 3
            ]
            expected.append((row_id, earlier_ids[-1] if earlier_ids else None))
    joined_df = asof_join(left_df, "asked", frame, ORDER, ["id"])
    assert collect_sorted_rows(
        joined_df.select("id", col("quote.id").alias("found"))
    ) == sorted(expected)


@parametrize_chunking
def test_exact_median(frame, ticks, group_limit, limit):
    group_limit(limit)
    histogram_df = frame.dropna(subset="price").groupBy("key", "price").count()
    priced_groups = group_by_key([row for row in ticks if row[3] is not None])
    prices = {rows[0][0]: [row[3] for row in rows] for rows in priced_groups}
    expected = {key: statistics.median(values) for key, values in prices.items()}
    result_df = exact_median(histogram_df, ["key"], "price", "count")
    assert dict(collect_sorted_rows(result_df, "key", "median")) == pytest.approx(
        expected
    )


def test_exact_duplicates_are_distributed_across_chunks(spark, group_limit):
    group_limit(1000)
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    df = spark.range(0, 24_000, 1, 16).select(key.alias("key"), lit(5).alias("time"))
    unchunked_df, chunked_df = split_groups(df, Ordering(["key"], ["time"]))
    chunk_sizes = Counter(row[CHUNK] for row in chunked_df.collect())
    assert (unchunked_df.count(), chunk_sizes.total()) == (16_000, 8000)
    assert max(chunk_sizes.values()) <= 1500


def test_default_group_limit_scales_with_average_partition_size(spark):
    assert get_max_group_rows(spark, 1000) == 100_000
    assert get_max_group_rows(spark, 8_000_000) == 1_000_000


def uses_skew_join(df):
    """Return whether AQE runs `df` with a skew join, given no auto-broadcast and low skew thresholds."""
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(df.sparkSession, skew_join_conf):
        df.toArrow()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000)
    return spark.range(0, 100_000, 1, 8).withColumn("contract_id", key)


def test_join_between_aggregations_uses_skew_join(skewed):
    means_df = skewed.groupBy("contract_id").agg(avg("id").alias("mean"))
    joined_df = join_groups(skewed, means_df, ["contract_id"])
    assert uses_skew_join(
        joined_df.groupBy("contract_id").agg(F.max(expr("id - mean")))
    )


def test_trade_deduplication_does_not_prevent_skew_join(spark, skewed):
    values = {"px": col("id"), "qty": lit(1), "trade_id": col("id")}
    times = dict.fromkeys(["trade_exec_time", "received_at"], timestamp_seconds("id"))
    trades_df = skewed.withColumns(values | times)
    contracts = [(i, f"area {i}", "hour", at("10:00")) for i in range(1000)]
    contracts_df = table(spark, "contract_info", contracts)
    assert uses_skew_join(get_contract_trades(trades_df, contracts_df))
    assert uses_skew_join(validate_trades(trades_df, contracts_df)[0])


def test_weighted_average_includes_volume_with_null_price(spark):
    cases = {
        175: [(100, 1), (200, 3)],
        25: [(100, 1), (None, 3)],
        0: [(None, 2)],
        "cancelled": [(100, 1), (50, -1)],
        "no volume": [(100, None)],
    }
    rows = [(str(key), *trade) for key, trades in cases.items() for trade in trades]
    trades = spark.createDataFrame(
        [*rows, (None, 1, 1)], "key string, price int, qt int"
    )
    result = dict(
        collect_sorted_rows(
            compute_weighted_average_price(trades, ["key"]), "key", "wap"
        )
    )
    assert result == {
        "175": 175,
        "25": 25,
        "0": 0,
        "cancelled": None,
        "no volume": None,
    }


def test_error_message_lists_missing_columns(frame):
    with pytest.raises(MissingColumnsError, match="time, qt"):
        with_volume_vwap(frame.drop("time", "qt"), ORDER, {"vwap": 5})


def test_counts_in_ranges_across_days(spark):
    times = [at("00:00") + timedelta(hours=5 * i) for i in range(20)]
    ranges = [(times[a], times[b]) for a in range(0, 20, 3) for b in range(a, 20, 4)]
    event_times = [*times[2:17], times[6], None]
    counts_df = count_in_ranges(
        spark.createDataFrame(
            [*ranges, (None, None)], "first timestamp, last timestamp"
        ),
        *("first", "last"),
        spark.createDataFrame([(time,) for time in event_times], "time timestamp"),
        "time",
    )
    expected = [
        (a, b, sum(a <= time <= b for time in event_times if time)) for a, b in ranges
    ]
    assert collect_sorted_rows(counts_df) == expected


def test_split_into_batches_preserves_rows_and_order(frame, ticks):
    batches = [
        collect_sorted_rows(batch, "time")
        for batch in split_into_batches(frame, col("time"), 4)
    ]
    result = [
        row
        for batch in batches
        for row in sorted(batch, key=lambda row: nulls_last_key(*row))
    ]
    assert result == sorted(
        [(row[1],) for row in ticks], key=lambda row: nulls_last_key(*row)
    )


def test_nearest_neighbours_are_exact_with_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = np.concatenate(
        [rng.normal(size=(200, 3)), np.ones((100, 3)), [[1e6, 0, 0]]]
    )
    days = np.concatenate([[0, 1, 1], rng.integers(2, 20, len(vectors) - 3)])
    df = spark.createDataFrame(
        list(zip(range(len(days)), days.tolist(), vectors.tolist(), strict=True)),
        "id int, day int, curve array<double>",
    )
    result = find_nearest_earlier_neighbours(
        df, ["id"], "day", "curve", k=5, block_rows=16
    ).collect()

    distances = np.linalg.norm(vectors[:, None] - vectors[None], axis=2)
    for row_id, day in enumerate(days):
        matches = sorted(
            (row for row in result if row.id == row_id), key=lambda row: row.match_rank
        )
        eligible_ids = np.flatnonzero((days <= day) & (np.arange(len(days)) != row_id))
        matched_ids = [row.match.id for row in matches]
        assert len(set(matched_ids)) == len(matched_ids) and set(matched_ids) <= set(
            eligible_ids
        )
        assert [row.distance for row in matches] == pytest.approx(
            distances[row_id, matched_ids]
        )
        assert distances[row_id, matched_ids] == pytest.approx(
            np.sort(distances[row_id, eligible_ids])[:5]
        )


def test_group_chunking_evaluates_input_only_twice(spark, group_limit):
    group_limit(100)
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id AS time", "1d AS price"
    )
    instrumented_df = df.mapInArrow(count_rows, df.schema)
    assert (
        with_ema(instrumented_df, Ordering(["key"], ["time"]), {"ema": 5})
        .toArrow()
        .num_rows
        == 900
    )
    assert row_counter.value == 2 * 900
