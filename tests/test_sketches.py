"""Test that approximate statistics match exact results within their stated error bounds."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import lit, rand

from tests.builders import at
from tests.comparing import run_sql
from voltape.catalog import sql_definition
from voltape.plans.market import sketches


@pytest.fixture(scope="module", params=["odd", "large"])
def data_dir(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def daily_rows(data_dir):
    sql = """
        SELECT trade_exec_time::DATE AS day, contract_id, count(*) AS n FROM trades
        WHERE day IS NOT NULL AND contract_id IS NOT NULL GROUP BY ALL
    """
    return run_sql(data_dir, sql).to_pandas()


def assert_quantiles(row, values, quantiles, rank_error):
    tolerance = rank_error * len(values) + 1
    for name, quantile in quantiles.items():
        assert (values == row[name]).any()
        assert (values < row[name]).sum() <= quantile * len(values) + tolerance
        assert (values <= row[name]).sum() >= quantile * len(values) - tolerance


def test_price_quantiles(spark, data_dir):
    trades = run_sql(data_dir, sql_definition("validated_trades")).to_pandas()
    trades = trades.assign(day=trades.datetime_begin.dt.date.astype(str), all="all")
    groups = {
        key: group.price
        for period in ("day", "all")
        for key, group in trades.groupby(["power_price_area", period])
    }
    result = sketches.approx_price_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(groups)
    for row in result:
        prices = groups[row[:2]]
        assert row[2:5] == (len(prices), prices.min(), prices.max())
        assert_quantiles(row, prices, sketches.PRICE_QUANTILES, rank_error=0.01)


def test_delay_quantiles(spark, data_dir):
    sql = """
        SELECT received_at::DATE AS day,
               (epoch_us(received_at) - epoch_us(trade_exec_time)) / 1e6 AS delay
        FROM trades WHERE delay IS NOT NULL
    """
    delays_by_day = {
        day: group.delay
        for day, group in run_sql(data_dir, sql).to_pandas().groupby("day")
    }
    result = sketches.approx_feed_delay(spark, data_dir).collect()
    assert sorted(row[:3] for row in result) == [
        (day, len(d), d.max()) for day, d in delays_by_day.items()
    ]
    for row in result:
        assert_quantiles(
            row,
            delays_by_day[row.received_date],
            sketches.DELAY_QUANTILES,
            rank_error=0.001,
        )


def test_active_contracts(spark, data_dir, daily_rows):
    result = sketches.approx_active_contracts(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == list(
        daily_rows.groupby("day").n.sum().items()
    )
    for row in result:
        for estimate, days in [(row.contracts_day, 0), (row.contracts_week, 6)]:
            in_window = daily_rows.day.between(
                row.trade_date - timedelta(days), row.trade_date
            )
            assert estimate == pytest.approx(
                daily_rows[in_window].contract_id.nunique(), 0.05, 2
            )


def test_distinct_count_estimates_ignore_duplicates_and_row_order(spark):
    trades_df = spark.range(0, 30_000, 1, 1).select("id", lit(at("12:00")))
    trades_df = trades_df.toDF("contract_id", "trade_exec_time")
    variants = (
        trades_df,
        trades_df.union(trades_df).repartition(5),
        trades_df.sortWithinPartitions(rand(1)),
    )
    assert (
        len({sketches.estimate_active_contracts(df).first()[2:] for df in variants})
        == 1
    )


def test_heavy_hitter_contracts(spark, data_dir, daily_rows):
    heavy_hitters = {
        row[:2]: row
        for row in sketches.approx_heavy_contracts(spark, data_dir).collect()
    }
    totals = daily_rows.groupby("day").n.sum().to_dict()
    assert heavy_hitters
    for day, contract_id, n_rows in daily_rows.itertuples(index=False):
        if row := heavy_hitters.pop((day, contract_id), None):
            assert row.day_rows == totals[day] and n_rows >= 0.005 * totals[day]
            assert abs(row.estimated_rows - n_rows) <= 0.005 * totals[day]
        else:
            assert n_rows < 0.01 * totals[day]
    assert not heavy_hitters
