"""Tests for which hours are tracked in a delivery's load forecast error timeline."""

from pyspark.sql.functions import col

from tests.builders import at, load, collect_sorted_rows, table
from voltape.operators.timeline import SINCE_SNAPSHOT
from voltape.plans.load.as_known import build_error_timeline
from voltape.plans.load.error import union_load_revisions
from voltape.plans.signal.strategy import DEFAULT_STRATEGY

READINGS = [
    load(1, "02:00", 9000),
    load(2, "03:00", 5000),
    load(3, "02:00", 6000, "06:30"),
]


def collect_error_changes_for_ten_o_clock(spark, readings):
    forecasts = [
        load(i, hour, 4500) for i, hour in enumerate(["02:00", "03:00", "10:00"])
    ]
    load_dfs = table(spark, "load_forecast", forecasts), table(
        spark, "load_actual", readings
    )
    timeline = build_error_timeline(
        union_load_revisions(*load_dfs), DEFAULT_STRATEGY.polls()
    )
    delivery_df = timeline.filter(col("datetime_begin") == at("10:00"))
    return collect_sorted_rows(delivery_df, SINCE_SNAPSHOT, "pct_delta_filled")


def test_ignores_earlier_hour_once_later_hour_has_permanent_reading(spark):
    assert collect_error_changes_for_ten_o_clock(spark, READINGS) == [(0, -10)]


def test_tracks_earlier_hour_if_later_reading_is_eventually_retracted(spark):
    with_retraction = [*READINGS, load(4, "03:00", None, "07:00")]
    assert collect_error_changes_for_ten_o_clock(spark, with_retraction) == [
        (0, -10),
        (60, -10),
        (120, -25),
    ]
