"""Tests for column expressions, run with a non-UTC session time zone."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import at
from voltape.functions import times
from voltape.functions.forecasts import corrected_forecast, percent_error
from voltape.functions.numbers import exceeds, finite_or_null
from voltape.functions.parsing import safe_cast, parse_number, parse_time
from voltape.plans.signal.strategy import DEFAULT_STRATEGY
from voltape.sources.schemas import DECIMAL, DOUBLE, FLOAT


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression's result for each value of column ``x``."""

    def assert_expression(expression, input_type, cases):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"x {input_type}"
        )
        assert input_df.select(expression).toArrow().column(0).to_pylist() == list(
            cases.values()
        )

    return assert_expression


def test_parse_time_is_strict_and_defaults_to_utc(check):
    valid = {
        "2025-10-26 12:00:00+01": at("11:00"),
        "2025-10-26 12:00:00": at("12:00"),
        " 2025/10/26T12:00Z ": at("12:00"),
        "2025-10-26 12:00-02:30": at("14:30"),
        "2025-10-26 12:00:01.000002": at("12:00:01.000002"),
        "2025-10-26": at("00:00"),
    }
    invalid = [
        "",
        "junk",
        "2025",
        "2025-02-29",
        "2025-10-26 24:00",
        "2025-10-26 12",
        None,
    ]
    check(parse_time("x"), "string", valid | dict.fromkeys(invalid))


def test_parse_number_is_strict(check):
    invalid = ["", "NA", "NaN", "inf", "1d", "12,5", "1e999", "0x10", "1\n", None]
    valid = {"1e3": 1000, " -.5 ": -0.5, "+5.": 5}
    check(parse_number("x"), "string", valid | dict.fromkeys(invalid))


def test_non_finite_and_overflowing_values_become_null(check):
    null_cases = dict.fromkeys([math.nan, math.inf, -math.inf, None])
    check(finite_or_null("x"), "double", {1e308: 1e308} | null_cases)
    check(
        safe_cast(col("x"), DOUBLE, FLOAT),
        "double",
        {0.5: 0.5, 1e39: None} | null_cases,
    )
    decimal_cases = {2 / 3: Decimal("0.6666666667"), 1e28: None}
    check(safe_cast(col("x"), DOUBLE, DECIMAL), "double", decimal_cases | null_cases)


def test_exceeds_ignores_floating_point_error(check):
    check(exceeds("x", 0.3), "double", {0.1 + 0.2: False, 0.31: True, None: None})


def test_forecast_errors_are_null_when_undefined(check):
    check(
        percent_error(lit(4500.0), "x"), "double", {5000.0: -10, 0.0: None, None: None}
    )
    check(
        corrected_forecast(lit(5000.0), "x"),
        "double",
        {25.0: 4000, -100.0: None, None: None},
    )


def test_hour_and_date_truncation_use_utc(check):
    before_epoch = times.EPOCH - timedelta(microseconds=1)
    hours = {at("10:59:59.999999"): at("10:00"), before_epoch: times.EPOCH - times.HOUR}
    check(times.floor_time("x", times.HOUR), "timestamp", hours)
    dates = {at("23:59"): date(2025, 10, 26), before_epoch: date(1969, 12, 31)}
    check(times.utc_date("x"), "timestamp", dates)


def test_repeated_dst_hour_maps_to_same_local_time(check):
    cases = dict.fromkeys([at("00:30"), at("01:30")], datetime(2025, 10, 26, 2, 30))
    check(times.to_local_time("x", times.MARKET_TIMEZONE), "timestamp", cases)


def test_run_targets_delivery_four_hours_ahead(check):
    target = DEFAULT_STRATEGY.target_delivery("x")
    start_times = [at("06:00"), at("06:59")]
    check(target, "timestamp", dict.fromkeys(start_times, at("10:00")))
    check(
        DEFAULT_STRATEGY.deadline(target),
        "timestamp",
        dict.fromkeys(start_times, at("08:00")),
    )


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        times.timestamp_literal(datetime(2025, 10, 26, 2, 30))


def test_custom_time_formats_default_to_utc_without_offset(check):
    formats = ["dd.MM.yyyy HH:mm 'MEZ'", "yyyy-MM-dd HH:mmxx"]
    cases = {"26.10.2025 12:00 MEZ": at("12:00"), " 2025-10-26 14:00+0200": at("12:00")}
    check(
        parse_time("x", formats),
        "string",
        {**cases, "2025-10-26": at("00:00"), "31.02.": None},
    )
    check(parse_time("x"), "string", dict.fromkeys(cases))
