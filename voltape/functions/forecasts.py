"""Forecast error and bias correction expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

from voltape.functions.columns import as_column
from voltape.functions.numbers import TOLERANCE


def percent_error(forecast: Column | str, actual: Column | str) -> Column:
    """Return the percentage error: negative for an under-forecast, null if ``actual`` is 0."""
    actual = as_column(actual)
    return try_divide(100 * (as_column(forecast) - actual), actual)


def corrected_forecast(forecast: Column | str, error_pct: Column | str) -> Column:
    """Correct the forecast for a given percentage error. Return null if the error is -100%."""
    error_pct = as_column(error_pct)
    estimate = try_divide(as_column(forecast), 1 + error_pct / 100)
    return when(F.abs(error_pct + 100) > TOLERANCE, estimate)
