"""Numeric helpers that use only null for missing values and tolerate floating-point error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from voltape.functions.columns import as_column

TOLERANCE = 1e-9


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null.

    Spark orders NaN above every number, so an unhandled NaN would exceed any threshold.
    """
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def exceeds(value: Column | str, threshold: Column | float) -> Column:
    """Test ``value > threshold`` by more than ``TOLERANCE``; null if either input is null."""
    return as_column(value) - threshold > TOLERANCE


def falls_below(value: Column | str, threshold: Column | float) -> Column:
    """Test ``value < threshold`` by more than ``TOLERANCE``; null if either input is null."""
    return as_column(value) - threshold < -TOLERANCE


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Return a group's weighted mean, or null if the weights are all null or sum to zero.

    A row with a weight but a null value still counts in the denominator. Integers are summed as
    doubles, which is exact up to 2^53 and avoids overflow.
    """
    weight = as_column(weight).cast("double")
    return try_divide(sum_or_zero(as_column(value) * weight), F.sum(weight))
