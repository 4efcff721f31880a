"""Strict parsers for timestamp and numeric strings. Invalid input becomes null.

Spark's casts alone are too lenient: they accept ``1d`` as a number and ``2025`` as a timestamp.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    replace,
    trim,
    try_to_timestamp,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from voltape.functions.numbers import finite_or_null
from voltape.functions.times import from_utc_ntz

_NUMBER_PATTERN = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"
_DATE_PATTERN = r"(?!0000)\d{4}(?:-\d\d-\d\d|/\d\d/\d\d)"
_TIME_OF_DAY_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?"
_UTC_OFFSET_PATTERN = r"Z|[+-]\d\d(?::[0-5]\d)?"
_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:[ T]{_TIME_OF_DAY_PATTERN}(?:{_UTC_OFFSET_PATTERN})?)?\z"
)
_ZONE_FORMAT_LETTERS = frozenset("OVXZxz")
# Fill in the time of day, seconds and UTC offset when omitted.
_TIMESTAMP_PADDING_RULES = [
    (r"\A.{10}\z", "$0 00:00"),
    (r"\A.{16}(?!:)", "$0:00"),
    (r"\A.{19}[.\d]*\z", "$0Z"),
]


def parse_number(text: Column | str, number_type: DataType | str = "double") -> Column:
    """Parse a finite decimal with optional sign and exponent, ignoring surrounding spaces."""
    text = trim(text)
    return finite_or_null(when(text.rlike(_NUMBER_PATTERN), text).try_cast(number_type))


def parse_time(text: Column | str, formats: Sequence[str] = ()) -> Column:
    """Parse a date with optional time and offset as a timestamp, ignoring surrounding spaces.

    The date must be YYYY-MM-DD or YYYY/MM/DD. Other input falls back to ``formats``, which are
    Spark datetime patterns. In every format, a timestamp without an offset is treated as UTC.
    """
    text = trim(text)
    normalized = replace(text, lit("/"), lit("-"))
    for pattern, replacement in _TIMESTAMP_PADDING_RULES:
        normalized = regexp_replace(normalized, pattern, replacement)
    parsed = when(text.rlike(_TIMESTAMP_PATTERN), normalized).try_cast("timestamp")
    return coalesce(
        parsed, *(_try_parse_timestamp(text, pattern) for pattern in formats)
    )


def safe_cast(
    value: Column,
    from_type: DataType,
    to_type: DataType,
    time_formats: Sequence[str] = (),
) -> Column:
    """Cast to ``to_type``, returning null for malformed, non-finite or out-of-range values."""
    if isinstance(from_type, StringType) and isinstance(to_type, TimestampType):
        return parse_time(value, time_formats)
    if isinstance(from_type, StringType) and isinstance(to_type, NumericType):
        return parse_number(value, to_type)
    if isinstance(from_type, TimestampNTZType) and isinstance(to_type, TimestampType):
        return from_utc_ntz(value)
    converted = value.try_cast(to_type)
    return (
        finite_or_null(converted)
        if isinstance(to_type, FloatType | DoubleType)
        else converted
    )


def build_cast_expressions(
    df: DataFrame, types: Mapping[str, DataType], time_formats: Sequence[str] = ()
) -> dict[str, Column]:
    """Build a safe cast expression for each column in ``types`` that exists in ``df``."""
    return {
        field.name: safe_cast(
            col(field.name), field.dataType, types[field.name], time_formats
        )
        for field in df.schema
        if field.name in types
    }


def cast_columns(
    df: DataFrame, types: Mapping[str, DataType], time_formats: Sequence[str] = ()
) -> DataFrame:
    """Cast the columns in ``types`` that exist in ``df``. Invalid values become null."""
    return df.withColumns(build_cast_expressions(df, types, time_formats))


def _try_parse_timestamp(text: Column, pattern: str) -> Column:
    if not _ZONE_FORMAT_LETTERS.intersection(re.sub("'[^']*'", "", pattern)):
        text = concat(text, lit(" Z"))
        pattern = f"{pattern} X"
    return try_to_timestamp(text, lit(pattern))
