"""UTC timestamp arithmetic.

Spark's built-in truncation, dates and day intervals depend on the session time zone and shift at
DST transitions. These expressions operate on epoch microseconds instead.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    convert_timezone,
    date_from_unix_date,
    lit,
    make_interval,
    pmod,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    unix_micros,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MAX_TIMESTAMP = datetime.max.replace(tzinfo=UTC)

MARKET_TIMEZONE = "Europe/Copenhagen"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta.resolution


def from_micros(epoch_micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=epoch_micros)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal from a datetime, which must be timezone-aware."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} has no time zone, so it names no instant")
    return timestamp_micros(lit(to_micros(dt - EPOCH)))


def shift_time(time: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration, which may be negative, to a timestamp."""
    return timestamp_micros(unix_micros(time) + to_micros(duration))


def micros_to_interval(microseconds: Column) -> Column:
    """Build an interval with no calendar days, so its length is the same in every time zone."""
    return make_interval(secs=microseconds.cast("decimal(19,0)") / to_micros(SECOND))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def floor_steps(microseconds: Column, step: timedelta) -> Column:
    """Divide microseconds by ``step``, rounding towards negative infinity."""
    step_micros = lit(to_micros(step))
    return call_function(
        "div", microseconds - pmod(microseconds, step_micros), step_micros
    )


def floor_time(time: Column | str, step: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``step`` in UTC."""
    epoch_micros = unix_micros(time)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(step))))


def utc_date(time: Column | str) -> Column:
    """Extract the UTC date from a timestamp."""
    return date_from_unix_date(floor_steps(unix_micros(time), DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Extract the UTC hour of day (0-23) from a timestamp."""
    return pmod(floor_steps(unix_micros(time), HOUR), lit(24)).cast("int")


def to_local_time(time: Column | str, tz: str) -> Column:
    """Convert a timestamp to wall-clock time in ``tz``, as a ``timestamp_ntz``."""
    utc_ntz = timestamp_add("MICROSECOND", unix_micros(time), _epoch_ntz())
    return convert_timezone(lit("UTC"), lit(tz), utc_ntz)


def from_utc_ntz(utc_ntz: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    return timestamp_micros(timestamp_diff("MICROSECOND", _epoch_ntz(), utc_ntz))


def local_cutoff(time: Column | str, tz: str, lookback: timedelta) -> Column:
    """Subtract ``lookback`` from the wall-clock time in ``tz``, ignoring DST transitions."""
    return timestamp_add(
        "MICROSECOND", lit(-to_micros(lookback)), to_local_time(time, tz)
    )


def within_lookback(period_col: str, as_of: datetime, lookback: timedelta) -> Column:
    """Match periods starting at or after ``as_of - lookback``, with no upper bound."""
    return col(period_col) >= shift_time(timestamp_literal(as_of), -lookback)


def _epoch_ntz() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")
