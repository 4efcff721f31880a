"""Ranges of a table along one column: measuring them, counting within them, cutting by them."""

from dataclasses import dataclass, replace
from datetime import timedelta
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    inline,
    lit,
    percentile_approx,
    struct,
    timestamp_micros,
    unix_micros,
)

from voltape.functions.times import (
    DAY,
    MAX_TIMESTAMP,
    EPOCH,
    to_micros,
    utc_date,
    floor_steps,
)
from voltape.operators.groups import Ordering
from voltape.operators.running import total, with_running_columns


@dataclass(frozen=True)
class TimeSpan:
    """A batch's size and its least and greatest time, in microseconds since the epoch."""

    n_rows: int
    first: int | None
    last: int | None
    has_nulls: bool

    def covers(self, time: str) -> Column:
        """True for times within the span, ends included, and for null if the batch had one."""
        return self._between(time, *self._bounds())

    def covers_date(self, date: str) -> Column:
        """``covers`` for the UTC dates of those times."""
        return self._between(date, *map(utc_date, self._bounds()))

    def moved(self, first_by: timedelta, last_by: timedelta) -> Self:
        """The span with each end shifted in time."""
        if self.first is None:
            return self
        return replace(
            self,
            first=self.first + to_micros(first_by),
            last=self.last + to_micros(last_by),
        )

    def onward(self) -> Self:
        """The span from the same first time, without an end."""
        return replace(self, last=to_micros(MAX_TIMESTAMP - EPOCH))

    def _bounds(self) -> list[Column]:
        return [
            timestamp_micros(lit(end).cast("bigint")) for end in (self.first, self.last)
        ]

    def _between(self, name: str, low: Column, high: Column) -> Column:
        inside = col(name).between(low, high)
        return inside | col(name).isNull() if self.has_nulls else inside


def compute_time_span(rows: DataFrame, time: str) -> TimeSpan:
    """Measure the rows now."""
    return TimeSpan(*rows.agg(*time_span_aggregates(time)).first())


def time_span_aggregates(time: str) -> list[Column]:
    """Aggregates: the fields of a ``TimeSpan``."""
    at, n_rows = unix_micros(time), F.count("*")
    return [n_rows, F.min(at), F.max(at), F.count(at) < n_rows]


def count_in_ranges(
    ranges: DataFrame, first: str, last: str, rows: DataFrame, time: str
) -> DataFrame:
    """For each distinct (``first``, ``last``), ``n_in_range``: the rows from one to the other.

    Ranges and rows aren't paired. On each day that a range touches, its count is the difference
    of the day's running count at its two ends.
    """

    def day(name: str) -> Column:
        return floor_steps(unix_micros(name), DAY)

    def end(name: str, sign: int) -> Column:
        return struct(col(name).alias("_time"), lit(sign).alias("_sign"))

    counts = (
        rows.filter(col(time).isNotNull())
        .groupBy(day(time).alias("_day"), col(time).alias("_time"))
        .agg(F.count("*").alias("_count"), lit(0).alias("_sign"))
    )
    # Only days with rows are visited, or a placeholder year would make a range of millions.
    days = lit(counts.agg(collect_set("_day")).first()[0]).cast("array<bigint>")
    touched = F.filter(days, lambda each: each.between(day(first), day(last)))
    ends = (
        ranges.select(first, last)
        .distinct()
        .withColumn("_day", explode(touched))
        .select("*", inline(array(end(first, -1), end(last, 1))))
    )
    counted = with_running_columns(
        ends.unionByName(counts, allowMissingColumns=True),
        Ordering(["_day"], ["_time", "_sign"]),
        {"_so_far": total("_count")},
    )
    return (
        counted.filter(col("_sign") != 0)
        .groupBy(first, last)
        .agg(F.sum(col("_sign") * col("_so_far")).alias("n_in_range"))
    )


def split_into_batches(
    rows: DataFrame, position: Column, count: int
) -> list[DataFrame]:
    """All the rows as ``count`` parts of similar size, by ascending whole-number ``position``.

    Rows of equal position stay together, and those without one come last.
    """
    if count == 1:
        return [rows]
    levels = [nth / count for nth in range(1, count)]
    cuts = rows.agg(percentile_approx(position, levels, 100)).first()[0] or [0] * len(
        levels
    )
    middle = (
        rows.filter((position > low) & (position <= high))
        for low, high in pairwise(cuts)
    )
    last = rows.filter((position > cuts[-1]) | position.isNull())
    return [rows.filter(position <= cuts[0]), *middle, last]
