"""Point-in-time tracking of revised values across a schedule of snapshots."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from voltape.functions.times import HOUR, to_micros, floor_steps

SINCE_SNAPSHOT = "since_look"
UNTIL_SNAPSHOT = "until_look"
OPEN_ENDED = 2**62


@dataclass(frozen=True)
class SnapshotSchedule:
    """A schedule of ``count`` snapshots, ``step`` apart, starting ``lead`` before each delivery.

    A snapshot includes rows timestamped at or before it. If the step divides an hour, all
    deliveries starting on the hour share one time grid, which gives each snapshot a global index.
    """

    lead: timedelta
    step: timedelta = HOUR
    count: int = 1

    def __post_init__(self):
        if self.count < 1 or self.step <= timedelta(0):
            raise ValueError("there must be at least one look, and a positive step")

    def first_at(self, delivery: Column | str) -> Column:
        """Return the global index of a delivery's first snapshot."""
        if HOUR % self.step:
            raise ValueError(
                "to follow many deliveries at once, the step must divide an hour"
            )
        return floor_steps(unix_micros(delivery), self.step)

    def first_to_see(self, timestamp: Column | str) -> Column:
        """Return the global index of the first snapshot at or after ``timestamp``."""
        return -floor_steps(-unix_micros(timestamp) - to_micros(self.lead), self.step)

    def missed(self, timestamp: Column | str, delivery: Column | str) -> Column:
        """Count a delivery's snapshots that precede ``timestamp``; at least ``count`` if all do."""
        micros_to_first_snapshot = (
            unix_micros(delivery) - to_micros(self.lead) - unix_micros(timestamp)
        )
        return greatest(-floor_steps(micros_to_first_snapshot, self.step), lit(0))

    def time_of(self, index: Column | int, delivery: Column | str) -> Column:
        """Return the timestamp of a delivery's snapshot at ``index``, where 0 is its first."""
        first_snapshot_micros = unix_micros(delivery) - to_micros(self.lead)
        return timestamp_micros(
            first_snapshot_micros + lit(index).cast("bigint") * to_micros(self.step)
        )


def with_valid_until(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``UNTIL_SNAPSHOT``, the snapshot at which the key's next version becomes effective.

    A key has at most one version per snapshot, which bounds the window partition size.
    """
    version_window = Window.partitionBy(*keys).orderBy(SINCE_SNAPSHOT)
    return versions.withColumn(
        UNTIL_SNAPSHOT, F.lead(SINCE_SNAPSHOT, default=OPEN_ENDED).over(version_window)
    )


def expand_to_change_points(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each version into one row per group change point within its validity interval.

    Grouping the result by the keys and ``SINCE_SNAPSHOT`` then gives each group's state over time.
    """
    change_points = collect_set(SINCE_SNAPSHOT).over(Window.partitionBy(*keys))
    valid_snapshots = F.filter(
        "_changes",
        lambda snapshot: (snapshot >= col(SINCE_SNAPSHOT))
        & (snapshot < col(UNTIL_SNAPSHOT)),
    )
    exploded = versions.withColumn("_changes", change_points).withColumn(
        SINCE_SNAPSHOT, explode(valid_snapshots)
    )
    return exploded.drop("_changes", UNTIL_SNAPSHOT)
