"""File-based streaming sources (feeds), and replay of historical tables through them."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from typing import Self, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, unix_micros, when

from voltape.functions.columns import all_not_null
from voltape.functions.times import MAX_TIMESTAMP, EPOCH, from_micros, timestamp_literal
from voltape.names import INSERTED, RECEIVED
from voltape.operators.spans import split_into_batches
from voltape.sources.schemas import SCHEMAS
from voltape.sources.store import AppendTable
from voltape.sources.tables import read_table
from voltape.workspace.files import Folder
from voltape.workspace.scratch import create_scratch_folder

Result = TypeVar("Result")

# Each feed's arrival timestamp column, used as its event time. Flow batches arrive in ID order.
EVENT_TIME_COLUMNS = {
    "trades": RECEIVED,
    "day_ahead": INSERTED,
    "load_forecast": INSERTED,
    "load_actual": INSERTED,
    "flow_batches": None,
}
END_OF_FEED = MAX_TIMESTAMP
# How far a load's rows may lag behind the maximum event time of earlier loads.
EVENT_TIME_TOLERANCE = timedelta(seconds=1)
WATERMARK_DELAY = f"{EVENT_TIME_TOLERANCE.seconds} seconds"
MAX_FILES_PER_BATCH = 1_000

_BOOKMARK_FILE = "bookmark.json"


@dataclass(frozen=True)
class Feed:
    """A streaming source whose rows arrive in atomic loads, ordered by event time.

    A data row always has a non-null first column. A row with only the event time (``clock``) is a
    heartbeat: it signals that all earlier rows have arrived, so event time advances on idle feeds.
    Streams read from the feed resume after its first ``n_read`` loads.
    """

    table: AppendTable
    clock: str | None
    n_read: int = 0

    @classmethod
    def of(cls, spark: SparkSession, folder: str, table_name: str) -> Self:
        """Return the feed for an input table, stored in a subdirectory named after the table."""
        return cls(
            AppendTable(spark, f"{folder}/{table_name}", SCHEMAS[table_name]),
            EVENT_TIME_COLUMNS[table_name],
        )

    def publish(self, df: DataFrame, heartbeat: datetime | None = None) -> None:
        """Append rows to the feed, optionally with a heartbeat in the same load."""
        self.table.append(
            df if heartbeat is None else df.unionByName(self._beat(heartbeat))
        )

    def heartbeat(self, event_time: datetime) -> None:
        """Advance event time. ``END_OF_FEED`` closes the feed and finalizes all pending results."""
        self.table.append(self._beat(event_time))

    def has_news(self) -> bool:
        return self.table.last_load() > self.n_read

    def stream(self, in_portions: bool = False) -> DataFrame:
        """Return a stream of the data rows, excluding heartbeats.

        With ``in_portions``, a backlog is processed in several micro-batches. A load may then be
        split across them, so use this only for jobs without a watermark.
        """
        options = {"maxFilesPerTrigger": MAX_FILES_PER_BATCH} if in_portions else {}
        return self._read_stream(**options).filter(self._is_real())

    def clock_stream(self) -> DataFrame:
        """Return a stream of the arrival times of all data rows and heartbeats."""
        return self._read_stream().select(self.clock).dropna()

    def arrived(self) -> DataFrame:
        """Return the data rows received so far as a batch DataFrame."""
        return self.table.read().filter(self._is_real())

    def on_the_clock(self, events_df: DataFrame) -> DataFrame:
        """Watermark a stream derived from this feed, using the event times of all the feed's rows."""
        payload_columns = [name for name in events_df.columns if name != self.clock]
        packed_df = events_df.select(
            self.clock, struct(*payload_columns).alias("event")
        )
        combined_df = clamp_after_epoch(
            packed_df.unionByName(self.clock_stream(), True), self.clock
        )
        # Spark pushes filters below the watermark unless they depend on event time. Unpacking this
        # way makes every column depend on it, so no later filter drops timestamp-only rows too early.
        return (
            combined_df.withWatermark(self.clock, WATERMARK_DELAY)
            .withColumn("event", when(all_not_null(self.clock), col("event")))
            .filter(all_not_null("event"))
            .select(self.clock, "event.*")
        )

    def _is_real(self) -> Column:
        return all_not_null(self.table.schema.names[0])

    def _read_stream(self, **options: object) -> DataFrame:
        # Keep the last processed load in the glob, since Spark requires at least one matching path.
        load_ids = range(self.n_read, self.table.last_load() + 1)
        path = self.table.path_of(load_ids) if self.n_read else self.table.path
        reader = self.table.spark.readStream.schema(self.table.schema).options(
            **options
        )
        return reader.parquet(path, recursiveFileLookup=True)

    def _beat(self, event_time: datetime) -> DataFrame:
        values = {name: lit(None) for name in self.table.schema.names} | {
            self.clock: timestamp_literal(event_time)
        }
        return self.table.spark.range(0, 1, 1, 1).select(
            *(v.alias(k) for k, v in values.items())
        )


def clamp_after_epoch(events_df: DataFrame, time_column: str) -> DataFrame:
    """Clamp placeholder timestamps to just after the epoch, or the initial watermark drops them."""
    is_placeholder = col(time_column) <= timestamp_literal(EPOCH)
    min_timestamp = timestamp_literal(EPOCH + timedelta.resolution)
    return events_df.withColumn(
        time_column, when(is_placeholder, min_timestamp).otherwise(col(time_column))
    )


def get_common_watermark(feeds: Sequence[Feed]) -> datetime | None:
    """Return the time before which all feeds are complete, or None if any has no event time yet."""
    max_event_times = [feed.table.greatest(feed.clock) for feed in feeds]
    return None if None in max_event_times else from_micros(min(max_event_times))


@contextmanager
def unread(feeds: Sequence[Feed], folder: str) -> Iterator[list[Feed]]:
    """Yield feeds that resume from the bookmark in ``folder``, and update the bookmark on success.

    Without it, Spark would list every historical load each time a stream starts. The bookmark
    only reduces file listing; the stream's checkpoint still determines which files are new.
    """
    bookmark_dir = Folder(feeds[0].table.spark, folder)
    processed_load_ids = bookmark_dir.read_note(_BOOKMARK_FILE)
    latest_load_ids = {feed.table.name: feed.table.last_load() for feed in feeds}
    yield [
        replace(feed, n_read=processed_load_ids.get(feed.table.name, 0))
        for feed in feeds
    ]
    bookmark_dir.write_note(_BOOKMARK_FILE, latest_load_ids)


def replay(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    run_job: Callable[..., Result],
    n_loads: int,
) -> Result:
    """Replay historical tables through a streaming job in arrival order; return its last result.

    Each table is published in ``n_loads`` loads, the last of which closes its feed. After each
    round of loads, ``run_job`` is called with the feeds and a working directory.
    """
    folder = create_scratch_folder(spark, "replay")
    feeds = [Feed.of(spark, f"{folder}/feeds", name) for name in table_names]
    batches_per_feed = []
    for name, feed in zip(table_names, feeds, strict=True):
        df = read_table(spark, data_dir, name)
        arrival_order = unix_micros(feed.clock) if feed.clock else col(df.columns[0])
        batches_per_feed.append(split_into_batches(df, arrival_order, n_loads))
    for batch_index in range(n_loads):
        for feed, batches in zip(feeds, batches_per_feed, strict=True):
            should_close = feed.clock is not None and batch_index == n_loads - 1
            feed.publish(
                batches[batch_index], heartbeat=END_OF_FEED if should_close else None
            )
        result = run_job(*feeds, f"{folder}/job")
    return result
