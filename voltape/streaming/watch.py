"""Live signal monitoring: poll each open delivery until it signals or reaches its deadline.

Polls use the feeds' event time, not processing time. A poll runs once the feed clock has passed
it and sees exactly the rows timestamped up to the poll time, so results are independent of batch
boundaries and restarts.

A streaming query writes each incoming tape row exactly once, partitioned by delivery date. This
stored tape is the watcher's state. Each run polls the deliveries that are still open, splitting
large ones into chunks and processing small ones whole. Expired deliveries are never read again.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit, timestamp_micros

from voltape.functions.times import (
    EPOCH,
    timestamp_literal,
    to_micros,
    shift_time,
    utc_date,
)
from voltape.kernels.polling import TRADE_RECORD
from voltape.names import DELIVERY, PERIOD
from voltape.operators.spans import TimeSpan, compute_time_span
from voltape.plans.signal.poll_replay import (
    OUTCOMES_SCHEMA,
    assign_first_poll,
    replay_polls,
)
from voltape.plans.signal.strategy import DEFAULT_STRATEGY, Strategy
from voltape.plans.signal.tape import select_tape
from voltape.sources.store import DATE, AppendTable
from voltape.streaming.feeds import Feed, unread
from voltape.streaming.sinks import run_available_now
from voltape.workspace.files import Folder

_PROGRESS_FILE = "progress.json"


@dataclass(frozen=True)
class TradeWatcher:
    """A restartable signal monitor for a trade feed.

    Attributes:
        watched: The contracts to monitor, with their deliveries.
        folder: The directory for the checkpoint, the stored tape and the outcomes.
    """

    trades: Feed
    watched: DataFrame
    folder: str
    strategy: Strategy = DEFAULT_STRATEGY

    @property
    def outcomes(self) -> AppendTable:
        """The outcomes table: one row per closed delivery with a trade visible to any poll."""
        return AppendTable(
            self.watched.sparkSession,
            f"{self.folder}/outcomes",
            OUTCOMES_SCHEMA,
            PERIOD,
        )

    def advance(
        self,
        watermark: datetime | None,
        get_conditions: Callable[[TimeSpan], DataFrame],
    ) -> AppendTable:
        """Run all polls before ``watermark`` and return the ``outcomes`` table.

        The feeds must be complete up to ``watermark``. For the deliveries in a time span,
        ``get_conditions`` returns the ``mask_unmet_conditions`` values effective from each ``poll``.
        """
        folder = Folder(self.watched.sparkSession, self.folder)
        last_watermark_micros = folder.read_note(_PROGRESS_FILE).get("settled")
        if watermark is None or to_micros(watermark - EPOCH) == last_watermark_micros:
            return self.outcomes
        polls = self.strategy.polls()
        outcomes = self.outcomes
        is_visible = polls.time_of(col("poll"), PERIOD) < timestamp_literal(watermark)
        tape_df = self._filed_tape().filter(
            is_visible & self._is_open_at(last_watermark_micros)
        )
        span = compute_time_span(tape_df, PERIOD)
        if span.n_rows:
            pending_df = tape_df.join(outcomes.read(span), DELIVERY, "left_anti")
            results_df = replay_polls(
                pending_df, get_conditions(span), self.strategy, polls
            )
            decided_at = least("closed_at", polls.time_of(polls.count - 1, PERIOD))
            outcomes.append(
                results_df.filter(decided_at < timestamp_literal(watermark))
            )
        folder.write_note(_PROGRESS_FILE, {"settled": to_micros(watermark - EPOCH)})
        return outcomes

    def _filed_tape(self) -> DataFrame:
        tape_dir = f"{self.folder}/tape"
        watched_df = self.watched.select("contract_id", *DELIVERY)
        with unread([self.trades], tape_dir) as [feed]:
            tape_df = select_tape(
                feed.stream(in_portions=True), watched_df, self.strategy
            )
            records_df = assign_first_poll(tape_df, self.strategy.polls()).select(
                *DELIVERY, *TRADE_RECORD.names
            )
            return run_available_now(records_df, tape_dir, {DATE: utc_date(PERIOD)})

    def _is_open_at(self, watermark_micros: int | None) -> Column:
        """Return a predicate for deliveries whose last poll is at or after the watermark."""
        if watermark_micros is None:
            return lit(True)
        polls = self.strategy.polls()
        last_poll_lead = polls.lead - (polls.count - 1) * polls.step
        earliest_period = shift_time(
            timestamp_micros(lit(watermark_micros)), last_poll_lead
        )
        return (col(DATE) >= utc_date(earliest_period)) & (
            col(PERIOD) >= earliest_period
        )
