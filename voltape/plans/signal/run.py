"""Run the live signal: poll the target hour until each area signals or the deadline passes."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from voltape.catalog import job
from voltape.functions.times import EPOCH, HOUR, timestamp_literal
from voltape.names import AREA, DELIVERY
from voltape.operators.timeline import SnapshotSchedule
from voltape.plans.load.as_known import compute_error_within_lookback
from voltape.plans.load.error import map_grids_to_areas, union_load_revisions
from voltape.plans.signal.poll import DEFAULT_LOOKBACK, DEFAULT_START, filter_to_hour
from voltape.plans.signal.poll_replay import (
    find_condition_changes,
    assign_first_poll,
    replay_polls,
)
from voltape.plans.signal.publish import SIGNAL_TYPES, publish_signals
from voltape.plans.signal.strategy import DEFAULT_STRATEGY, Strategy
from voltape.plans.signal.tape import select_target_contracts, build_target_tape
from voltape.plans.spot.hourly import select_spot_revisions, build_spot_timeline
from voltape.sources.schemas import BIGINT, DOUBLE, TEXT, TIME, schema_of
from voltape.sources.store import Table, create_scratch_table
from voltape.sources.tables import MarketTables
from voltape.warehouse.dimensions import Dimensions, key_column
from voltape.warehouse.loader import create_working_copy
from voltape.workspace.scratch import materialize, scratch_scope

CLOSINGS_SCHEMA = schema_of(
    power_price_area=TEXT,
    datetime_begin=TIME,
    outcome=TEXT,
    closed_at=TIME,
    trade_id=BIGINT,
    limit_price=DOUBLE,
    n_appended=BIGINT,
)

log = logging.getLogger(__name__)


def wait_until(moment: datetime) -> datetime:
    """Sleep until ``moment`` if it is in the future, then return the current time."""
    time.sleep(max((moment - datetime.now(UTC)).total_seconds(), 0))
    return max(moment, datetime.now(UTC))


@dataclass(frozen=True)
class Run:
    """A run that polls every ``poll_pause`` from ``started_at`` until just before the deadline.

    Each poll reads the rows that had arrived as of its poll time, for periods no more than
    ``lookback`` before that time.
    """

    started_at: datetime
    lookback: timedelta = DEFAULT_LOOKBACK
    strategy: Strategy = DEFAULT_STRATEGY

    @property
    def target(self) -> datetime:
        """The latest delivery hour whose trading window has opened by ``started_at``."""
        return EPOCH + (self.started_at - EPOCH + self.strategy.opens) // HOUR * HOUR

    @property
    def n_polls(self) -> int:
        deadline = self.target - self.strategy.closes
        return -((self.time_of(0) - deadline) // self.strategy.poll_pause)

    def time_of(self, poll: int) -> datetime:
        return self.started_at.astimezone(UTC) + poll * self.strategy.poll_pause

    def outcomes(self, market: MarketTables, poll_range: range) -> DataFrame:
        """Return the outcome for each area with trades, as if only the given polls were run."""
        strategy = self.strategy
        target = timestamp_literal(self.target)
        schedule = SnapshotSchedule(
            self.target - self.time_of(poll_range.start),
            strategy.poll_pause,
            len(poll_range),
        )
        spot_revisions = select_spot_revisions(
            filter_to_hour(market.day_ahead, target), strategy.spot_series
        )
        load_revisions = union_load_revisions(
            market.load_forecast, market.load_actual, strategy.load_series
        )
        errors = compute_error_within_lookback(
            load_revisions, target, schedule, self.lookback
        )
        conditions = find_condition_changes(
            build_spot_timeline(spot_revisions, schedule),
            map_grids_to_areas(errors, market.dim_power_price_area),
            strategy,
        )
        tape = build_target_tape(market.trades, market.contract_info, target, strategy)
        return replay_polls(
            assign_first_poll(tape, schedule), conditions, strategy, schedule
        )

    def watch(
        self,
        spark: SparkSession,
        read_market: Callable[[], MarketTables],
        facts: Table,
        dimensions: Dimensions,
        wait: Callable[[datetime], datetime] = wait_until,
    ) -> DataFrame:
        """Run the polls, publish each area's first signal immediately and return the outcomes.

        The market data is re-read on every iteration. All polls due by then are evaluated in one
        job, so past polls are replayed without waiting and a slow poll doesn't delay later ones. A
        failed poll is logged as an error and skipped; only a failure of the last poll is raised.
        The result follows ``CLOSINGS_SCHEMA``.
        """
        closings = create_scratch_table(spark, "closings", CLOSINGS_SCHEMA)
        next_poll = 0
        is_done = False
        while next_poll < self.n_polls and not is_done:
            elapsed = wait(self.time_of(next_poll)) - self.time_of(0)
            due_polls = range(
                next_poll, min(elapsed // self.strategy.poll_pause + 1, self.n_polls)
            )
            with scratch_scope():
                try:
                    new_closings, is_done = self._newly_closed(
                        read_market(), due_polls, closings.read()
                    )
                except Exception:
                    log.exception("the poll at %s failed", self.time_of(next_poll))
                    if (next_poll := next_poll + 1) == self.n_polls:
                        raise
                    continue
                if not new_closings.isEmpty():
                    closings.append(self._published(new_closings, facts, dimensions))
            next_poll = due_polls.stop
        return closings.read()

    def _newly_closed(
        self, market: MarketTables, due_polls: range, already_closed: DataFrame
    ) -> tuple[DataFrame, bool]:
        """Return the outcomes these polls finalize, and whether all listed areas are now closed."""
        new_outcomes = self.outcomes(market, due_polls).join(
            already_closed, DELIVERY, "left_anti"
        )
        if due_polls.stop == self.n_polls:
            return materialize(new_outcomes), True
        signals = materialize(new_outcomes.filter(col("outcome") == "signal"))
        contracts = select_target_contracts(
            market.contract_info, timestamp_literal(self.target), self.strategy
        )
        pending = contracts.join(already_closed, DELIVERY, "left_anti").join(
            signals, DELIVERY, "left_anti"
        )
        return signals, not signals.isEmpty() and pending.isEmpty()

    def _published(
        self, new_closings: DataFrame, facts: Table, dimensions: Dimensions
    ) -> DataFrame:
        is_signal = col("outcome") == "signal"
        area_key = key_column(AREA)
        report = publish_signals(
            new_closings.filter(is_signal), facts, dimensions, self.strategy
        )
        resolved = dimensions.resolve(new_closings.withColumn(area_key, col(AREA)))
        # Facts with an unresolved area key never match stored facts, so they are all appended.
        n_unresolved_facts = when(is_signal & isnull(area_key), len(SIGNAL_TYPES))
        return resolved.join(
            report.rows.groupBy(area_key).count(), area_key, "left"
        ).withColumns(
            {
                "limit_price": self.strategy.limit_price(),
                "n_appended": coalesce("count", n_unresolved_facts, lit(0)),
            }
        )


@job
def run_signal_watch(
    spark: SparkSession,
    data_dir: str,
    started_at: datetime = DEFAULT_START,
    lookback: timedelta = DEFAULT_LOOKBACK,
    strategy: Strategy = DEFAULT_STRATEGY,
) -> DataFrame:
    """Poll one target hour until its deadline, storing signals in a copy of the signal fact table."""
    facts = create_working_copy(spark, data_dir, "fact_signal")
    run = Run(started_at, lookback, strategy)
    dimensions = Dimensions.read(spark, data_dir)
    return run.watch(
        spark, lambda: MarketTables.read(spark, data_dir), facts, dimensions
    )
