"""Replay a series of polls from stored trades, with no limit on the trades per delivery.

A delivery's tape is processed as one chunk, or split into several if it is too large for a task.
Each chunk receives a per-poll prefix summary of the preceding chunks and emits its own first
signal; the earliest of these is the delivery's signal.
"""

import pickle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    last,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voltape.functions.columns import all_not_null
from voltape.kernels.polling import CONDITION_RECORD, TRADE_RECORD, PollRule, records
from voltape.kernels.scans import ScanSet
from voltape.names import DELIVERY, EXECUTED, PERIOD, RECEIVED
from voltape.operators.groups import (
    CHUNK,
    Ordering,
    apply_to_groups,
    get_shuffle_partitions,
    split_groups,
)
from voltape.operators.picking import get_first_rows
from voltape.operators.scanning import (
    SUMMARY,
    compute_prefix_summaries,
    build_summary_schema,
)
from voltape.operators.timeline import SINCE_SNAPSHOT, SnapshotSchedule
from voltape.plans.signal.strategy import INDICATORS, Strategy
from voltape.sources.schemas import BIGINT, DOUBLE, TEXT, TIME, schema_of
from voltape.workspace.scratch import materialize

CONDITION_COLUMNS = ["spot", "forecasted_delta"]
OUTCOMES_SCHEMA = schema_of(
    power_price_area=TEXT,
    datetime_begin=TIME,
    outcome=TEXT,
    closed_at=TIME,
    trade_id=BIGINT,
    n_trades=BIGINT,
    trade_exec_time=TIME,
    **dict.fromkeys([*INDICATORS, *CONDITION_COLUMNS], DOUBLE),
)

_SIGNAL_MATCH_SCHEMA = schema_of(
    poll=BIGINT,
    trade_id=BIGINT,
    executed=BIGINT,
    **dict.fromkeys([*INDICATORS, *CONDITION_COLUMNS], DOUBLE),
)
_CHUNK_KEY = [*DELIVERY, CHUNK]


def mask_unmet_conditions(strategy: Strategy) -> list[Column]:
    """Return the ``CONDITION_COLUMNS``, set to null in rows where they don't allow a signal."""
    conditions_met = strategy.opens_gate() & all_not_null("spot")
    return [when(conditions_met, col(name)).alias(name) for name in CONDITION_COLUMNS]


def find_condition_changes(
    spot: DataFrame, errors: DataFrame, strategy: Strategy
) -> DataFrame:
    """Return each delivery's masked conditions as of every ``poll`` where either timeline changes."""
    # Wrapping in structs distinguishes a value revised to null from one that wasn't revised.
    spot = spot.select(*DELIVERY, SINCE_SNAPSHOT, struct("spot").alias("price"))
    errors = errors.select(
        *DELIVERY, SINCE_SNAPSHOT, struct("forecasted_delta").alias("error")
    )
    running_window = Window.partitionBy(*DELIVERY).orderBy(SINCE_SNAPSHOT)
    states = spot.unionByName(errors, allowMissingColumns=True).withColumns(
        {
            "spot": last("price", True).over(running_window)["spot"],
            "forecasted_delta": last("error", True).over(running_window)[
                "forecasted_delta"
            ],
        }
    )
    return states.select(
        *DELIVERY, col(SINCE_SNAPSHOT).alias("poll"), *mask_unmet_conditions(strategy)
    )


def assign_first_poll(tape: DataFrame, schedule: SnapshotSchedule) -> DataFrame:
    """Add ``poll``, the first poll at which each row is visible, and drop rows that never are."""
    timing_columns = {
        "poll": schedule.missed(RECEIVED, PERIOD),
        "executed": unix_micros(EXECUTED),
    }
    return tape.withColumns(timing_columns).where(col("poll") < schedule.count)


def replay_polls(
    tape: DataFrame,
    conditions: DataFrame,
    strategy: Strategy,
    schedule: SnapshotSchedule,
) -> DataFrame:
    """Return one ``OUTCOMES_SCHEMA`` row per delivery, assuming no further rows arrive.

    ``tape`` is the output of ``assign_first_poll``. ``conditions`` holds each delivery's
    ``mask_unmet_conditions`` values, effective from each ``poll``. If a delivery's conditions are
    never met, its trades are only counted.
    """
    # A delivery's conditions change at most once per poll, which bounds the array size.
    changes_agg = collect_set(struct(*CONDITION_RECORD.names)).alias("changes")
    changes = conditions.groupBy(*DELIVERY).agg(
        changes_agg, count("spot").alias("n_open")
    )
    changes = materialize(changes.where(col("n_open") > 0).drop("n_open"))
    candidate_trades = tape.select(*DELIVERY, *TRADE_RECORD.names).join(
        changes, DELIVERY, "left_semi"
    )
    rule = PollRule(ScanSet(strategy.indicators()), strategy.threshold, schedule.count)
    first_signals = _find_first_signals(
        *_build_chunk_contexts(candidate_trades, changes, rule), rule
    )

    arrival_counts = tape.groupBy(*DELIVERY, col("poll").alias("arrival")).count()
    is_visible = isnull("poll") | (col("arrival") <= col("poll"))
    grouped = (
        arrival_counts.join(first_signals, DELIVERY, "left")
        .where(is_visible)
        .groupBy(*first_signals.columns)
    )
    return grouped.agg(F.sum("count").alias("n_trades")).select(
        *DELIVERY,
        when(isnull("poll"), "expired").otherwise("signal").alias("outcome"),
        coalesce(schedule.time_of(col("poll"), PERIOD), strategy.deadline()).alias(
            "closed_at"
        ),
        *("trade_id", "n_trades"),
        timestamp_micros("executed").alias(EXECUTED),
        *INDICATORS,
        *CONDITION_COLUMNS,
    )


def _build_chunk_contexts(
    tape: DataFrame, changes: DataFrame, rule: PollRule
) -> tuple[DataFrame, DataFrame]:
    """Return the chunked tape and each chunk's context: its conditions and any prefix summary."""

    def summarize_chunk(chunk: pa.Table) -> pa.Table:
        pickled_summary = pickle.dumps(rule.summarize(records(chunk, TRADE_RECORD)))
        return chunk.select(_CHUNK_KEY)[:1].append_column(
            SUMMARY, pa.array([pickled_summary])
        )

    execution_order = Ordering(DELIVERY, ["executed", "trade_id"])
    unsplit, chunked = split_groups(tape, execution_order, held_in_memory=True)
    single_chunks = unsplit.withColumn(CHUNK, lit(0))
    if chunked is None:
        return single_chunks, changes.withColumns(
            {CHUNK: lit(0), SUMMARY: lit(None).cast("binary")}
        )
    summaries = apply_to_groups(
        chunked, _CHUNK_KEY, summarize_chunk, build_summary_schema(chunked, _CHUNK_KEY)
    )
    prefix_summaries = compute_prefix_summaries(
        summaries, DELIVERY, rule.combine, rule.no_trades
    )
    return single_chunks.unionByName(chunked), changes.join(
        prefix_summaries, DELIVERY, "left"
    ).fillna(0, CHUNK)


def _find_first_signals(
    chunks: DataFrame, contexts: DataFrame, rule: PollRule
) -> DataFrame:
    """Return the first signal of each delivery that has one."""
    output_schema = StructType(
        [*chunks.select(*_CHUNK_KEY).schema, *_SIGNAL_MATCH_SCHEMA]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def search_chunk(chunk: pa.Table, context: pa.Table) -> pa.Table:
        prefix_summary = context[SUMMARY][0].as_py()
        changes = pa.Table.from_struct_array(context["changes"][0].values)
        trades = records(chunk, TRADE_RECORD)
        conditions = records(changes, CONDITION_RECORD)
        signal = rule.first_signal(
            trades, conditions, prefix_summary and pickle.loads(prefix_summary)
        )
        rows = [context.select(_CHUNK_KEY).to_pylist()[0] | signal] if signal else []
        return pa.Table.from_pylist(rows, arrow_schema)

    # The search is expensive relative to its input size, so Spark must not coalesce the partitions.
    n_partitions = get_shuffle_partitions(chunks.sparkSession)
    repartitioned = (
        df.repartition(n_partitions, *_CHUNK_KEY) for df in (chunks, contexts)
    )
    grouped_trades, grouped_contexts = (df.groupBy(*_CHUNK_KEY) for df in repartitioned)
    chunk_signals = grouped_trades.cogroup(grouped_contexts).applyInArrow(
        search_chunk, output_schema
    )
    return get_first_rows(chunk_signals, Ordering(DELIVERY, ["poll", CHUNK]))
