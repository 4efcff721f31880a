"""Streaming feed monitors that need little state: trade bars, forecast scores and arrival gaps."""

from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    col,
    explode,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from voltape.catalog import job
from voltape.functions.columns import all_not_null
from voltape.functions.forecasts import percent_error
from voltape.functions.times import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    SECOND,
    micros_to_interval,
    floor_time,
    timestamp_literal,
    to_micros,
    micros_between,
    shift_time,
    utc_date,
    floor_steps,
)
from voltape.names import AREA, EXECUTED, GRID, INSERTED, PERIOD, RECEIVED, VALUE
from voltape.operators.groups import (
    find_skewed_groups,
    repartition_by_row_count,
    join_groups,
)
from voltape.plans.load.error import SIDES
from voltape.plans.load.series import SERIES_PERIOD_KEY, clean_revisions
from voltape.plans.market.bars import bar_aggregates, build_time_bars
from voltape.plans.market.validation import TRADE_FACT_COLUMNS, filter_complete_trades
from voltape.sources.store import DATE, AppendTable
from voltape.sources.tables import read_table
from voltape.streaming.feeds import (
    EVENT_TIME_TOLERANCE,
    END_OF_FEED,
    Feed,
    get_common_watermark,
    replay,
    unread,
)
from voltape.streaming.sinks import ROCKSDB_STATE_SETTINGS, run_available_now
from voltape.workspace.files import session_settings

SCORING_SALT_BUCKETS = 3

_SERIES_COLUMNS = [name for name in SERIES_PERIOD_KEY if name != PERIOD]


def split_by_lateness(
    trades: Feed, length: timedelta, wait: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Return two streams: trades received before their bar closed, and deduplicated late trades."""
    complete_df = filter_complete_trades(trades.stream()).withColumn(
        "bar_start", floor_time(EXECUTED, length)
    )
    micros_to_close = micros_between(RECEIVED, shift_time("bar_start", length + wait))
    late_df = trades.on_the_clock(complete_df.where(micros_to_close <= 0))
    on_time_df = complete_df.where(micros_to_close > 0).select(*TRADE_FACT_COLUMNS)
    return on_time_df, late_df.dropDuplicates(["trade_id", RECEIVED])


def publish_bars(
    trades: Feed,
    folder: str,
    length: timedelta = timedelta(minutes=5),
    wait: timedelta = timedelta(minutes=10),
) -> tuple[DataFrame, DataFrame]:
    """Write each bar once, ``wait`` after it ends; return all bars and late trades so far.

    Bars are bucketed by execution time but closed by arrival time. On-time trades are staged on
    disk, partitioned by date, so a backlog of any size can be buffered. Each run appends, in one
    load, the bars closed since the last stored bar. Later runs do not reprocess their trades.
    """
    spark = trades.table.spark
    # Read the watermark before running the streams so it cannot be ahead of the ingested data.
    watermark = get_common_watermark([trades])
    with (
        session_settings(spark, ROCKSDB_STATE_SETTINGS),
        unread([trades], f"{folder}/bar_trades") as [feed],
    ):
        on_time_stream, late_stream = split_by_lateness(feed, length, wait)
        staged_df = run_available_now(
            on_time_stream, f"{folder}/bar_trades", {DATE: utc_date(EXECUTED)}
        )
        late_df = run_available_now(late_stream, f"{folder}/late_trades")

    bars_table = AppendTable(
        spark,
        f"{folder}/closed_bars",
        build_time_bars(staged_df.limit(0), length).schema,
    )
    if (last_bar_start := bars_table.greatest("bar_start")) is not None:
        start_time = timestamp_micros(lit(last_bar_start + to_micros(length)))
        staged_df = staged_df.where(
            (col(DATE) >= utc_date(start_time)) & (col(EXECUTED) >= start_time)
        )
    if watermark is not None:
        if watermark != END_OF_FEED:
            end_time = floor_time(
                shift_time(timestamp_literal(watermark), -wait - EVENT_TIME_TOLERANCE),
                length,
            )
            staged_df = staged_df.where(
                (col(DATE) <= utc_date(end_time)) & (col(EXECUTED) < end_time)
            )
        bars_table.append(
            _aggregate_complete_rows_to_bars(staged_df.drop(DATE), length)
        )
    return bars_table.read(), late_df


def stream_forecast_scores(
    forecast: Feed,
    actual: Feed,
    n_parts: int = SCORING_SALT_BUCKETS,
    max_wait: timedelta = 48 * HOUR,
) -> DataFrame:
    """Score each forecast against every actual for its period that follows within ``max_wait``.

    Skewed periods are not known in advance, so all are salted. Each side's revisions are hashed
    into ``n_parts`` buckets, and every forecast/actual bucket pair gets its own join key. This
    multiplies the state size by ``n_parts``, which must not change once a job has started.

    Revisions are bundled by day before the join, so a backlog creates far fewer state entries
    than it has rows. A bundle is evicted one day after the last of its rows could match.
    """

    def prepare_join_side(feed: Feed, side: str) -> DataFrame:
        bundles_df = _group_revisions(
            clean_revisions(feed.stream()).where(all_not_null(INSERTED, VALUE)), n_parts
        )
        all_salts = explode(lit(list(range(n_parts))))
        for salt_side in SIDES:
            bundles_df = bundles_df.withColumn(
                f"{salt_side}_part", col("part") if salt_side == side else all_salts
            )
        join_key = struct(
            *_SERIES_COLUMNS, "day", "forecast_part", "actual_part"
        ).alias("periods")
        return feed.on_the_clock(
            bundles_df.select(join_key, INSERTED, "revisions")
        ).alias(side)

    forecast_df = prepare_join_side(forecast, "forecast")
    actual_df = prepare_join_side(actual, "actual")
    forecast_time = col(f"forecast.{INSERTED}")
    actual_time = col(f"actual.{INSERTED}")
    # Row timestamps determine the matches. This wider bound on bundle times lets Spark evict state.
    within_join_window = actual_time.between(
        *(
            forecast_time + micros_to_interval(lit(to_micros(bound)))
            for bound in (-DAY, max_wait + DAY)
        )
    )
    keys_match = col("forecast.periods") == col("actual.periods")
    pairs_df = (
        forecast_df.join(actual_df, keys_match & within_join_window)
        .select(
            f"forecast.periods.{GRID}", *(col(f"{s}.revisions").alias(s) for s in SIDES)
        )
        .withColumn("forecast", explode("forecast"))
        .withColumn("actual", explode("actual"))
    )
    same_period = col("forecast.period") == col("actual.period")
    within_max_wait = (col("actual.stamp") - col("forecast.stamp")).between(
        0, to_micros(max_wait)
    )
    forecast_value = col(f"forecast.{VALUE}")
    actual_value = col(f"actual.{VALUE}")
    return pairs_df.where(same_period & within_max_wait).select(
        col("forecast.revision_id").alias("forecast_revision_id"),
        col("actual.revision_id").alias("actual_revision_id"),
        GRID,
        timestamp_micros("forecast.period").alias(PERIOD),
        (forecast_value - actual_value).alias("error_mw"),
        percent_error(forecast_value, actual_value).alias("pct_delta"),
    )


def publish_scores(
    forecast: Feed, actual: Feed, folder: str, n_parts: int = SCORING_SALT_BUCKETS
) -> DataFrame:
    """Write the output of ``stream_forecast_scores`` and return all scores so far."""
    with (
        session_settings(forecast.table.spark, ROCKSDB_STATE_SETTINGS),
        unread([forecast, actual], f"{folder}/scores") as feeds,
    ):
        return run_available_now(
            stream_forecast_scores(*feeds, n_parts), f"{folder}/scores"
        )


def stream_arrival_gaps(
    trades: DataFrame, contracts: DataFrame, gap_threshold: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Detect gaps between trade arrivals per area, emitting each when the next arrival ends it.

    A reported gap exceeds ``gap_threshold`` and cannot fit in a slot of that length, so each task
    sends only a slot's first and last arrival downstream. The state is one timestamp per area.
    """
    threshold_micros = to_micros(gap_threshold)

    def detect_gaps(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        slot_bounds = [
            pdf[["earliest", "latest"]].to_numpy().ravel() for pdf in batches
        ]
        times = np.unique(np.concatenate(slot_bounds))
        if state.exists:
            times = np.concatenate([state.get, times[times > state.get[0]]])
        state.update((int(times[-1]),))
        is_gap = np.diff(times) > threshold_micros
        yield pd.DataFrame(
            {AREA: key[0], "began": times[:-1][is_gap], "ended": times[1:][is_gap]}
        )

    areas_df = contracts.where(all_not_null(AREA)).select("contract_id", AREA)
    arrival_micros = unix_micros(RECEIVED)
    slot = floor_steps(arrival_micros, gap_threshold).alias("slot")
    arrivals_df = trades.select(
        "contract_id",
        slot,
        arrival_micros.alias("earliest"),
        arrival_micros.alias("latest"),
    )
    return (
        _get_slot_bounds(
            _get_slot_bounds(arrivals_df, "contract_id").join(areas_df, "contract_id"),
            AREA,
        )
        .groupBy(AREA)
        .applyInPandasWithState(
            detect_gaps,
            f"{AREA} string, began bigint, ended bigint",
            "last_arrival bigint",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .select(
            AREA,
            timestamp_micros("began").alias("silent_from"),
            timestamp_micros("ended").alias("silent_until"),
            ((col("ended") - col("began")) / to_micros(SECOND)).alias("silent_seconds"),
        )
    )


def publish_silences(trades: Feed, folder: str, contracts: DataFrame) -> DataFrame:
    """Write the output of ``stream_arrival_gaps`` and return all gaps so far."""
    with unread([trades], f"{folder}/silences") as [feed]:
        return run_available_now(
            stream_arrival_gaps(feed.stream(), contracts), f"{folder}/silences"
        )


@job
def stream_trade_bars(
    spark: SparkSession, data_dir: str, n_loads: int = 2
) -> DataFrame:
    """Replay the trade feed into five-minute bars, each closed ten minutes after it ends."""
    bars_df, _ = replay(spark, data_dir, ["trades"], publish_bars, n_loads)
    return bars_df


@job
def stream_forecast_scoring(
    spark: SparkSession, data_dir: str, n_loads: int = 2
) -> DataFrame:
    """Replay both grid load feeds, scoring forecasts as their meter readings arrive."""
    return replay(
        spark, data_dir, ["load_forecast", "load_actual"], publish_scores, n_loads
    )


@job
def stream_feed_silences(
    spark: SparkSession, data_dir: str, n_loads: int = 2
) -> DataFrame:
    """Replay the trade feed, reporting each area's arrival gaps of over fifteen minutes."""
    run_job = partial(
        publish_silences, contracts=read_table(spark, data_dir, "contract_info")
    )
    return replay(spark, data_dir, ["trades"], run_job, n_loads)


def _aggregate_complete_rows_to_bars(trades: DataFrame, length: timedelta) -> DataFrame:
    """Aggregate complete trades into bars, using a second shuffle only to spread skewed contracts."""
    contract_key = ["contract_id"]
    bar_key = ["contract_id", "bar_start"]
    skewed_groups = find_skewed_groups(trades, contract_key)
    non_skewed_df = (
        join_groups(trades, skewed_groups.keys, contract_key, "left_anti")
        if skewed_groups
        else trades
    )
    bucketed_df = non_skewed_df.withColumn("bar_start", floor_time(EXECUTED, length))
    deduplicated_df = repartition_by_row_count(
        bucketed_df, bar_key, trades.count()
    ).distinct()
    bars_df = deduplicated_df.groupBy(*bar_key).agg(*bar_aggregates())
    if skewed_groups is None:
        return bars_df
    skewed_df = join_groups(trades, skewed_groups.keys, contract_key, "left_semi")
    return bars_df.unionByName(build_time_bars(skewed_df, length))


def _group_revisions(revisions_df: DataFrame, n_parts: int) -> DataFrame:
    """Collect a micro-batch's revisions into arrays by series, ``day``, salt and arrival day.

    Each array is timestamped with its latest arrival and is never longer than an Arrow batch.
    """
    period_micros = unix_micros(PERIOD)
    inserted_micros = unix_micros(INSERTED)
    keys = [*_SERIES_COLUMNS, "day", "part", "arrival"]
    fields = ["revision_id", "period", "stamp", VALUE]
    keyed_df = revisions_df.select(
        *(*_SERIES_COLUMNS, "revision_id", VALUE),
        period_micros.alias("period"),
        inserted_micros.alias("stamp"),
        floor_steps(period_micros, 7 * DAY).alias("week"),
        floor_steps(period_micros, DAY).alias("day"),
        pmod(xxhash64("revision_id"), lit(n_parts)).cast("int").alias("part"),
        floor_steps(inserted_micros, DAY).alias("arrival"),
    )

    def bundle_revisions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(keys, use_threads=False)
            aggregated = grouped.aggregate([(name, "list") for name in fields])
            yield from aggregated.rename_columns([*keys, *fields]).to_batches()

    schema = keyed_df.select(
        *keys, *(array(name).alias(name) for name in fields)
    ).schema
    bundles_df = keyed_df.groupBy(GRID, "week").applyInArrow(
        bundle_revisions, schema.toNullable()
    )
    return bundles_df.select(
        *keys,
        timestamp_micros(array_max("stamp")).alias(INSERTED),
        arrays_zip(*fields).alias("revisions"),
    )


def _get_slot_bounds(arrivals_df: DataFrame, key: str) -> DataFrame:
    """Get the first and last arrival per key and slot in each partition, with no shuffle or state."""
    slots_df = arrivals_df.select(key, "slot", "earliest", "latest")
    column_names = slots_df.columns

    def aggregate_bounds(table: pa.Table) -> pa.Table:
        grouped = table.group_by([key, "slot"], use_threads=False)
        return grouped.aggregate(
            [("earliest", "min"), ("latest", "max")]
        ).rename_columns(column_names)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partial_bounds := [aggregate_bounds(pa.table(batch)) for batch in batches]:
            yield from aggregate_bounds(pa.concat_tables(partial_bounds)).to_batches()

    return slots_df.mapInArrow(aggregate_partition, slots_df.schema)
