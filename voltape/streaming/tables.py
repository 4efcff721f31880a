"""Tables updated incrementally from feeds, including late and out-of-order rows.

No watermark could safely evict the state of these jobs, so they persist it in date-partitioned
tables. Each run reads and recomputes only the data affected by the new rows.
"""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by
from pyspark.sql.types import StructField, StructType

from voltape.catalog import job
from voltape.functions.times import DAY, HOUR, floor_time
from voltape.names import AREA, DELIVERY, EXECUTED, GRID, PERIOD, RECEIVED
from voltape.operators.groups import Ordering, hint_hash_join, join_groups
from voltape.operators.indicators import with_indicators
from voltape.operators.picking import get_last_rows
from voltape.operators.running import row_number, with_running_columns
from voltape.operators.spans import compute_time_span
from voltape.plans.load.error import (
    MEASURES,
    aggregate_hourly_load,
    union_load_revisions,
    project_errors,
    with_correction,
)
from voltape.plans.signal.strategy import DEFAULT_STRATEGY, INDICATORS, Strategy
from voltape.plans.signal.tape import (
    TAPE_ORDER,
    TRADE_COLUMNS,
    select_product_contracts,
    select_tape,
)
from voltape.plans.spot.hourly import compute_latest_hourly_means, select_spot_revisions
from voltape.plans.warehouse.loads import resolve_flow_keys
from voltape.sources.schemas import BIGINT, DOUBLE, SCHEMAS, TEXT, TIME, schema_of
from voltape.sources.store import AppendTable, KeyedTable, create_scratch_table
from voltape.sources.tables import read_table
from voltape.streaming.feeds import Feed, replay, unread
from voltape.streaming.sinks import stage
from voltape.warehouse.changes import detect_sequential_changes, get_natural_key
from voltape.warehouse.dimensions import Dimensions
from voltape.warehouse.loader import (
    GENERATED_COLUMNS,
    LoadReport,
    insert_absent,
    append_with_audit_columns,
)
from voltape.workspace.scratch import materialize

BOARD_SCHEMA = schema_of(
    power_price_area=TEXT,
    datetime_begin=TIME,
    n_trades=BIGINT,
    trade_id=BIGINT,
    trade_exec_time=TIME,
    **dict.fromkeys(INDICATORS, DOUBLE),
)
HOURLY_SPOT_SCHEMA = schema_of(
    power_price_area=TEXT, datetime_begin=TIME, spot=DOUBLE, n_values=BIGINT
)
HOURLY_LOAD_SCHEMA = schema_of(
    power_grid=TEXT, datetime_begin=TIME, **dict.fromkeys(MEASURES, DOUBLE)
)
FLOWS_BY_BATCH_SCHEMA = StructType(
    [StructField("batch_id", BIGINT), *SCHEMAS["fact_power_flow"]]
)


def ingest_trades(trades: Feed, folder: str, contracts: DataFrame) -> AppendTable:
    """Enrich incoming trades with contract details, deduplicate them and append them.

    A duplicate has the original trade's received time, so it is found in the same date partition.
    """
    details_df = contracts.select("contract_id", AREA, "prod", "dlvrystart")
    fields = [*trades.table.schema, *details_df.drop("contract_id").schema]
    table = AppendTable(
        contracts.sparkSession, f"{folder}/trades", StructType(fields), RECEIVED
    )
    with unread([trades], f"{folder}/arrivals") as [feed]:
        enriched_df = feed.stream(in_portions=True).join(
            hint_hash_join(details_df), "contract_id", "left"
        )
        incoming_df = stage(enriched_df, f"{folder}/arrivals", table).new
    insert_absent(incoming_df, table, ["trade_id"], same_period=True)
    return table


def update_board(
    trades: Feed,
    folder: str,
    contracts: DataFrame,
    strategy: Strategy = DEFAULT_STRATEGY,
) -> KeyedTable:
    """Upsert each delivery's latest tape trade and its indicators, accounting for late trades."""
    board = KeyedTable(
        contracts.sparkSession, f"{folder}/board", BOARD_SCHEMA, DELIVERY, PERIOD
    )
    watched_df = select_product_contracts(contracts, strategy.product)
    with unread([trades], f"{folder}/tape") as [feed]:
        incoming_df = select_tape(feed.stream(in_portions=True), watched_df, strategy)
        staged = stage(
            incoming_df.select(*DELIVERY, *TRADE_COLUMNS),
            f"{folder}/tape",
            board,
            PERIOD,
        )

    span = compute_time_span(staged.new, PERIOD)
    affected_df = staged.new.select(*DELIVERY).distinct()
    tape_df = join_groups(staged.history(span), affected_df, DELIVERY, "left_semi")
    indicators_df = with_indicators(tape_df, TAPE_ORDER, strategy.indicators())
    selected_df = indicators_df.select(
        *DELIVERY, "seq", "trade_id", EXECUTED, *INDICATORS
    )
    latest_df = get_last_rows(
        selected_df, Ordering(DELIVERY, ["seq"])
    ).withColumnRenamed("seq", "n_trades")
    board.merge(latest_df, within=span)
    return board


def update_spot(day_ahead: Feed, folder: str) -> KeyedTable:
    """Upsert the hourly spot price for each area and hour with new revisions."""
    table = KeyedTable(
        day_ahead.table.spark, f"{folder}/spot", HOURLY_SPOT_SCHEMA, DELIVERY, PERIOD
    )
    with unread([day_ahead], f"{folder}/revisions") as [feed]:
        revisions_df = select_spot_revisions(feed.stream(in_portions=True))
        staged = stage(_with_hour(revisions_df), f"{folder}/revisions", table, PERIOD)

    span = compute_time_span(staged.new, "hour")
    affected_df = staged.new.select(AREA, "hour").distinct()
    history_df = join_groups(
        staged.history(span), affected_df, affected_df.columns, "left_semi"
    )
    table.merge(compute_latest_hourly_means(history_df), within=span)
    return table


def update_load_errors(forecast: Feed, actual: Feed, folder: str) -> KeyedTable:
    """Incrementally update each grid's projected load error.

    Means are recomputed for the affected hours only. Errors are then projected from each grid's
    earliest affected hour onward, seeded with the carried-forward error, and changes are merged.
    """
    key = [GRID, PERIOD]
    table = KeyedTable(
        forecast.table.spark, f"{folder}/errors", HOURLY_LOAD_SCHEMA, key, PERIOD
    )
    with unread([forecast, actual], f"{folder}/revisions") as feeds:
        revisions_df = union_load_revisions(
            *(feed.stream(in_portions=True) for feed in feeds)
        )
        staged = stage(_with_hour(revisions_df), f"{folder}/revisions", table, PERIOD)

    span = compute_time_span(staged.new, "hour")
    if not span.n_rows:
        return table
    affected_df = staged.new.select(GRID, "hour").distinct()
    history_df = join_groups(
        staged.history(span), affected_df, affected_df.columns, "left_semi"
    )
    revised_df = materialize(aggregate_hourly_load(history_df))
    starts_df = revised_df.groupBy(GRID).agg(F.min(PERIOD).alias("start"))
    recent_df = materialize(
        table.read(span.moved(-DAY, timedelta(0)).onward()).join(starts_df, GRID)
    )
    later_df = recent_df.filter(col(PERIOD) > col("start")).join(
        revised_df, key, "left_anti"
    )
    errors_df = project_errors(
        revised_df.unionByName(later_df.select(*revised_df.columns))
    )
    errors_df = errors_df.join(
        _get_carry_forward_errors(table, recent_df, starts_df), GRID, "left"
    )
    filled_df = errors_df.withColumn(
        "pct_delta_filled", coalesce("pct_delta_filled", "carried")
    )
    table.merge(with_correction(filled_df), within=span.onward())
    return table


def load_arriving_flows(
    batches: Feed, folder: str, table: AppendTable, dimensions: Dimensions
) -> LoadReport:
    """Load incoming flow batches into a ``FLOWS_BY_BATCH_SCHEMA`` table, as if sequentially."""
    table = replace(table, writer="flow-feed")
    with unread([batches], f"{folder}/batches") as [feed]:
        incoming_df = stage(
            feed.stream(in_portions=True), f"{folder}/batches", table
        ).new
    resolved_df = materialize(resolve_flow_keys(incoming_df, dimensions))
    span = compute_time_span(resolved_df, PERIOD)
    natural_key = get_natural_key(resolved_df, ["batch_id"])
    changed_df = materialize(
        detect_sequential_changes(
            resolved_df, natural_key, "batch_id", table.read(span)
        )
    )

    # All batches are written in one load, so a fact's later revisions need later audit timestamps.
    ordering = Ordering(natural_key, ["batch_id"])
    revisions_df = changed_df.select(*ordering.columns).distinct()
    numbered_df = with_running_columns(
        revisions_df, ordering, {"revision": row_number()}, sized_by=changed_df
    )
    versioned_df = join_groups(changed_df, numbered_df, ordering.columns)
    return append_with_audit_columns(
        versioned_df, table, span.n_rows, revision=col("revision")
    )


@job
def stream_trade_ingest(
    spark: SparkSession, data_dir: str, n_loads: int = 2
) -> DataFrame:
    """Replay the trade feed into a table of deduplicated trades with contract details."""
    update_fn = partial(
        ingest_trades, contracts=read_table(spark, data_dir, "contract_info")
    )
    return replay(spark, data_dir, ["trades"], update_fn, n_loads).read()


@job
def stream_latest_indicators(
    spark: SparkSession, data_dir: str, n_loads: int = 2
) -> DataFrame:
    """Replay the trade feed into a live board of each delivery's latest average prices."""
    update_fn = partial(
        update_board, contracts=read_table(spark, data_dir, "contract_info")
    )
    return replay(spark, data_dir, ["trades"], update_fn, n_loads).read()


@job
def stream_hourly_spot(
    spark: SparkSession, data_dir: str, n_loads: int = 2
) -> DataFrame:
    """Replay the auction results and their corrections into a table of hourly spot prices."""
    return replay(spark, data_dir, ["day_ahead"], update_spot, n_loads).read()


@job
def stream_load_forecast_error(
    spark: SparkSession, data_dir: str, n_loads: int = 2
) -> DataFrame:
    """Replay forecasts and meter readings into a table of each grid's projected load error."""
    feed_names = ["load_forecast", "load_actual"]
    return replay(spark, data_dir, feed_names, update_load_errors, n_loads).read()


@job
def stream_load_flow_facts(
    spark: SparkSession, data_dir: str, n_loads: int = 2
) -> DataFrame:
    """Replay the flow batches into a copy of the flow facts; return the appended rows."""
    table = create_scratch_table(
        spark, "fact_power_flow", FLOWS_BY_BATCH_SCHEMA, PERIOD
    )
    table.append(
        read_table(spark, data_dir, "fact_power_flow").withColumn("batch_id", lit(None))
    )
    initial_load = table.last_load()
    update_fn = partial(
        load_arriving_flows, table=table, dimensions=Dimensions.read(spark, data_dir)
    )
    replay(spark, data_dir, ["flow_batches"], update_fn, n_loads)
    return table.read(after_load=initial_load).drop(*GENERATED_COLUMNS)


def _get_carry_forward_errors(
    table: KeyedTable, recent_df: DataFrame, starts_df: DataFrame
) -> DataFrame:
    """Return each grid's filled error from its last stored hour before ``start``, as ``carried``.

    Older partitions are scanned only for grids that have no such hour in ``recent_df``.
    """
    is_before_start = col(PERIOD) < col("start")
    prior_df = recent_df.filter(is_before_start)
    unmatched_df = starts_df.join(prior_df, GRID, "left_anti")
    if not unmatched_df.isEmpty():
        prior_df = prior_df.unionByName(
            table.read().join(unmatched_df, GRID).filter(is_before_start)
        )
    return prior_df.groupBy(GRID).agg(
        max_by("pct_delta_filled", PERIOD).alias("carried")
    )


def _with_hour(revisions_df: DataFrame) -> DataFrame:
    return revisions_df.withColumn("hour", floor_time(PERIOD, HOUR))
