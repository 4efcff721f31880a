"""Streaming momentum signal pipeline: read the feeds, emit signals and load the fact table."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from voltape.catalog import job
from voltape.functions.columns import all_not_null
from voltape.functions.times import HOUR, utc_date
from voltape.names import DELIVERY, EXECUTED, INSERTED, PERIOD
from voltape.operators.spans import TimeSpan
from voltape.plans.load.as_known import HORIZON, build_error_timeline
from voltape.plans.load.error import SIDE, map_grids_to_areas, union_load_revisions
from voltape.plans.signal.momentum import compute_delivery_errors
from voltape.plans.signal.poll_replay import (
    CONDITION_COLUMNS,
    find_condition_changes,
    mask_unmet_conditions,
)
from voltape.plans.signal.publish import publish_signals
from voltape.plans.signal.strategy import DEFAULT_STRATEGY, INDICATORS, Strategy
from voltape.plans.signal.tape import select_product_contracts
from voltape.plans.spot.hourly import (
    compute_hourly_spot,
    select_spot_revisions,
    build_spot_timeline,
)
from voltape.sources.store import DATE, AppendTable
from voltape.sources.tables import MarketTables, read_tables
from voltape.streaming.feeds import Feed, get_common_watermark, replay, unread
from voltape.streaming.sinks import run_available_now, stage
from voltape.streaming.watch import TradeWatcher
from voltape.warehouse.dimensions import Dimensions
from voltape.warehouse.loader import GENERATED_COLUMNS, LoadReport, create_working_copy
from voltape.workspace.scratch import materialize

SIGNAL_FEEDS = ["trades", "day_ahead", "load_forecast", "load_actual"]


def join_static_conditions(
    market: MarketTables, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Join all the product's contracts to their current signal conditions, masked where unmet."""
    return (
        select_product_contracts(market.contract_info, strategy.product)
        .join(
            compute_hourly_spot(market.day_ahead, strategy.spot_series),
            DELIVERY,
            "left",
        )
        .join(compute_delivery_errors(market, strategy), DELIVERY, "left")
        .select("contract_id", *DELIVERY, *mask_unmet_conditions(strategy))
    )


def watch_trades(
    trades: Feed, folder: str, watched: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> AppendTable:
    """Poll the watched contracts under static conditions and return the outcomes table."""

    def get_conditions(span: TimeSpan) -> DataFrame:
        return watched.filter(span.covers(PERIOD)).withColumn("poll", lit(0))

    return TradeWatcher(trades, watched, folder, strategy).advance(
        get_common_watermark([trades]), get_conditions
    )


def get_emitted_signals(outcomes_df: DataFrame) -> DataFrame:
    """Filter the outcomes to signals, with the poll time as ``emitted_at``."""
    return outcomes_df.filter(col("outcome") == "signal").withColumnRenamed(
        "closed_at", "emitted_at"
    )


def publish_outcomes(
    outcomes_table: AppendTable,
    folder: str,
    facts: AppendTable,
    dimensions: Dimensions,
    strategy: Strategy = DEFAULT_STRATEGY,
    writer: str = "live-signals",
) -> LoadReport:
    """Submit each signal in the outcomes table to the fact loader exactly once.

    Jobs that publish to the same table in turn must each use a unique ``writer`` name.
    """
    facts = replace(facts, writer=writer)
    folder = f"{folder}/signals"
    with unread([Feed(outcomes_table, clock=None)], folder) as [outcomes_feed]:
        if not outcomes_feed.has_news():
            return LoadReport(0, 0, facts.read(after_load=facts.last_load()))
        signals_df = stage(
            get_emitted_signals(outcomes_feed.stream(in_portions=True)), folder, facts
        ).new
        return publish_signals(signals_df, facts, dimensions, strategy)


def watch_and_publish(
    trades: Feed,
    folder: str,
    watched: DataFrame,
    facts: AppendTable,
    dimensions: Dimensions,
    strategy: Strategy = DEFAULT_STRATEGY,
) -> LoadReport:
    """Process new trades under static conditions and publish their signals to the fact table."""
    outcomes_table = watch_trades(trades, folder, watched, strategy)
    return publish_outcomes(outcomes_table, folder, facts, dimensions, strategy)


def watch_all_feeds(
    trades: Feed,
    day_ahead: Feed,
    forecast: Feed,
    actual: Feed,
    folder: str,
    contracts: DataFrame,
    areas: DataFrame,
    strategy: Strategy = DEFAULT_STRATEGY,
) -> AppendTable:
    """Poll trades against streaming spot prices and grid load, up to the slowest feed's watermark.

    One grid load revision affects a day of deliveries. Revisions are first converted to condition
    changes using hourly aggregates, so no delivery has to keep load history in its state.
    """
    # Read the watermark before running the streams so it cannot be ahead of the ingested data.
    watermark = get_common_watermark([trades, day_ahead, forecast, actual])
    with unread([day_ahead, forecast, actual], f"{folder}/revisions") as feeds:
        day_ahead_stream, *load_streams = (
            feed.stream(in_portions=True) for feed in feeds
        )
        prices_df = select_spot_revisions(day_ahead_stream, strategy.spot_series)
        load_df = union_load_revisions(*load_streams, strategy.load_series)
        revisions_df = prices_df.unionByName(load_df, allowMissingColumns=True).filter(
            all_not_null(INSERTED)
        )
        staged_df = run_available_now(
            revisions_df, f"{folder}/revisions", {DATE: utc_date(PERIOD)}
        )

    def get_conditions(span: TimeSpan) -> DataFrame:
        input_span = span.moved(-HORIZON, HOUR)
        polls = strategy.polls()
        recent_df = staged_df.filter(
            input_span.covers_date(DATE) & input_span.covers(PERIOD)
        )
        spot_df = build_spot_timeline(recent_df.filter(isnull(SIDE)), polls)
        errors_df = map_grids_to_areas(
            build_error_timeline(recent_df.filter(all_not_null(SIDE)), polls), areas
        )
        return find_condition_changes(spot_df, errors_df, strategy).filter(
            span.covers(PERIOD)
        )

    watched_df = select_product_contracts(contracts, strategy.product)
    return TradeWatcher(trades, watched_df, folder, strategy).advance(
        watermark, get_conditions
    )


@job
def stream_first_signal(
    spark: SparkSession, data_dir: str, n_loads: int = 2
) -> DataFrame:
    """Replay the trade feed, emitting each delivery's signal at the first poll that detects it."""
    run_job = partial(watch_trades, watched=_load_open_contracts(spark, data_dir))
    signals_df = get_emitted_signals(
        replay(spark, data_dir, ["trades"], run_job, n_loads).read()
    )
    return signals_df.select(
        *DELIVERY, "emitted_at", "trade_id", EXECUTED, *INDICATORS, *CONDITION_COLUMNS
    )


@job
def stream_signal_deadline(
    spark: SparkSession, data_dir: str, n_loads: int = 2
) -> DataFrame:
    """Replay the trade feed, closing each delivery when it emits a signal or reaches its deadline."""
    watched_df = materialize(join_static_conditions(MarketTables.read(spark, data_dir)))
    outcomes_table = replay(
        spark, data_dir, ["trades"], partial(watch_trades, watched=watched_df), n_loads
    )
    return outcomes_table.read().select(
        *DELIVERY, "outcome", "closed_at", "trade_id", "n_trades"
    )


@job
def stream_publish_signals(
    spark: SparkSession, data_dir: str, n_loads: int = 2
) -> DataFrame:
    """Replay the trade feed into a copy of the signal fact table and return the appended rows."""
    facts = create_working_copy(spark, data_dir, "fact_signal")
    baseline_load_id = facts.last_load()
    run_job = partial(
        watch_and_publish,
        watched=_load_open_contracts(spark, data_dir),
        facts=facts,
        dimensions=Dimensions.read(spark, data_dir),
    )
    replay(spark, data_dir, ["trades"], run_job, n_loads)
    return facts.read(after_load=baseline_load_id).drop(*GENERATED_COLUMNS)


@job
def stream_signal_live_revisions(
    spark: SparkSession, data_dir: str, n_loads: int = 2
) -> DataFrame:
    """Replay all four feeds, so a price or load revision can trigger a signal on an earlier trade."""
    contracts, areas = read_tables(
        spark, data_dir, "contract_info", "dim_power_price_area"
    )
    run_job = partial(watch_all_feeds, contracts=contracts, areas=areas)
    signals_df = get_emitted_signals(
        replay(spark, data_dir, SIGNAL_FEEDS, run_job, n_loads).read()
    )
    return signals_df.select(
        *DELIVERY, "emitted_at", "trade_id", "vwap_short", *CONDITION_COLUMNS
    )


def _load_open_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    contracts_df = join_static_conditions(MarketTables.read(spark, data_dir))
    return materialize(contracts_df.filter(all_not_null("spot")))
