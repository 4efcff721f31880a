"""Signal diagnostics: funnel, look-ahead bias, markouts, episodes and premium sensitivity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    isnull,
    lit,
    stddev_pop,
    timestamp_micros,
    try_divide,
    unix_micros,
    var_pop,
    when,
)

from voltape.catalog import job
from voltape.functions.columns import all_of, all_not_null
from voltape.functions.numbers import exceeds
from voltape.functions.times import HOUR, MINUTE, floor_time, to_micros
from voltape.functions.units import to_price
from voltape.names import AREA, DELIVERY, EXECUTED, INSERTED, PERIOD, RECEIVED
from voltape.operators.asof import asof_join
from voltape.operators.groups import Ordering
from voltape.operators.running import row_number, with_running_columns
from voltape.plans.load.as_known import compute_error_at_deadline
from voltape.plans.load.error import map_grids_to_areas
from voltape.plans.market.prices import select_hourly_prints, compute_price_indices
from voltape.plans.signal.momentum import (
    select_candidate_contracts,
    compute_delivery_errors,
    find_signals,
    first_signals,
)
from voltape.plans.signal.strategy import DEFAULT_STRATEGY, Strategy
from voltape.plans.signal.tape import (
    TAPE_ORDER,
    build_flagged_tape,
    select_product_contracts,
    read_tape_inputs,
)
from voltape.plans.spot.hourly import compute_hourly_spot
from voltape.sources.tables import MarketTables
from voltape.workspace.scratch import materialize


def build_signal_funnel(
    market: MarketTables, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Label each listed delivery with the first funnel ``stage`` it failed, or 'signal'."""
    trade_stats = (
        build_flagged_tape(
            market.trades, market.contract_info, market.day_ahead, strategy
        )
        .groupBy(*DELIVERY)
        .agg(
            count("*").alias("n_trades"),
            count_if("signal").alias("n_flagged"),
            count("vwap_long").alias("n_averaged"),
            F.max("spot").alias("spot"),
        )
    )
    stage = (
        when(col("n_trades") == 0, "no_trades")
        .when(col("n_averaged") == 0, "thin_volume")
        .when(isnull("spot"), "no_spot")
        .when(col("n_flagged") == 0, "no_momentum")
        .when(isnull("forecasted_delta"), "no_load_error")
        .when(~strategy.opens_gate(), "gate_closed")
        .otherwise("signal")
    )
    deliveries = (
        select_product_contracts(market.contract_info, strategy.product)
        .select(*DELIVERY)
        .distinct()
    )
    return (
        deliveries.join(trade_stats, DELIVERY, "left")
        .join(compute_delivery_errors(market, strategy), DELIVERY, "left")
        .fillna(0, ["n_trades", "n_flagged"])
        .select(*DELIVERY, "n_trades", "n_flagged", stage.alias("stage"))
    )


def get_point_in_time_errors(market: MarketTables, strategy: Strategy) -> DataFrame:
    """Return each delivery's ``forecasted_delta`` as of its deadline."""
    load_errors = compute_error_at_deadline(
        market.load_forecast, market.load_actual, strategy.load_series, strategy.closes
    )
    return map_grids_to_areas(load_errors, market.dim_power_price_area).select(
        *DELIVERY, "forecasted_delta"
    )


def find_point_in_time_signals(
    market: MarketTables, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Find each delivery's signal using only rows that arrived before its deadline."""
    before_deadline = col(INSERTED) < strategy.deadline(floor_time(PERIOD, HOUR))
    spot = compute_hourly_spot(
        market.day_ahead.filter(before_deadline), strategy.spot_series
    )
    load_errors = get_point_in_time_errors(market, strategy)
    candidates = select_candidate_contracts(
        market.contract_info, spot, load_errors, strategy
    )
    return first_signals(
        market.trades, candidates, strategy, col(RECEIVED) < strategy.deadline()
    )


def audit_lookahead_bias(
    market: MarketTables, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Compare each delivery's point-in-time signal with its signal from the latest data."""

    def select_with_prefix(signals: DataFrame, prefix: str) -> DataFrame:
        limit_price = strategy.limit_price().alias(f"{prefix}_limit_price")
        return signals.select(
            *DELIVERY, col("trade_id").alias(f"{prefix}_trade_id"), limit_price
        )

    point_in_time = select_with_prefix(
        find_point_in_time_signals(market, strategy), "known"
    )
    joined = point_in_time.join(
        select_with_prefix(find_signals(market, strategy), "hindsight"),
        DELIVERY,
        "full",
    )
    match_status = (
        when(isnull("hindsight_trade_id"), "known_only")
        .when(isnull("known_trade_id"), "hindsight_only")
        .when(col("known_trade_id") == col("hindsight_trade_id"), "same_trade")
        .otherwise("other_trade")
    )
    return joined.select(
        *DELIVERY, match_status.alias("verdict"), *joined.drop(*DELIVERY).columns
    )


def compute_markouts(
    tape: DataFrame, trades: DataFrame, horizon_minutes: Sequence[int] = (5, 15, 60)
) -> DataFrame:
    """Compute the price change from each flagged trade to the last trade within each horizon."""
    trade_columns = [*DELIVERY, "seq", "trade_id", EXECUTED, "price"]
    flagged = materialize(tape.filter("signal").select(*trade_columns))
    horizon_micros = col("horizon_minutes").cast("bigint") * to_micros(MINUTE)
    trade_horizons = flagged.withColumn(
        "horizon_minutes", explode(lit(list(horizon_minutes)))
    )
    trade_horizons = trade_horizons.withColumn(
        "marked_at", timestamp_micros(unix_micros(EXECUTED) + horizon_micros)
    )
    joined = asof_join(
        trade_horizons, "marked_at", trades, TAPE_ORDER, ["trade_id", EXECUTED, "px"]
    )
    mark_trade = when(col("quote")[EXECUTED] > col(EXECUTED), col("quote"))
    return joined.select(
        *DELIVERY,
        *("seq", "horizon_minutes", "trade_id"),
        mark_trade["trade_id"].alias("mark_trade_id"),
        to_price(mark_trade["px"]).alias("mark_price"),
        (to_price(mark_trade["px"]) - col("price")).alias("markout"),
    )


def find_signal_episodes(tape: DataFrame) -> DataFrame:
    """Group each delivery's consecutive flagged trades into episodes (gaps and islands)."""
    vwap_gap = (col("vwap_short") - col("vwap_long")).alias("gap")
    flagged = materialize(
        tape.filter("signal").select(*DELIVERY, "seq", EXECUTED, "qt", vwap_gap)
    )
    numbered = with_running_columns(
        flagged, Ordering(DELIVERY, ["seq"]), {"nth_flag": row_number()}
    )
    return (
        numbered.groupBy(
            *DELIVERY, (col("seq") - col("nth_flag")).alias("unflagged_before")
        )
        .agg(
            F.min("seq").alias("first_seq"),
            count("*").alias("n_trades"),
            F.min(EXECUTED).alias("started_at"),
            F.max(EXECUTED).alias("ended_at"),
            F.sum("qt").alias("volume"),
            F.max("gap").alias("peak_gap"),
        )
        .drop("unflagged_before")
    )


def compute_premium_sensitivity(
    market: MarketTables, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Measure how the intraday premium over spot varies with load forecast error in each area."""
    spot = compute_hourly_spot(market.day_ahead, strategy.spot_series)
    regression_columns = ["premium", "forecasted_delta"]
    observations = (
        compute_price_indices(market.trades, market.contract_info, spot)
        .join(compute_delivery_errors(market, strategy), DELIVERY)
        .filter(all_not_null(*regression_columns))
    )

    def normalized_covariance(divisor: Column) -> Column:
        both_vary = all_of(
            exceeds(F.max(name), F.min(name)) for name in regression_columns
        )
        return when(both_vary, try_divide(covar_pop(*regression_columns), divisor))

    is_gate_open = strategy.opens_gate()
    return observations.groupBy(AREA).agg(
        count("*").alias("n_deliveries"),
        normalized_covariance(
            stddev_pop(regression_columns[0]) * stddev_pop(regression_columns[1])
        ).alias("correlation"),
        normalized_covariance(var_pop("forecasted_delta")).alias("slope"),
        count_if(is_gate_open).alias("n_gate_open"),
        avg(when(is_gate_open, col("premium"))).alias("premium_gate_open"),
        avg(when(~is_gate_open, col("premium"))).alias("premium_gate_closed"),
    )


@job
def signal_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listed hourly delivery produced a signal, or which condition failed."""
    return build_signal_funnel(MarketTables.read(spark, data_dir))


@job
def signal_lookahead_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare signals from the latest data with point-in-time signals as of each deadline."""
    return audit_lookahead_bias(MarketTables.read(spark, data_dir))


@job
def momentum_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price change 5, 15 and 60 minutes after each flagged trade."""
    trades, contracts, day_ahead = read_tape_inputs(spark, data_dir)
    return compute_markouts(
        build_flagged_tape(trades, contracts, day_ahead),
        select_hourly_prints(trades, contracts),
    )


@job
def momentum_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run of consecutive flagged trades to show how long momentum lasts."""
    return find_signal_episodes(build_flagged_tape(*read_tape_inputs(spark, data_dir)))


@job
def load_error_price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the strategy's assumption that under-forecast load raises intraday prices."""
    return compute_premium_sensitivity(MarketTables.read(spark, data_dir))
