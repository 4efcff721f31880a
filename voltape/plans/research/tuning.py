"""Parameter tuning on historical data. All parameter sets share a single pass over the tape."""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    posexplode,
    struct,
    unix_date,
    when,
)

from voltape.catalog import job
from voltape.functions.columns import all_not_null
from voltape.functions.numbers import exceeds, falls_below
from voltape.functions.times import utc_date
from voltape.kernels.scans import Ema, VolumeVwap
from voltape.names import AREA, DELIVERY, EXECUTED, PERIOD
from voltape.operators.groups import Ordering
from voltape.operators.indicators import with_indicators
from voltape.operators.picking import first_match
from voltape.operators.scanning import with_scans
from voltape.plans.market.validation import read_trades_and_contracts
from voltape.plans.research.outcomes import score_signals
from voltape.plans.signal.momentum import (
    select_candidate_contracts,
    compute_delivery_errors,
)
from voltape.plans.signal.strategy import DEFAULT_STRATEGY, Strategy, has_momentum
from voltape.plans.signal.tape import (
    TAPE_ORDER,
    TRADE_COLUMNS,
    select_product_contracts,
    select_tape,
)
from voltape.plans.spot.hourly import compute_hourly_spot
from voltape.sources.tables import MarketTables

AREA_DATE = [AREA, "delivery_date"]
# Training profits within this tolerance are treated as tied.
PROFIT_TOLERANCE = 1e-6


class Rule(NamedTuple):
    """The parameters that determine which trades are flagged."""

    short_window: int
    long_window: int
    ema_short_span: int
    ema_long_span: int
    threshold: int

    def literals(self) -> list[Column]:
        return [lit(value).alias(name) for name, value in self._asdict().items()]


RULE_GRID = [
    Rule(*windows, *spans, threshold)
    for windows, spans, threshold in product(
        [(5, 20), (10, 50)], [(5, 20), (3, 10)], [2, 5, 10]
    )
]
LOAD_ERROR_THRESHOLD_GRID = [-150, -300, -450]


def score_rules(
    market: MarketTables, rules: Sequence[Rule], strategy: Strategy
) -> DataFrame:
    """Return each rule's scored signals with their load error and the list index as ``rule``.

    Parameters that a rule doesn't define are taken from ``strategy``.
    """
    spot = compute_hourly_spot(market.day_ahead, strategy.spot_series)
    load_errors = compute_delivery_errors(market, strategy).select(
        *DELIVERY, "forecasted_delta"
    )
    candidates = select_candidate_contracts(
        market.contract_info, spot, load_errors, strategy
    )
    tape = select_tape(market.trades, candidates, strategy)

    def build_scans(rule: Rule) -> list[VolumeVwap | Ema]:
        return [*map(VolumeVwap, rule[:2]), *map(Ema, rule[2:4])]

    distinct_scans = dict.fromkeys(scan for rule in rules for scan in build_scans(rule))
    column_by_scan = {
        scan: f"indicator_{index}" for index, scan in enumerate(distinct_scans)
    }
    tape_with_indicators = with_indicators(
        tape.select(*DELIVERY, *TRADE_COLUMNS, "spot", "forecasted_delta"),
        TAPE_ORDER,
        {name: scan for scan, name in column_by_scan.items()},
    )

    def evaluate_rule(index: int, rule: Rule) -> Column:
        indicator_columns = [column_by_scan[scan] for scan in build_scans(rule)]
        return struct(
            lit(index).alias("rule"),
            col(indicator_columns[0]).alias("vwap_short"),
            has_momentum(*indicator_columns, rule.threshold).alias("signal"),
        )

    rule_results = inline(
        array(*(evaluate_rule(index, rule) for index, rule in enumerate(rules)))
    )
    evaluated = tape_with_indicators.select(
        *DELIVERY, "seq", EXECUTED, "forecasted_delta", rule_results
    )
    signals = first_match(
        evaluated, Ordering([*DELIVERY, "rule"], ["seq"]), col("signal")
    )
    return score_signals(
        signals, market, strategy, variant=["rule", "forecasted_delta"]
    )


def run_grid_search(
    market: MarketTables,
    rules: Sequence[Rule] = RULE_GRID,
    error_thresholds: Sequence[int] = LOAD_ERROR_THRESHOLD_GRID,
) -> DataFrame:
    """Compute signal counts and profit across all areas for each rule and load error threshold."""
    totals = (
        score_rules(market, rules, Strategy(gate=max(error_thresholds)))
        .withColumn("gate", explode(lit(list(error_thresholds))))
        .filter(falls_below("forecasted_delta", col("gate")))
        .groupBy("rule", "gate")
        .agg(
            count("*").alias("n_signals"),
            count("profit").alias("n_scored"),
            F.sum("profit").alias("total_profit"),
            avg("limit_price").alias("mean_limit_price"),
        )
    )
    param_structs = (
        struct(
            lit(index).alias("rule"),
            *rule.literals(),
            lit(error_threshold).alias("gate"),
        )
        for (index, rule), error_threshold in product(
            enumerate(rules), error_thresholds
        )
    )
    param_grid = totals.sparkSession.range(1).select(inline(array(*param_structs)))
    return (
        param_grid.join(totals, ["rule", "gate"], "left")
        .fillna(0, ["n_signals", "n_scored", "total_profit"])
        .select(*Rule._fields, *totals.drop("rule").columns)
    )


def run_walk_forward(
    market: MarketTables,
    thresholds: Sequence[int] = (5, 2, 10),
    training_days: int = 14,
    strategy: Strategy = DEFAULT_STRATEGY,
) -> DataFrame:
    """Select the best threshold per area and date, and report its out-of-sample results.

    Thresholds are ranked by profit over the preceding ``training_days``, then by list order.
    """
    fixed_params = [getattr(strategy, name) for name in Rule._fields[:-1]]
    outcomes = score_rules(
        market, [Rule(*fixed_params, threshold) for threshold in thresholds], strategy
    )
    area_date_columns = [AREA, utc_date(PERIOD).alias("delivery_date")]
    daily_results = outcomes.groupBy(*area_date_columns, "rule").agg(
        count("*").alias("n_signals"), F.sum("profit").alias("profit")
    )
    product_contracts = select_product_contracts(market.contract_info, strategy.product)
    traded_days = (
        select_tape(market.trades, product_contracts, strategy)
        .select(*area_date_columns)
        .distinct()
    )
    exploded_thresholds = posexplode(lit(list(thresholds))).alias("rule", "threshold")
    candidates = traded_days.select("*", exploded_thresholds)

    date_window = Window.partitionBy(AREA, "rule").orderBy(unix_date("delivery_date"))
    training_profit = coalesce(
        F.sum("profit").over(date_window.rangeBetween(-training_days, -1)), lit(0.0)
    )
    scored = (
        candidates.join(daily_results, [*AREA_DATE, "rule"], "left")
        .fillna(0, ["n_signals", "profit"])
        .withColumn("training_profit", training_profit)
        .withColumn(
            "best", F.max("training_profit").over(Window.partitionBy(*AREA_DATE))
        )
    )
    is_tied_for_best = col("best") - col("training_profit") <= PROFIT_TOLERANCE
    selected = first_match(scored, Ordering(AREA_DATE, ["rule"]), is_tied_for_best)
    return selected.select(
        *AREA_DATE, "threshold", "training_profit", "n_signals", "profit"
    )


def compute_ema_span_errors(
    trades: DataFrame,
    contracts: DataFrame,
    spans: Sequence[int] = (2, 3, 5, 10, 20, 50),
) -> DataFrame:
    """Compute the EMA's mean absolute error against the next trade price, per area and span."""
    tape = select_tape(trades, select_product_contracts(contracts)).select(
        *TAPE_ORDER.columns, "price"
    )
    lagged_emas = {f"guess_{span}": Ema(span, lagged=True) for span in spans}
    mae_structs = (
        struct(
            lit(ema.span).alias("span"),
            avg(F.abs(col("price") - col(name))).alias("mae"),
        )
        for name, ema in lagged_emas.items()
    )
    scored = (
        with_scans(tape, TAPE_ORDER, lagged_emas)
        .filter(all_not_null("price", *lagged_emas))
        .groupBy(AREA)
        .agg(count("*").alias("n_scored"), array(*mae_structs).alias("errors"))
        .select(AREA, "n_scored", inline("errors"))
    )
    area_window = Window.partitionBy(AREA)
    with_tie_flag = scored.withColumn(
        "is_close", ~exceeds("mae", F.min("mae").over(area_window))
    )
    is_best = col("span") == F.min(when(col("is_close"), col("span"))).over(area_window)
    return with_tie_flag.select(
        AREA, "span", "n_scored", "mae", is_best.alias("is_best")
    )


@job
def signal_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest 36 combinations of windows, spans and thresholds over the full history."""
    return run_grid_search(MarketTables.read(spark, data_dir))


@job
def walk_forward_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each area's threshold daily from past results and report its out-of-sample profit."""
    return run_walk_forward(MarketTables.read(spark, data_dir))


@job
def fit_ema_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the EMA span that best predicts the next trade's price in each area."""
    return compute_ema_span_errors(*read_trades_and_contracts(spark, data_dir))
