"""Robust per-grid linear calibration of actual load against forecast, using Huber regression."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    avg,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from voltape.catalog import job
from voltape.functions.columns import all_not_null, has_labels
from voltape.names import GRID
from voltape.operators.groups import Ordering, join_groups
from voltape.operators.picking import get_first_rows
from voltape.plans.load.error import LOAD_SERIES, SIDES, read_load
from voltape.plans.load.series import union_forecast_and_actual, pivot_latest_values
from voltape.workspace.scratch import materialize

# The fit has converged once an iteration reduces no grid's loss by more than this fraction.
_CONVERGENCE_TOLERANCE = 1e-8
_MAX_ITERATIONS = 200
# Multipliers for the outlier weights in the Hessian. A factor of 1 gives an iteratively
# reweighted least squares (IRLS) step, which never increases the loss; 0 gives a Newton step.
_DAMPING_FACTORS = [4.0**-power for power in range(8)]
_GRID_COLUMNS = [GRID, "n_periods", "pivot", "loss_before"]


def calibrate(pairs: DataFrame, delta: float = 200) -> DataFrame:
    """Fit a Huber regression of ``actual`` on ``forecast`` for each grid.

    Grids with fewer than two distinct forecasts are skipped. The loss is quadratic for residuals
    up to ``delta`` MW and linear beyond. The fit starts from ``actual = forecast``. Each iteration
    evaluates several damped Newton steps and keeps the best, using one partial aggregation over
    all rows, so a grid's rows are never collected in one task.
    """
    pairs = materialize(pairs.filter(all_not_null(*SIDES)).select(GRID, *SIDES))
    grid_stats = pairs.groupBy(GRID).agg(
        count("*").alias("n_periods"),
        avg("forecast").alias("pivot"),
        lit(float("inf")).alias("loss_before"),
        (F.max("forecast") > F.min("forecast")).alias("varies"),
    )
    candidates = grid_stats.filter("varies").withColumns(
        {"level": col("pivot"), "slope": lit(1.0)}
    )
    for _ in range(_MAX_ITERATIONS):
        best_fits = materialize(
            _select_best_fits(join_groups(pairs, candidates, [GRID]), delta)
        )
        if best_fits.filter(
            col("mean_loss") < (1 - _CONVERGENCE_TOLERANCE) * col("loss_before")
        ).isEmpty():
            intercept = (col("level") - col("slope") * col("pivot")).alias("intercept")
            return best_fits.select(GRID, "n_periods", intercept, "slope", "mean_loss")
        previous_fits = best_fits.withColumn("loss_before", col("mean_loss"))
        candidates = previous_fits.select(
            *_GRID_COLUMNS, inline(array_distinct("steps"))
        )
    raise ArithmeticError(
        f"the calibration has not settled after {_MAX_ITERATIONS} passes"
    )


@job
def robust_load_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress actual load on forecast per grid, robust to meter spikes and zero readings."""
    revisions = union_forecast_and_actual(*read_load(spark, data_dir)).filter(
        has_labels(LOAD_SERIES)
    )
    return calibrate(pivot_latest_values(revisions))


def _select_best_fits(candidates: DataFrame, delta: float) -> DataFrame:
    """Return each grid's lowest-loss fit, with ``steps`` holding it and the next candidates."""
    x = col("forecast") - col("pivot")
    residual = col("actual") - col("level") - col("slope") * x
    abs_residual = F.abs(residual)
    capped = least(abs_residual, lit(delta))
    weight = delta / greatest(abs_residual, lit(delta))

    def weighted_moments(weights: Column) -> Column:
        return array(*(zeroifnull(F.sum(weights * term)) for term in (1.0, x, x * x)))

    fit_stats = candidates.groupBy(*_GRID_COLUMNS, "level", "slope").agg(
        avg(capped * (abs_residual - capped / 2)).alias("mean_loss"),
        weighted_moments(weight * residual).alias("pull"),
        weighted_moments(when(abs_residual <= delta, weight)).alias("near"),
        weighted_moments(when(abs_residual > delta, weight)).alias("far"),
    )
    steps = array_append(
        transform(lit(_DAMPING_FACTORS), _step), struct("level", "slope")
    )
    best_fits = get_first_rows(
        fit_stats, Ordering([GRID], ["mean_loss", "level", "slope"])
    )
    return best_fits.withColumn("steps", steps)


def _step(damping: Column) -> Column:
    w, wx, wxx = (
        col("near")[power] + damping * col("far")[power] for power in range(3)
    )
    wr, wrx = col("pull")[0], col("pull")[1]
    slope_step = zeroifnull(try_divide(w * wrx - wx * wr, w * wxx - wx * wx))
    level = col("level") + (wr - wx * slope_step) / w
    return struct(level.alias("level"), (col("slope") + slope_step).alias("slope"))
