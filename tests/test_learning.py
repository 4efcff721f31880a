"""Tests for the ML models on held-out hours, synthetic patterns and edge-case data."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from tests.brute_force import fit_huber_line
from tests.builders import at, collect_sorted_rows, table
from tests.comparing import assert_same_rows, run_sql
from voltape.catalog import all_jobs, sql_definition
from voltape.learning.anomalies import rank_anomalies, trading_patterns
from voltape.learning.calibration import calibrate
from voltape.learning.fitting import split_train_test_by_time
from voltape.learning.load import LoadModel, build_load_examples
from voltape.learning.price_days import (
    find_analogues,
    price_curves,
    cluster_curve_shapes,
)
from voltape.learning.prices import ClosingPriceModel, DirectionModel, went_up
from voltape.learning.regimes import label_regimes
from voltape.plans.load.error import read_load
from voltape.plans.research.features import FEATURES, build_deadline_features
from voltape.plans.signal.strategy import HOURLY_PRODUCT
from voltape.plans.spot.hourly import hourly_spot_price
from voltape.sources.tables import MarketTables
from voltape.workspace.scratch import materialize

LEARNING_JOBS = {
    name: job for name, job in all_jobs().items() if ".learning." in job.__module__
}


def hour(offset):
    return at("00:00") + timedelta(hours=offset)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def deliveries(spark, large_dir):
    features_df = build_deadline_features(MarketTables.read(spark, large_dir))
    return split_train_test_by_time(
        materialize(features_df.dropna(subset="price_move"))
    )


@pytest.fixture(scope="module")
def curves(spark, large_dir):
    return materialize(price_curves(hourly_spot_price(spark, large_dir)))


@pytest.mark.parametrize("name", LEARNING_JOBS)
def test_edge_case_data_produces_finite_results(spark, odd_dir, name):
    rows = LEARNING_JOBS[name](spark, odd_dir).collect()
    assert rows
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
    assert name == "learn_market_regimes" or all(None not in tuple(row) for row in rows)


@pytest.mark.parametrize("n_hours, n_test", [(0, 0), (1, 1), (5, 1), (6, 2)])
def test_split_holds_out_latest_20_percent_of_hours(spark, n_hours, n_test):
    hours = [(hour(i),) for i in range(n_hours)]
    train_df, test_df = split_train_test_by_time(
        spark.createDataFrame(hours * 2, "datetime_begin timestamp")
    )
    assert collect_sorted_rows(train_df.distinct()) == hours[: n_hours - n_test]
    assert collect_sorted_rows(test_df.distinct()) == hours[n_hours - n_test :]


@pytest.mark.parametrize("moves", [[], [5.0], [-5.0, -5.0], [5.0, -5.0]])
def test_models_handle_degenerate_training_data(spark, moves):
    def make_features(moves):
        df = spark.createDataFrame([(move,) for move in moves], "price_move double")
        constants = {"datetime_begin": lit(hour(0)), "vwap_short": lit(100.0)}
        df = df.withColumns(
            dict.fromkeys(FEATURES, lit(None).cast("double")) | constants
        )
        return materialize(df.withColumn("closing_price", 100 + col("price_move")))

    models = [
        model.fit(make_features(moves)) for model in (DirectionModel, ClosingPriceModel)
    ]
    probability, price = (
        make_features([0.0]).select(*(model.predict() for model in models)).first()
    )
    assert 0 <= probability <= 1
    assert price == pytest.approx(100 + np.mean(moves or 0))


def test_load_examples_use_forecast_as_of_deadline(spark, odd_dir):
    sql = f"""
        SELECT power_grid, datetime_begin, k.forecast, actual
        FROM ({sql_definition("load_error_as_known")}) k
        JOIN ({sql_definition("load_forecast_error")}) USING (power_grid, datetime_begin)
        WHERE k.forecast > 0 AND actual > 0
    """
    expected = run_sql(odd_dir, sql)
    assert_same_rows(
        build_load_examples(*read_load(spark, odd_dir))[expected.column_names], expected
    )


def test_load_model_beats_baseline_with_calibrated_prediction_interval(
    spark, large_dir
):
    train_df, test_df = split_train_test_by_time(
        materialize(build_load_examples(*read_load(spark, large_dir)))
    )
    model = LoadModel.fit(train_df)
    lower, upper = map(model.predict, model.band)
    scored = test_df.withColumns(
        {"guess": model.predict(), "lower": lower, "upper": upper}
    ).toPandas()
    train_pdf = train_df.toPandas()
    baseline_width = np.ptp(
        (train_pdf.actual - train_pdf.forecast).quantile([0.1, 0.9])
    )

    assert len(scored) >= 1000
    model_mae, baseline_mae = (
        (pred - scored.actual).abs().mean() for pred in (scored.guess, scored.forecast)
    )
    assert model_mae <= 0.85 * baseline_mae
    assert 0.7 <= scored.actual.between(scored.lower, scored.upper).mean() <= 0.9
    assert (scored.upper - scored.lower).mean() < baseline_width


def test_direction_model_meets_auc_and_brier_score_thresholds(deliveries):
    train_df, test_df = deliveries
    probability = DirectionModel.fit(train_df).predict()
    scored = test_df.select(
        went_up().alias("up"), probability.alias("chance")
    ).toPandas()
    base_rate = train_df.agg(avg(went_up().cast("int"))).first()[0]

    assert len(scored) >= 1000
    concordant_pairs = np.greater.outer(
        scored.chance[scored.up].values, scored.chance[~scored.up].values
    )
    assert concordant_pairs.mean() >= 0.62
    assert ((scored.chance - scored.up) ** 2).mean() < (
        (base_rate - scored.up) ** 2
    ).mean()


def test_closing_price_model_beats_short_vwap_baseline(deliveries):
    train_df, test_df = deliveries
    predictions = ClosingPriceModel.fit(train_df).predict(), col("vwap_short")
    mae_exprs = [avg(F.abs(pred - col("closing_price"))) for pred in predictions]
    for df in (test_df, test_df.where(F.abs("price_move") < 100)):
        model_mae, baseline_mae = df.agg(*mae_exprs).first()
        assert model_mae <= 0.98 * baseline_mae


def test_analogues_match_brute_force_nearest_days(curves):
    days = curves.collect()
    analogues = (
        find_analogues(curves)
        .toPandas()
        .set_index(["power_price_area", "price_date"])
        .sort_index()
    )
    for day in days:
        candidates = [
            other.curve for other in days if other is not day and other[1] <= day[1]
        ]
        expected_distances = np.sort(
            np.linalg.norm(np.subtract(candidates, day.curve), axis=1)
        )[:5]
        matches = analogues.loc[day[:2]].sort_values("match_rank")
        assert matches.distance.values == pytest.approx(expected_distances)


def test_curve_shapes_form_six_compact_clusters(curves):
    days = (
        cluster_curve_shapes(curves)
        .join(curves.drop("mean_spot"), curves.columns[:2])
        .toPandas()
    )
    shapes = np.stack(days.curve) - days.mean_spot.values[:, None]
    centroids = np.stack(
        [shapes[days.cluster_id == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = np.linalg.norm(shapes[:, None] - centroids[None], axis=2)

    assert days.distance.values == pytest.approx(
        distances[np.arange(len(days)), days.cluster_id]
    )
    assert (distances.argmin(axis=1) == days.cluster_id).mean() >= 0.95
    assert (days.distance**2).sum() <= 0.8 * ((shapes - shapes.mean(axis=0)) ** 2).sum()


def test_calibration_minimizes_huber_loss_with_outliers_and_heavy_tails(spark):
    rng = np.random.default_rng(1)
    forecast = rng.uniform(3000, 6000, 600)
    actual = 50 + 1.03 * forecast + rng.normal(0, 60, 600)
    actual[:20], actual[20:30] = 0, 90_000
    grids = {"faulty": (forecast, actual)}
    for i, size in enumerate([2, 3, 4, 5, 8, 200] * 3):
        noisy_actual = forecast[:size] + 300 * 10 ** (i // 6) * rng.standard_cauchy(
            size
        )
        grids[f"wild {i}"] = forecast[:size], noisy_actual
    rows = [
        (name, *pair)
        for name, xy in grids.items()
        for pair in np.transpose(xy).tolist()
    ]
    rows += [("constant", 5.0, 1.0), ("constant", 5.0, 2.0), ("constant", 6.0, None)]
    pairs_df = spark.createDataFrame(
        rows, "power_grid string, forecast double, actual double"
    )

    fits = {fit.power_grid: fit for fit in calibrate(pairs_df).collect()}
    assert fits["faulty"].n_periods == 600
    assert fits["faulty"].slope == pytest.approx(1.03, abs=0.01)
    expected_losses = {
        name: fit_huber_line(*points, 200)[2] for name, points in grids.items()
    }
    losses = {name: fit.mean_loss for name, fit in fits.items()}
    assert losses == pytest.approx(expected_losses, rel=1e-7, abs=1e-9)


def test_recovers_synthetic_regimes_without_test_set_leakage(spark):
    rng = np.random.default_rng(1)
    # The typical trend, distance from spot, choppiness and load surprise of each regime.
    centroids = {
        "calm": (1, 5, 1, 50),
        "trending": (9, 40, 3, 50),
        "stressed": (1, 20, 3, 900),
    }
    true_regimes = [list(centroids)[i % 3] for i in range(300)]
    rows = [
        (
            "A",
            hour(i),
            *(centroids[regime] * rng.uniform(0.9, 1.1, 4)).tolist(),
            100.0,
            close,
        )
        for i, regime in enumerate(true_regimes)
        for close in [110.0 if regime == "trending" and i < 240 else 90.0]
    ]
    columns = [
        "power_price_area",
        "datetime_begin",
        "ema_gap",
        "spot_gap",
        "choppiness",
    ]
    features_df = spark.createDataFrame(
        rows, [*columns, "known_delta", "flagged_price", "closing_price"]
    )
    result = collect_sorted_rows(
        label_regimes(features_df), "datetime_begin", "regime", "hit_rate"
    )
    assert [row[1:] for row in result] == [
        (regime, float(regime == "trending")) for regime in true_regimes
    ]


def test_regime_labels_match_feature_medians_on_historical_data(deliveries):
    train_df, _ = deliveries
    medians = (
        label_regimes(train_df).toPandas().groupby("regime").median(numeric_only=True)
    )
    assert medians.trend["trending"] > 2 * medians.trend["calm"]
    assert (
        medians.load_surprise["stressed"]
        > 2 * medians.load_surprise.drop("stressed").max()
    )


def test_injected_anomalies_rank_first(spark):
    rng = np.random.default_rng(1)
    contracts = [(i, "A", HOURLY_PRODUCT, hour(i + 4), None, None) for i in range(80)]
    executions = [
        (i, int(minute), int(rng.normal(10_000, 300)), int(rng.uniform(1000, 6000)))
        for i in range(80)
        for minute in rng.integers(0, 120, rng.integers(20, 40))
    ]
    executions += [
        (5, 60, 90_000, 5000),
        (6, 60, 10_000, 900_000),
        *[(7, 60, 10_000, 3000)] * 40,
    ]
    trades = [
        (trade_id, i, hour(i) + timedelta(minutes=minute), px, qty, hour(i))
        for trade_id, (i, minute, px, qty) in enumerate(executions)
    ]
    contracts_df = table(spark, "contract_info", contracts)
    patterns_df = trading_patterns(table(spark, "trades", trades), contracts_df)
    top_df = rank_anomalies(patterns_df).where("review_rank <= 3")
    expected = [
        (hour(9), "price_spike"),
        (hour(10), "large_trade"),
        (hour(11), "burst"),
    ]
    assert collect_sorted_rows(top_df, "datetime_begin", "main_pattern") == expected
