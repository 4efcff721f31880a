"""Tests for approximate nearest-neighbour search over daily prices, against brute force."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import count, count_if

from voltape.learning import analogue_search
from voltape.learning.price_days import find_analogues, price_curves, similar_price_days
from voltape.plans.spot.hourly import hourly_spot_price

CURVES_SCHEMA = "power_price_area string, price_date date, curve array<double>"


def generate_prices(n_curves):
    """Generate curves with a base level, a daily cycle and enough noise to make the search hard."""
    rng = np.random.default_rng(0)
    daily_cycle = rng.normal(20, 6, (n_curves, 1)) * np.sin(np.arange(24) * np.pi / 12)
    return (
        rng.normal(80, 15, (n_curves, 1))
        + daily_cycle
        + rng.normal(0, 5, (n_curves, 24))
    )


def make_curves_df(spark, prices, n_areas):
    rows = [
        (f"area {i % n_areas}", date(2024, 1, 1) + timedelta(i // n_areas), curve)
        for i, curve in enumerate(prices.tolist())
    ]
    return spark.createDataFrame(rows, CURVES_SCHEMA)


def check_matches_and_get_recall(curves, matches_df):
    """Validate each day's match count, rank order and distances, then return the recall."""
    days = curves.collect()
    index_by_key = {day[:2]: i for i, day in enumerate(days)}
    prices = np.array([day.curve for day in days])
    dates = np.array([day.price_date.toordinal() for day in days])
    matches_by_day, hits = [[] for _ in days], []
    for row in matches_df.orderBy("match_rank").collect():
        matches_by_day[index_by_key[row[:2]]].append(row)
    for i, rows in enumerate(matches_by_day):
        distances = np.linalg.norm(prices - prices[i], axis=1)
        distances[dates > dates[i]] = distances[i] = np.inf
        nearest_distances = np.sort(distances[np.isfinite(distances)])[:5]
        match_indices = [index_by_key[row.match_area, row.match_date] for row in rows]
        assert [row.match_rank for row in rows] == list(
            range(1, len(nearest_distances) + 1)
        )
        assert (
            len(set(match_indices)) == len(match_indices)
            and (np.diff(distances[match_indices]) > -1e-9).all()
        )
        assert [row.distance for row in rows] == pytest.approx(
            distances[match_indices].tolist()
        )
        hits += [row.distance <= nearest_distances[-1] + 1e-6 for row in rows]
    return np.mean(hits or [True])


@pytest.fixture
def block_sizes(monkeypatch):
    """Record the total and new day counts for each block that the search compares."""
    sizes = []
    original_apply = analogue_search.apply_to_groups

    def record_and_apply(members, *args):
        counts_df = members.groupBy("block").agg(count("*"), count_if("fresh"))
        sizes.extend(counts_df.drop("block").collect())
        return original_apply(members, *args)

    monkeypatch.setattr(analogue_search, "apply_to_groups", record_and_apply)
    return sizes


def test_similar_price_days_has_high_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    curves = price_curves(hourly_spot_price(spark, data_dir))
    assert (
        check_matches_and_get_recall(curves, similar_price_days(spark, data_dir))
        >= 0.97
    )


def test_distance_computations_scale_near_linearly(spark, block_sizes):
    costs = []
    for n_curves in (400, 4_000):
        curves = make_curves_df(spark, generate_prices(n_curves), n_areas=20)
        assert (
            check_matches_and_get_recall(curves, find_analogues(curves, exact=False))
            >= 0.97
        )
        costs.append(sum(n_days * n_new for n_days, n_new in block_sizes))
        block_sizes.clear()
    assert costs[1] <= 16 * costs[0]


def test_block_size_is_bounded_with_many_duplicate_curves(spark, block_sizes):
    prices = generate_prices(900)
    prices[::3] = 80.0
    curves = make_curves_df(spark, prices, n_areas=2)
    assert (
        check_matches_and_get_recall(curves, find_analogues(curves, exact=False))
        >= 0.97
    )
    assert max(n_days for n_days, _ in block_sizes) <= 2 * analogue_search.BLOCK_DAYS


@pytest.mark.parametrize("n_curves", [0, 1, 7])
def test_short_history_has_full_recall(spark, n_curves):
    curves = make_curves_df(spark, generate_prices(n_curves), n_areas=1)
    assert (
        check_matches_and_get_recall(curves, find_analogues(curves, exact=False)) == 1
    )
