"""Nearest-neighbour search and shape clustering for daily curves of 24 hourly spot prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    unix_date,
)

from voltape.catalog import job
from voltape.functions.columns import all_not_null
from voltape.functions.times import utc_date
from voltape.learning.analogue_search import search_analogues
from voltape.learning.fitting import fit_centroids, nearest_centroid, squared_distance
from voltape.names import AREA, PERIOD
from voltape.operators.groups import join_groups
from voltape.operators.neighbours import find_nearest_earlier_neighbours
from voltape.plans.spot.hourly import compute_hourly_spot
from voltape.sources.tables import read_table
from voltape.workspace.scratch import materialize

AREA_DAY_KEY = [AREA, "price_date"]
HOURS_PER_DAY = 24


def price_curves(spot: DataFrame) -> DataFrame:
    """Return the ``curve`` and ``mean_spot`` of each area and UTC date that has all 24 prices."""
    return (
        spot.filter(all_not_null("spot"))
        .groupBy(AREA, utc_date(PERIOD).alias("price_date"))
        .agg(
            sort_array(collect_list(struct(PERIOD, "spot")))["spot"].alias("curve"),
            avg("spot").alias("mean_spot"),
        )
        .filter(size("curve") == HOURS_PER_DAY)
    )


def find_analogues(
    curves: DataFrame, n_neighbours: int = 5, exact: bool = True
) -> DataFrame:
    """Find each curve's nearest neighbours in any area, on the same or an earlier date.

    The ``exact`` search is almost quadratic in the number of curves. The approximate search is
    roughly linear, but occasionally misses a true nearest neighbour.
    """
    if exact:
        numbered = curves.withColumn("day", unix_date("price_date"))
        matches = find_nearest_earlier_neighbours(
            numbered, AREA_DAY_KEY, "day", "curve", n_neighbours
        )
    else:
        matches = search_analogues(curves, n_neighbours)
    return matches.select(
        *AREA_DAY_KEY,
        "match_rank",
        col("match")[AREA].alias("match_area"),
        col("match")["price_date"].alias("match_date"),
        "distance",
    )


def cluster_curve_shapes(curves: DataFrame, n_clusters: int = 6) -> DataFrame:
    """Cluster the mean-centred curves with k-means and add each one's distance to its centroid."""
    shape = transform("curve", lambda price: price - col("mean_spot"))
    shapes = materialize(
        curves.select(*AREA_DAY_KEY, "mean_spot", shape.alias("shape"))
    )
    cluster_id = nearest_centroid("shape", fit_centroids(shapes, "shape", n_clusters))
    assigned = shapes.withColumn("cluster_id", cluster_id)
    # Fitted centroids lag one iteration behind their assignments, so recompute the means.
    means = array(*(avg(col("shape")[hour]) for hour in range(HOURS_PER_DAY)))
    centroids = assigned.groupBy("cluster_id").agg(means.alias("centre"))
    distance = sqrt(squared_distance("shape", "centre"))
    return join_groups(assigned, centroids, ["cluster_id"]).select(
        *AREA_DAY_KEY, "mean_spot", "cluster_id", distance.alias("distance")
    )


@job
def similar_price_days(
    spark: SparkSession, data_dir: str, exact: bool = False
) -> DataFrame:
    """For each area and day, find the five most similar spot-price curves up to that date."""
    curves = price_curves(compute_hourly_spot(read_table(spark, data_dir, "day_ahead")))
    return find_analogues(curves, exact=exact)


@job
def cluster_price_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group area-days into six clusters by the shape of their spot-price curve."""
    return cluster_curve_shapes(
        price_curves(compute_hourly_spot(read_table(spark, data_dir, "day_ahead")))
    )
