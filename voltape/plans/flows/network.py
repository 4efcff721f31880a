"""Hourly graph analysis of price areas: price coupling zones and import flow tracing.

Hours are independent, so each is processed in a single task. An hourly graph has one row per
border or area, so its size is bounded by the area dimension, regardless of fact table size.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from voltape.catalog import job
from voltape.functions.columns import all_not_null
from voltape.kernels.networks import imports_by_origin, label_components
from voltape.names import AREA, DELIVERY, PERIOD
from voltape.operators.groups import apply_to_groups
from voltape.plans.flows.current import (
    current_flows,
    expand_flow_directions,
    get_neighbour_pairs,
    read_flow_revisions,
)
from voltape.plans.spot.hourly import compute_hourly_spot
from voltape.sources.schemas import BIGINT, DOUBLE, TEXT, TIME, schema_of
from voltape.sources.tables import read_table

ZONES_SCHEMA = schema_of(
    power_price_area=TEXT, datetime_begin=TIME, zone_name=TEXT, zone_size=BIGINT
)
ORIGINS_SCHEMA = schema_of(
    power_price_area=TEXT, datetime_begin=TIME, origin_area=TEXT, mw=DOUBLE
)


def find_coupling_zones(
    spot: DataFrame, borders: DataFrame, tolerance: float = 1e-4
) -> DataFrame:
    """Assign each area with a spot price to its hourly price coupling zone.

    A zone is a connected component of bordering areas whose prices differ by less than
    ``tolerance``. It is named after its lexicographically smallest area.
    """

    def label_zones(hourly_edges: pa.Table) -> pa.Table:
        area_names, area_idx, neighbour_idx = _index_areas(hourly_edges)
        zone_labels = label_components(len(area_names), area_idx, neighbour_idx)
        periods = pa.repeat(hourly_edges[PERIOD][0], len(area_names))
        return pa.table(
            [
                area_names,
                periods,
                area_names.take(zone_labels),
                np.bincount(zone_labels)[zone_labels],
            ],
            ZONES_SCHEMA.names,
        )

    prices = spot.filter(all_not_null("spot"))
    neighbour_prices = prices.withColumnsRenamed(
        {AREA: "neighbour_area", "spot": "neighbour_spot"}
    )
    coupled_pairs = (
        prices.join(borders.filter(col(AREA) < col("neighbour_area")), AREA)
        .join(neighbour_prices, ["neighbour_area", PERIOD])
        .filter(F.abs(col("spot") - col("neighbour_spot")) < tolerance)
    )
    self_loops = prices.select(*DELIVERY, col(AREA).alias("neighbour_area"))
    edges = coupled_pairs.select(*self_loops.columns).unionByName(self_loops)
    return apply_to_groups(edges, [PERIOD], label_zones, ZONES_SCHEMA)


def import_origins(flows: DataFrame, min_megawatts: float = 0.05) -> DataFrame:
    """Attribute each area's hourly imports (``mw``) to the originating net exporters."""

    def trace_flows(hourly_flows: pa.Table) -> pa.Table:
        area_names, sender_idx, receiver_idx = _index_areas(hourly_flows)
        imports = imports_by_origin(
            len(area_names),
            sender_idx,
            receiver_idx,
            np.asarray(hourly_flows["outflow"]),
        )
        importer_idx, origin_idx = np.nonzero(imports > min_megawatts)
        periods = pa.repeat(hourly_flows[PERIOD][0], len(origin_idx))
        columns = [
            area_names.take(importer_idx),
            periods,
            area_names.take(origin_idx),
            imports[importer_idx, origin_idx],
        ]
        return pa.table(columns, ORIGINS_SCHEMA.names)

    net_flows = (
        expand_flow_directions(flows)
        .groupBy(PERIOD, AREA, "neighbour_area")
        .agg(F.sum("outflow").alias("outflow"))
        .filter(col("outflow") > 0)
    )
    return apply_to_groups(net_flows, [PERIOD], trace_flows, ORIGINS_SCHEMA)


@job
def price_coupling_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hourly zones of bordering areas that clear at the same price."""
    spot = compute_hourly_spot(read_table(spark, data_dir, "day_ahead"))
    return find_coupling_zones(
        spot, get_neighbour_pairs(read_flow_revisions(spark, data_dir))
    )


@job
def trace_import_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each area's hourly imports through transit areas back to their exporters."""
    return import_origins(current_flows(read_flow_revisions(spark, data_dir)))


def _index_areas(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the area names in code-point order, and the edge endpoints as indices into them."""
    endpoints = edges[AREA], edges["neighbour_area"]
    area_names = (
        pa.chunked_array([*endpoints[0].chunks, *endpoints[1].chunks]).unique().sort()
    )
    return area_names, *(
        np.asarray(pc.index_in(endpoint, area_names)) for endpoint in endpoints
    )
