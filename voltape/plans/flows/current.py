"""Current flows per border, direction and hour, and the balances derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    stack,
    unix_micros,
)

from voltape.catalog import job
from voltape.functions.columns import all_not_null
from voltape.functions.numbers import falls_below, finite_or_null
from voltape.functions.times import utc_date
from voltape.names import AREA, DELIVERY, INSERTED, PERIOD, VALUE
from voltape.operators.revisions import get_latest_revisions
from voltape.operators.spans import split_into_batches, compute_time_span
from voltape.plans.spot.hourly import compute_hourly_spot
from voltape.sources.store import KeyedTable
from voltape.sources.tables import read_table, read_tables
from voltape.workspace.scratch import create_scratch_folder

FLOW_KEY = [PERIOD, "from_area", "to_area"]


def select_flow_revisions(facts: DataFrame, areas: DataFrame) -> DataFrame:
    """Join flow facts to area names, keeping only flows between two different known areas.

    Rows with a null period are dropped, and non-finite values are replaced with null.
    """
    flows = facts.filter(all_not_null(PERIOD))
    for side in ("from", "to"):
        join_key = f"dim_power_price_area_sk_{side}"
        area_lookup = areas.select(
            col("dim_power_price_area_sk").alias(join_key),
            col(AREA).alias(f"{side}_area"),
        )
        flows = flows.join(area_lookup, join_key)
    is_cross_border = col("dim_power_price_area_sk_from") != col(
        "dim_power_price_area_sk_to"
    )
    megawatts = finite_or_null(col(VALUE).cast("double"))
    return flows.filter(is_cross_border).select(
        *FLOW_KEY, megawatts.alias("mw"), "fact_id", INSERTED
    )


def read_flow_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flow and area tables from ``data_dir`` and apply ``select_flow_revisions``."""
    return select_flow_revisions(
        *read_tables(spark, data_dir, "fact_power_flow", "dim_power_price_area")
    )


def current_flows(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each flow, even if its value is null."""
    return get_latest_revisions(revisions, FLOW_KEY, tie_breaker="fact_id")


def merge_flows(table: KeyedTable, revisions: DataFrame) -> int:
    """Upsert revisions into the current flows table and return the number of changed rows.

    Revisions may arrive out of order.
    """
    span = compute_time_span(revisions, PERIOD)
    return table.merge(
        current_flows(table.read(span).unionByName(revisions)), within=span
    )


def expand_flow_directions(flows: DataFrame) -> DataFrame:
    """Unpivot each flow into one row per area, with a signed ``outflow`` to ``neighbour_area``."""
    return flows.select(
        PERIOD,
        stack(
            lit(2), "from_area", "to_area", "mw", "to_area", "from_area", -col("mw")
        ).alias(AREA, "neighbour_area", "outflow"),
    )


def get_neighbour_pairs(flows: DataFrame) -> DataFrame:
    """Return the distinct pairs of areas connected by a flow, in both directions."""
    return expand_flow_directions(flows).select(AREA, "neighbour_area").distinct()


def compute_net_positions(flows: DataFrame) -> DataFrame:
    """Compute hourly exports and imports per area. A negative flow runs in reverse."""
    exports = F.sum(greatest("outflow", lit(0.0)))
    imports = F.sum(greatest(-col("outflow"), lit(0.0)))
    return (
        expand_flow_directions(flows.filter(all_not_null("mw")))
        .groupBy(*DELIVERY)
        .agg(
            exports.alias("export_mw"),
            imports.alias("import_mw"),
            (exports - imports).alias("net_export_mw"),
            count_distinct("neighbour_area").alias("n_neighbours"),
        )
    )


def compute_congestion_rents(flows: DataFrame, spot: DataFrame) -> DataFrame:
    """Compute daily rent per border: energy times the spot spread (receiver minus sender)."""
    priced_flows = flows.filter(col("mw") > 0)
    for side in ("from", "to"):
        prices = spot.withColumnsRenamed({AREA: f"{side}_area", "spot": f"{side}_spot"})
        priced_flows = priced_flows.join(prices, [f"{side}_area", PERIOD], "left")
    spread = col("to_spot") - col("from_spot")
    return priced_flows.groupBy(
        "from_area", "to_area", utc_date(PERIOD).alias("flow_date")
    ).agg(
        count("*").alias("n_hours"),
        F.sum("mw").alias("energy_mwh"),
        count(spread).alias("n_priced"),
        count_if(falls_below(spread, 0)).alias("n_adverse"),
        F.sum(col("mw") * spread).alias("rent"),
    )


@job
def upsert_current_flows(
    spark: SparkSession, data_dir: str, n_loads: int = 2
) -> DataFrame:
    """Build the current flows table by upserting revisions in ``n_loads`` incremental batches."""
    revisions = read_flow_revisions(spark, data_dir)
    path = f"{create_scratch_folder(spark, 'flows')}/current_flows"
    table = KeyedTable(spark, path, revisions.schema, FLOW_KEY, PERIOD)
    for batch in split_into_batches(revisions, unix_micros(INSERTED), n_loads):
        merge_flows(table, batch)
    return table.read()


@job
def area_net_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each price area's hourly imports, exports and net position."""
    return compute_net_positions(current_flows(read_flow_revisions(spark, data_dir)))


@job
def border_congestion_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each border's daily congestion rent at spot prices and its adverse flow count."""
    spot = compute_hourly_spot(read_table(spark, data_dir, "day_ahead"))
    return compute_congestion_rents(
        current_flows(read_flow_revisions(spark, data_dir)), spot
    )
