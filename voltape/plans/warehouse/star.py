"""Star schema with one table per dimension and one fact table for feeds with different schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from voltape.catalog import job
from voltape.names import AREA, GRID
from voltape.sources.schemas import BIGINT, BOOLEAN, DECIMAL, TEXT, TIME, schema_of
from voltape.sources.store import AppendTable, Table
from voltape.sources.tables import read_table
from voltape.warehouse.dimensions import (
    REGISTRY_DIMENSIONS,
    Dimensions,
    rename_to_key_columns,
    get_dimension_columns,
    key_column,
)
from voltape.warehouse.loader import LoadReport, append_all
from voltape.workspace.files import write_parquet
from voltape.workspace.scratch import create_scratch_folder

SERIES_FEEDS = ["day_ahead", "load_forecast", "load_actual"]
SERIES_DIMENSIONS = [
    *(AREA, GRID),
    *(
        "auction",
        "granularity",
        "trading_venue",
        "value_unit",
        "value_type",
        "data_provider",
    ),
]
SERIES_FACTS_SCHEMA = schema_of(
    feed=TEXT,
    revision_id=BIGINT,
    fact_id=BIGINT,
    datetime_begin=TIME,
    **{key_column(name): BIGINT for name in SERIES_DIMENSIONS},
    own_trade=BOOLEAN,
    block_id=BIGINT,
    fact_value=DECIMAL,
    datetime_forecast=TIME,
    row_insert_datetime=TIME,
)


def write_dimensions(
    labels: DataFrame, registries: Mapping[str, DataFrame], folder: str
) -> Dimensions:
    """Write a ``dim_<x>`` table for each registry and label dimension, preserving surrogate keys.

    A series dimension with no labels gets an empty table. Label dimensions whose names are not
    valid identifiers are skipped, since no key column could reference them.
    """
    dimension_names = {
        *SERIES_DIMENSIONS,
        *labels.agg(collect_set("dim_name")).first()[0],
    }
    for name in sorted(filter(str.isidentifier, dimension_names - set(registries))):
        members = labels.filter(col("dim_name") == name).select("label_sk", "label")
        write_parquet(
            members.toDF(key_column(name), name), f"{folder}/dim_{name}.parquet"
        )
    for name, registry in registries.items():
        write_parquet(registry, f"{folder}/dim_{name}.parquet")
    return Dimensions.read(labels.sparkSession, folder)


def get_series_table(
    spark: SparkSession, path: str, dimensions: Dimensions
) -> AppendTable:
    """Return the series fact table, with the unit defaulting to MW and ``own_trade`` to false."""
    defaults = {
        key_column("value_unit"): dimensions.key_of("value_unit", "MW"),
        "own_trade": False,
    }
    return AppendTable(
        spark, path, SERIES_FACTS_SCHEMA, "datetime_begin", defaults=defaults
    )


def load_feed(
    df: DataFrame, feed_name: str, table: Table, dimensions: Dimensions
) -> LoadReport:
    """Append a feed in one load, resolving each string column ``x`` to its key in ``dim_x``."""
    string_columns = [field.name for field in df.schema if field.dataType == TEXT]
    resolved = dimensions.resolve(rename_to_key_columns(df, string_columns))
    return append_all(resolved.withColumn("feed", lit(feed_name)), table)


def with_member_names(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Replace surrogate keys with member names (null if unmatched), preserving column order."""
    dimension_columns = get_dimension_columns(facts)
    joined = dimensions.with_names(facts, list(dimension_columns.values()), "left")
    return joined.select(*(dimension_columns.get(name, name) for name in facts.columns))


@job
def build_star_warehouse(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Build a star schema from the auction and load feeds and return its facts with member names."""
    folder = folder or create_scratch_folder(spark, "star")
    registries = {
        name: read_table(spark, data_dir, f"dim_{name}") for name in REGISTRY_DIMENSIONS
    }
    dimensions = write_dimensions(
        read_table(spark, data_dir, "dim_labels"), registries, folder
    )
    table = get_series_table(spark, f"{folder}/fact_series", dimensions)
    for feed_name in SERIES_FEEDS:
        load_feed(read_table(spark, data_dir, feed_name), feed_name, table, dimensions)
    return with_member_names(table.read(), dimensions)
