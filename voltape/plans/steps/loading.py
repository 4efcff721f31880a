"""Ingestion steps: text parsing, type casting, key lookup, change detection and writing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from voltape.catalog import job
from voltape.functions.parsing import parse_number, parse_time
from voltape.functions.times import HOUR, shift_time
from voltape.names import EXECUTED, INSERTED, PERIOD, UPDATED
from voltape.operators.revisions import get_latest_revisions
from voltape.operators.spans import split_into_batches, compute_time_span
from voltape.plans.load.series import SERIES_KEY, SERIES_PERIOD_KEY
from voltape.plans.warehouse.exchange import TAPE_EXPORT_SCHEMA
from voltape.plans.warehouse.loads import DAY_AHEAD_DIMENSIONS, resolve_flow_keys
from voltape.sources.csv import parse_lines, read_csv, write_csv
from voltape.sources.schemas import (
    AUDIT_COLUMNS,
    BIGINT,
    DECIMAL,
    FLOAT,
    TEXT,
    TIME,
    schema_of,
)
from voltape.sources.store import create_scratch_table
from voltape.sources.tables import read_table, read_tables
from voltape.warehouse import loader
from voltape.warehouse.changes import get_natural_key, filter_new_or_changed
from voltape.warehouse.conform import conform_batch
from voltape.warehouse.dimensions import Dimensions, rename_to_key_columns, key_column
from voltape.workspace.scratch import materialize, create_scratch_folder

METERED_FACTS_SCHEMA = schema_of(
    datetime_begin=TIME,
    **{key_column(name): BIGINT for name in SERIES_KEY},
    fact_value=FLOAT,
    **AUDIT_COLUMNS,
)
FORECAST_ARCHIVE_SCHEMA = schema_of(
    revision_id=BIGINT,
    datetime_begin=TIME,
    datetime_forecast=TIME,
    **dict.fromkeys(SERIES_KEY, TEXT),
    fact_value=DECIMAL,
    **AUDIT_COLUMNS,
)


@job
def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV tape's raw timestamp strings alongside their parsed values."""
    parsed = parse_time(PERIOD).alias("begins_at"), parse_time(EXECUTED).alias(
        "executed_at"
    )
    return _tape_texts(spark, data_dir).select("line_id", PERIOD, EXECUTED, *parsed)


@job
def coerce_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV tape's raw price and quantity strings alongside their parsed values."""
    parsed = parse_number("price").alias("eur_per_mwh"), parse_number("qt").alias("mw")
    return _tape_texts(spark, data_dir).select("line_id", "price", "qt", *parsed)


@job
def csv_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the contract listing, including free-text remarks, through CSV with headers."""
    contracts = read_table(spark, data_dir, "contract_info")
    path = f"{create_scratch_folder(spark, 'exchange')}/contracts"
    write_csv(contracts, path, header=True)
    return read_csv(spark, path, contracts.schema, header=True)


@job
def conform_fact_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the auction results to the column types of their fact table."""
    batch = rename_to_key_columns(
        read_table(spark, data_dir, "day_ahead"), DAY_AHEAD_DIMENSIONS
    )
    return conform_batch(batch, "fact_day_ahead")


@job
def resolve_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the seven dimension keys of the conformed auction results by member name."""
    resolved = Dimensions.read(spark, data_dir).resolve(
        conform_fact_types(spark, data_dir)
    )
    keys = map(key_column, DAY_AHEAD_DIMENSIONS)
    return resolved.select(
        "revision_id", PERIOD, *keys, "own_trade", "block_id", "fact_value"
    )


@job
def resolve_by_eic_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the area and grid keys of the conformed flow batches by EIC code."""
    batches = read_table(spark, data_dir, "flow_batches")
    return resolve_flow_keys(batches, Dimensions.read(spark, data_dir))


@job
def resolve_role_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pending flows per pair of source and destination area keys."""
    area_keys = ["dim_power_price_area_sk_from", "dim_power_price_area_sk_to"]
    area_pairs = read_table(spark, data_dir, "flow_batches").select(*area_keys)
    resolved = Dimensions.read(spark, data_dir).resolve(area_pairs, by_eic=True)
    return resolved.groupBy(*area_keys).agg(count("*").alias("n_rows"))


@job
def batch_time_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored flow facts within the time span of the pending batches."""
    batches, stored = read_tables(spark, data_dir, "flow_batches", "fact_power_flow")
    return stored.filter(compute_time_span(batches, PERIOD).covers(PERIOD))


@job
def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending flows that differ from their latest stored revision, with their batch ID."""
    incoming = resolve_by_eic_code(spark, data_dir)
    stored = batch_time_slice(spark, data_dir)
    return filter_new_or_changed(
        incoming, stored, get_natural_key(incoming, ["batch_id"])
    )


@job
def append_changed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the meter readings that arrived within an hour, then reload all to append corrections."""
    readings = read_table(spark, data_dir, "load_actual")
    dimensions = Dimensions.read(spark, data_dir)
    table = create_scratch_table(
        spark, "fact_consumption_actual", METERED_FACTS_SCHEMA, PERIOD
    )
    for batch in (readings.filter(col(INSERTED) <= shift_time(PERIOD, HOUR)), readings):
        latest = get_latest_revisions(batch, SERIES_PERIOD_KEY).drop(
            "revision_id", INSERTED
        )
        loader.append_changed_facts(
            materialize(rename_to_key_columns(latest, SERIES_KEY)), table, dimensions
        )
    return table.read().drop(INSERTED, UPDATED)


@job
def insert_if_absent(spark: SparkSession, data_dir: str, n_loads: int = 2) -> DataFrame:
    """Insert the first fact per strategy, delivery and value type, ignoring later conflicts."""
    facts = read_table(spark, data_dir, "fact_signal")
    table = create_scratch_table(spark, "first_signals", facts.schema, PERIOD)
    conflict_key = [PERIOD, "value_type", "dim_power_price_area_sk", "dim_strategy_sk"]
    for batch in split_into_batches(facts, col("fact_id"), n_loads):
        loader.insert_absent(batch, table, conflict_key, offered_by=["fact_id"])
    return table.read()


@job
def bulk_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all forecast revisions to an archive table with a different column order and types."""
    table = create_scratch_table(
        spark, "forecast_archive", FORECAST_ARCHIVE_SCHEMA, PERIOD
    )
    forecasts = read_table(spark, data_dir, "load_forecast").drop(INSERTED)
    return loader.append_all(forecasts, table).facts


def _tape_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    string_schema = schema_of(**dict.fromkeys(TAPE_EXPORT_SCHEMA.names, TEXT))
    raw_fields, _ = parse_lines(
        read_table(spark, data_dir, "tape_lines"), "line_text", string_schema
    )
    return raw_fields
