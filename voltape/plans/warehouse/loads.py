"""Warehouse load jobs for flows, forecasts, auction results, contracts and meter readings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType

from voltape.catalog import job
from voltape.functions.columns import all_not_null
from voltape.functions.times import shift_time
from voltape.names import AREA, INSERTED, PERIOD, UPDATED
from voltape.operators.revisions import get_latest_revisions_with_ties
from voltape.operators.spans import split_into_batches
from voltape.plans.load.series import SERIES_KEY
from voltape.plans.spot.reports import DAY_AHEAD_LABELS, DAY_AHEAD_SERIES_KEY
from voltape.sources.schemas import (
    AUDIT_COLUMNS,
    BIGINT,
    BOOLEAN,
    DECIMAL,
    FLOAT,
    TEXT,
    TIME,
    schema_of,
)
from voltape.sources.store import AppendTable, create_scratch_table
from voltape.sources.tables import read_table
from voltape.warehouse.changes import detect_sequential_changes, get_natural_key
from voltape.warehouse.conform import conform_batch
from voltape.warehouse.dimensions import Dimensions, rename_to_key_columns, key_column
from voltape.warehouse.loader import (
    LoadReport,
    append_all,
    append_changed_facts,
    insert_absent,
    append_with_audit_columns,
    create_working_copy,
)
from voltape.workspace.scratch import materialize

DAY_AHEAD_DIMENSIONS = [AREA, *DAY_AHEAD_LABELS]
# The first of the two auction loads includes rows inserted at least this long before their period.
FIRST_RUN_LEAD = timedelta(hours=6)

FORECAST_FACTS_SCHEMA = schema_of(
    revision_id=BIGINT,
    datetime_begin=TIME,
    **{key_column(name): BIGINT for name in SERIES_KEY},
    fact_value=DECIMAL,
    datetime_forecast=TIME,
    row_insert_datetime=TIME,
)
DAY_AHEAD_FACTS_SCHEMA = schema_of(
    revision_id=BIGINT,
    load_run=IntegerType(),
    datetime_begin=TIME,
    **{key_column(name): BIGINT for name in DAY_AHEAD_DIMENSIONS},
    own_trade=BOOLEAN,
    block_id=DECIMAL,
    fact_value=FLOAT,
    **AUDIT_COLUMNS,
)
METER_READINGS_SCHEMA = schema_of(
    revision_id=BIGINT,
    datetime_begin=TIME,
    **{name: TEXT for name in SERIES_KEY},
    fact_value=FLOAT,
    **AUDIT_COLUMNS,
)


def resolve_flow_keys(batches: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Conform flow batches for storage, with 32-bit values and surrogate keys for EIC codes."""
    return dimensions.resolve(conform_batch(batches, "fact_power_flow"), by_eic=True)


def backfill_forecasts(
    forecasts: DataFrame, table: AppendTable, dimensions: Dimensions
) -> LoadReport:
    """Backfill an empty table in one job, equivalent to one change-only load per insert time."""
    if table.last_load():
        raise ValueError(f"{table.name} already holds facts, so it can't be backfilled")
    batch = rename_to_key_columns(forecasts.filter(all_not_null(INSERTED)), SERIES_KEY)
    resolved = dimensions.resolve(conform_batch(batch, table.name))
    changed = detect_sequential_changes(
        resolved, get_natural_key(resolved, ["revision_id"]), INSERTED
    )
    return append_with_audit_columns(changed, table, batch.count())


def load_auction_results(
    day_ahead: DataFrame, table: AppendTable, dimensions: Dimensions, run_number: int
) -> LoadReport:
    """Load the latest revisions per series. Matching is null-safe, as most rows have no block ID."""
    latest = get_latest_revisions_with_ties(
        day_ahead, [*DAY_AHEAD_SERIES_KEY, PERIOD]
    ).drop(INSERTED)
    batch = rename_to_key_columns(latest, DAY_AHEAD_DIMENSIONS).withColumn(
        "load_run", lit(run_number)
    )
    lineage_columns = ["revision_id", "load_run"]
    return append_changed_facts(
        materialize(batch),
        table,
        dimensions,
        null_safe=True,
        uncompared=lineage_columns,
    )


@job
def load_flow_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending flows into a copy of the flow fact table and return the appended rows."""
    batch = read_table(spark, data_dir, "flow_batches").drop("batch_id")
    table = create_working_copy(spark, data_dir, "fact_power_flow")
    return append_changed_facts(
        batch, table, Dimensions.read(spark, data_dir), by_eic=True
    ).facts


@job
def load_forecast_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a forecast fact table, skipping unchanged revisions."""
    table = create_scratch_table(
        spark, "fact_consumption_forecast", FORECAST_FACTS_SCHEMA, PERIOD
    )
    forecasts = read_table(spark, data_dir, "load_forecast")
    return backfill_forecasts(forecasts, table, Dimensions.read(spark, data_dir)).rows


@job
def load_day_ahead_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load auction results in two overlapping runs; the second appends only new or changed rows."""
    day_ahead = read_table(spark, data_dir, "day_ahead")
    dimensions = Dimensions.read(spark, data_dir)
    table = create_scratch_table(
        spark, "fact_day_ahead", DAY_AHEAD_FACTS_SCHEMA, PERIOD
    )
    early_revisions = day_ahead.filter(
        col(INSERTED) <= shift_time(PERIOD, -FIRST_RUN_LEAD)
    )
    for run_number, batch in enumerate([early_revisions, day_ahead], start=1):
        load_auction_results(batch, table, dimensions, run_number)
    return table.read().drop(INSERTED, UPDATED)


@job
def insert_contracts_if_absent(
    spark: SparkSession,
    data_dir: str,
    conflict_key: tuple[str, ...] = (AREA, "prod", "dlvrystart"),
    n_loads: int = 2,
) -> DataFrame:
    """Insert contracts in batches, keeping the first contract for each ``conflict_key``."""
    contracts = read_table(spark, data_dir, "contract_info")
    table = create_scratch_table(spark, "contract_listing", contracts.schema)
    for batch in split_into_batches(contracts, col("contract_id"), n_loads):
        insert_absent(batch, table, conflict_key, offered_by=["contract_id"])
    return table.read()


@job
def bulk_append_load_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all meter readings to a new table, casting to its schema and adding audit columns."""
    table = create_scratch_table(spark, "meter_readings", METER_READINGS_SCHEMA, PERIOD)
    return append_all(
        read_table(spark, data_dir, "load_actual").drop(INSERTED), table
    ).rows
