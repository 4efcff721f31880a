"""CSV ingestion and export jobs."""

from pyspark.sql import DataFrame, SparkSession

from voltape.catalog import job
from voltape.sources.csv import parse_lines, read_csv, write_csv
from voltape.sources.schemas import DOUBLE, TEXT, TIME, schema_of
from voltape.sources.store import AppendTable
from voltape.sources.tables import read_table
from voltape.workspace.scratch import create_scratch_folder

TAPE_EXPORT_SCHEMA = schema_of(
    power_price_area=TEXT,
    datetime_begin=TIME,
    trade_exec_time=TIME,
    prod=TEXT,
    price=DOUBLE,
    qt=DOUBLE,
)


def ingest_tape(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse an external venue's export into typed trades and quarantine the rejected lines."""
    trades, rejected = parse_lines(lines, "line_text", TAPE_EXPORT_SCHEMA)
    AppendTable(lines.sparkSession, quarantine_path, rejected.schema).append(rejected)
    return trades.select("line_id", *TAPE_EXPORT_SCHEMA.names)


@job
def csv_tape_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest trade tape CSV exports as typed rows in UTC. Invalid values become null."""
    lines = read_table(spark, data_dir, "tape_lines")
    return ingest_tape(lines, f"{create_scratch_folder(spark, 'tape')}/quarantine")


@job
def csv_batch_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flow batches as headerless CSV files and read them back."""
    batches = read_table(spark, data_dir, "flow_batches")
    path = f"{create_scratch_folder(spark, 'exchange')}/flow_batches"
    write_csv(batches, path)
    return read_csv(spark, path, batches.schema)
