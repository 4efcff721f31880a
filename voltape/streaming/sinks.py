"""Exactly-once Parquet sink for streams, and staging of new rows for loading into a table."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from voltape.functions.times import utc_date
from voltape.operators.spans import TimeSpan
from voltape.sources.store import DATE, AppendTable, KeyedTable
from voltape.workspace.files import (
    CONCURRENT_WRITER_SETTINGS,
    PARQUET_SETTINGS,
    session_settings,
)

# The default state store keeps all state on the executor heap, which a backlog can exhaust.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "400",
    # Keep small runs cheap: checkpoint only the state changes and disable disk preallocation.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_INCREMENT = "increment"


def run_available_now(
    stream_df: DataFrame, folder: str, partition_by: Mapping[str, Column] | None = None
) -> DataFrame:
    """Process all available data, stop the query, and return the output of this and earlier runs.

    ``folder`` contains both the output and the checkpoint. Query failures propagate to the caller.
    """
    spark = stream_df.sparkSession
    partition_by = partition_by or {}
    output_df = stream_df.withColumns(dict(partition_by))
    n_cores = str(spark.sparkContext.defaultParallelism)
    settings = {
        **PARQUET_SETTINGS,
        # Streaming state cannot be repartitioned later or coalesced at runtime.
        "spark.sql.shuffle.partitions": n_cores,
        # Listing a backlog's files would otherwise launch one task per load.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": n_cores,
    }
    with session_settings(spark, settings):
        query = (
            output_df.writeStream.trigger(availableNow=True)
            .option("checkpointLocation", f"{folder}/checkpoint")
            .start(f"{folder}/rows", "parquet", "append", list(partition_by))
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
    return spark.read.schema(output_df.schema).parquet(f"{folder}/rows")


@dataclass(frozen=True)
class StagedOutput:
    """Staged stream output: ``new`` is the subset of ``landed`` not yet loaded into the table."""

    landed: DataFrame
    new: DataFrame

    def history(self, span: TimeSpan) -> DataFrame:
        """Return all staged rows, loaded or not, in the date partitions covered by the span."""
        return self.landed.filter(span.covers_date(DATE)).select(*self.new.columns)


def stage(
    stream_df: DataFrame,
    folder: str,
    table: AppendTable | KeyedTable,
    period_column: str | None = None,
) -> StagedOutput:
    """Stage a stream's available rows for the caller to apply to ``table`` in a single load.

    Rows are partitioned by the writer's load count, which advances only when a load commits, so
    they are returned as new again after a failure but never after a success. With
    ``period_column``, they are also partitioned by date, for ``StagedOutput.history``.
    """
    load_count = table.own_loads()
    partition_columns = {_INCREMENT: lit(load_count)} | (
        {DATE: utc_date(period_column)} if period_column else {}
    )
    with session_settings(
        stream_df.sparkSession, {} if period_column else CONCURRENT_WRITER_SETTINGS
    ):
        staged_df = run_available_now(stream_df, folder, partition_columns)
    return StagedOutput(
        staged_df,
        staged_df.filter(col(_INCREMENT) == load_count).select(*stream_df.columns),
    )
