"""Single-writer Parquet tables that are updated through atomic, append-only loads.

Each load is written to a hidden staging directory and then renamed to ``load=<n>``, so readers
never see a partial load. Committed files are never modified or deleted. Each load includes a
metadata file of cumulative table statistics, so writers need not list or scan all earlier loads.
"""

from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_micros
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from voltape.functions.times import utc_date
from voltape.operators.groups import Ordering, find_changed_rows, join_groups
from voltape.operators.picking import get_last_rows
from voltape.operators.spans import TimeSpan
from voltape.sources.schemas import BIGINT, TIME
from voltape.workspace.files import Folder, TempFolder, write_parquet
from voltape.workspace.scratch import create_scratch_folder

LOAD = "load"
DATE = "period_date"
DELETED = "is_deleted"

_TOTALS_FILE = "_totals.json"


@dataclass(frozen=True)
class AppendResult:
    """The rows written by a single append, and their count."""

    rows: DataFrame
    n_rows: int


class Table(Protocol):
    """Table interface required by the fact loader. See ``AppendTable`` for method documentation.

    ``defaults`` lists the columns that the table populates when they are missing from a load.
    """

    name: str
    schema: StructType
    period: str | None
    defaults: Collection[str]

    def read(self, within: TimeSpan | None = None) -> DataFrame: ...

    def greatest(self, column: str) -> int | None: ...

    def append(
        self, df: DataFrame, generated_columns: Mapping[str, Column] | None = None
    ) -> AppendResult: ...


def conform_to_table_schema(
    table: Table, df: DataFrame, generated_columns: Mapping[str, Column] | None
) -> DataFrame:
    """Add the generated columns, then order and cast the columns to match the table schema."""
    enriched_df = df.withColumns(dict(generated_columns or {}))
    present_fields = (
        column for column in table.schema if column.name in enriched_df.columns
    )
    return enriched_df.select(
        *(col(column.name).cast(column.dataType) for column in present_fields)
    )


def as_number(column: StructField) -> Column:
    """Convert a timestamp column to epoch microseconds; return an integer column unchanged."""
    return unix_micros(column.name) if column.dataType == TIME else col(column.name)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table.

    If ``period`` is set, the table is partitioned by that column's UTC date. Loads are counted
    per ``writer``, so jobs that write to the same table in turn can each track their own progress.
    Columns missing from a load are filled from ``defaults``, or with null if there is no default.
    """

    spark: SparkSession
    path: str
    schema: StructType
    period: str | None = None
    writer: str = "loader"
    defaults: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self):
        Folder(self.spark, self.path).create()

    @property
    def name(self) -> str:
        """The last component of the table path."""
        return self.path.rstrip("/").rpartition("/")[2]

    def last_load(self) -> int:
        """Return the latest load ID, or 0 if the table is empty. Load IDs are consecutive."""
        folder = Folder(self.spark, self.path)
        upper_bound = 1
        while folder.holds(f"{LOAD}={upper_bound}"):
            upper_bound *= 2
        load_ids = range(1, upper_bound)
        return bisect_left(
            load_ids,
            True,
            upper_bound // 2,
            key=lambda n: not folder.holds(f"{LOAD}={n}"),
        )

    def own_loads(self) -> int:
        """Return the number of loads committed by this writer."""
        return self._totals(self.last_load())["loads"].get(self.writer, 0)

    def greatest(self, column: str) -> int | None:
        """Return the max of a bigint or timestamp (in microseconds) column, or None if it has none."""
        return self._totals(self.last_load())["greatest"].get(column)

    def path_of(self, load_ids: range) -> str:
        """Return a glob matching the given loads' directories, to avoid listing the others."""
        return f"{self.path}/{LOAD}={{{','.join(map(str, load_ids))}}}"

    def read(self, within: TimeSpan | None = None, after_load: int = 0) -> DataFrame:
        """Read the committed rows, optionally filtered by period or to loads after ``after_load``."""
        return self.read_with_load(within, after_load).drop(LOAD)

    def read_with_load(
        self, within: TimeSpan | None = None, after_load: int = 0
    ) -> DataFrame:
        """Like ``read``, but include each row's load ID in the ``LOAD`` column."""
        load_ids = range(after_load + 1, self.last_load() + 1)
        predicate = lit(True)
        if within is not None and self.period is not None:
            load_ids = self._loads_reaching(load_ids, within)
            predicate = within.covers_date(DATE) & within.covers(self.period)
        output_schema = StructType([*self.schema, StructField(LOAD, BIGINT)])
        if not load_ids:
            return _create_empty_df(self.spark, output_schema)
        reader = self.spark.read.schema(
            StructType([*output_schema, StructField(DATE, DateType())])
        )
        path = self.path if load_ids.start == 1 else self.path_of(load_ids)
        df = reader.option("basePath", self.path).parquet(path)
        # Spark treats reads of the same path as the same data; the load bound distinguishes snapshots.
        return df.filter(predicate & (col(LOAD) < load_ids.stop)).select(
            *output_schema.names
        )

    def append(
        self, df: DataFrame, generated_columns: Mapping[str, Column] | None = None
    ) -> AppendResult:
        """Append the rows atomically and read them back. Empty input does not create a load.

        ``generated_columns`` are evaluated in the write tasks, after the last shuffle, so that
        row IDs stay unique even if upstream tasks are retried.
        """
        previous_load_id = self.last_load()
        staging_root = TempFolder(self.spark, self.path, "_staging")
        staging_dir = Folder(self.spark, f"{staging_root.path}/rows")
        try:
            n_rows, max_values = self._write(
                df, generated_columns or {}, staging_dir.path
            )
            if n_rows:
                staging_dir.write_note(
                    _TOTALS_FILE, self._totals_after(previous_load_id, max_values)
                )
                staging_dir.rename_to(
                    Folder(self.spark, f"{self.path}/{LOAD}={previous_load_id + 1}")
                )
        finally:
            staging_root.discard()
        return AppendResult(self.read(after_load=previous_load_id), n_rows)

    def _write(
        self, df: DataFrame, generated_columns: Mapping[str, Column], path: str
    ) -> tuple[int, dict[str, int]]:
        """Write the rows and return the row count and column maxima observed during the write."""
        missing_columns = set(self.schema.names) - {*df.columns, *generated_columns}
        df = df.withColumns(
            {name: lit(self.defaults.get(name)) for name in missing_columns}
        )
        partition_columns = {DATE: utc_date(self.period)} if self.period else {}
        if partition_columns:
            # Rebalance to write few files per date while still splitting very large dates.
            df = df.withColumns(partition_columns).hint("rebalance", col(DATE))
        stats_fields = [
            column for column in self.schema if column.dataType in (BIGINT, TIME)
        ]
        max_exprs = (
            F.max(as_number(column)).alias(column.name) for column in stats_fields
        )
        observation = Observation()
        conformed_df = conform_to_table_schema(self, df, generated_columns).observe(
            observation, count("*").alias(LOAD), *max_exprs
        )
        write_parquet(
            conformed_df.withColumns(partition_columns), path, list(partition_columns)
        )
        metrics = {
            name: value for name, value in observation.get.items() if value is not None
        }
        return metrics.pop(LOAD, 0), metrics

    def _totals(self, load_id: int) -> dict[str, dict[str, int]]:
        """Return the per-writer load counts and column maxima, up to and including ``load_id``."""
        totals = Folder(self.spark, self.path).read_note(
            f"{LOAD}={load_id}/{_TOTALS_FILE}"
        )
        if load_id and not totals:
            raise FileNotFoundError(
                f"load {load_id} of {self.name} has no {_TOTALS_FILE}"
            )
        return totals or {"loads": {}, "greatest": {}}

    def _totals_after(
        self, previous_load_id: int, max_values: Mapping[str, int]
    ) -> dict:
        totals = self._totals(previous_load_id)
        totals["loads"][self.writer] = totals["loads"].get(self.writer, 0) + 1
        for name, value in max_values.items():
            totals["greatest"][name] = max(value, totals["greatest"].get(name, value))
        return totals

    def _loads_reaching(self, load_ids: range, span: TimeSpan) -> range:
        """Prune the leading loads whose periods all precede the span."""

        def reaches_span_start(load_id: int) -> bool:
            max_period = self._totals(load_id)["greatest"].get(self.period)
            return None not in (max_period, span.first) and max_period >= span.first

        return (
            load_ids
            if span.has_nulls
            else load_ids[bisect_left(load_ids, True, key=reaches_span_start) :]
        )


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    columns = (lit(None).cast(column.dataType).alias(column.name) for column in schema)
    return spark.range(1).select(*columns).limit(0)


def create_scratch_table(
    spark: SparkSession, name: str, schema: StructType, period_column: str | None = None
) -> AppendTable:
    """Create an empty table in the shared scratch directory, kept for the application's lifetime."""
    return AppendTable(
        spark, f"{create_scratch_folder(spark, 'table')}/{name}", schema, period_column
    )


class KeyedTable:
    """A merge-on-read table with one row per key.

    A merge appends only changed rows and tombstones for deleted keys, so its cost scales with the
    change. Reads return the latest version of each key. ``period_column`` must be a key column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        period_column: str | None = None,
    ):
        if period_column is not None and period_column not in keys:
            raise ValueError(
                f"the period {period_column} must be one of the keys {list(keys)}"
            )
        self.schema = schema
        self.keys = list(keys)
        changelog_schema = StructType([*schema, StructField(DELETED, BooleanType())])
        self._entries = AppendTable(spark, path, changelog_schema, period_column)

    def own_loads(self) -> int:
        """Return the number of merges that have changed the table."""
        return self._entries.own_loads()

    def read(self, within: TimeSpan | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by period."""
        latest_df = get_last_rows(
            self._entries.read_with_load(within), Ordering(self.keys, [LOAD])
        )
        return latest_df.filter(~col(DELETED)).select(*self.schema.names)

    def merge(
        self,
        source_df: DataFrame,
        replacing: DataFrame | None = None,
        within: TimeSpan | None = None,
    ) -> int:
        """Upsert ``source_df`` (one row per key) and return the number of keys changed.

        Keys in ``replacing`` that are missing from the source are deleted. If ``within`` is set,
        only target rows in that span are read, so it must cover every key in both inputs.
        """
        source_df = source_df.select(*self.schema.names)
        target_df = self.read(within)
        changes_df = find_changed_rows(source_df, target_df, self.keys).withColumn(
            DELETED, lit(False)
        )
        if replacing is not None:
            replaced_df = join_groups(
                target_df, replacing.select(*self.keys), self.keys, "left_semi"
            )
            deleted_df = join_groups(
                replaced_df, source_df.select(*self.keys), self.keys, "left_anti"
            )
            changes_df = changes_df.unionByName(
                deleted_df.withColumn(DELETED, lit(True))
            )
        return self._entries.append(changes_df).n_rows
