"""Table load strategies: append changed rows, insert if absent, and append all rows.

All three are append-only. Each load is atomic, and failures propagate to the caller.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    nullif,
    timestamp_micros,
)
from pyspark.sql.types import DataType

from voltape.functions.columns import all_not_null, require_columns
from voltape.functions.numbers import sum_or_zero
from voltape.functions.parsing import build_cast_expressions
from voltape.functions.times import EPOCH, to_micros
from voltape.names import INSERTED, PERIOD, UPDATED, VALUE
from voltape.operators.groups import Ordering, repartition_by_row_count
from voltape.operators.picking import get_first_rows
from voltape.operators.spans import TimeSpan, time_span_aggregates, compute_time_span
from voltape.sources.csv import NULL_TEXT
from voltape.sources.schemas import SCHEMAS, TEXT, types_of
from voltape.sources.store import AppendTable, Table, create_scratch_table
from voltape.sources.tables import read_table
from voltape.warehouse.changes import get_natural_key, filter_new_or_changed
from voltape.warehouse.conform import infer_fact_types
from voltape.warehouse.dimensions import Dimensions

FACT_ID = "fact_id"
GENERATED_COLUMNS = (FACT_ID, INSERTED, UPDATED)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """A load's input and appended row counts, with the appended rows read back from the table.

    ``n_unfit`` counts the input values that became null because they failed to cast.
    """

    n_offered: int
    n_appended: int
    rows: DataFrame
    n_unfit: int = 0

    @property
    def facts(self) -> DataFrame:
        """The appended rows without the generated ID and audit timestamps."""
        return self.rows.drop(*GENERATED_COLUMNS)


def create_working_copy(
    spark: SparkSession, data_dir: str, table_name: str
) -> AppendTable:
    """Copy an input table to a scratch table, so loads don't modify the original."""
    schema = SCHEMAS[table_name]
    period_col = PERIOD if PERIOD in schema.names else None
    table = create_scratch_table(spark, table_name, schema, period_col)
    table.append(read_table(spark, data_dir, table_name))
    return table


def append_with_audit_columns(
    df: DataFrame,
    table: Table,
    n_input_rows: int,
    key: str = FACT_ID,
    revision: Column | int = 0,
) -> LoadReport:
    """Append rows, generating the table's surrogate ``key`` and audit timestamps if missing.

    Generated keys are unique but not consecutive. Keys and timestamps exceed all stored ones,
    regardless of clock skew. Each row's timestamp is offset by a further ``revision``
    microseconds. Columns with table defaults are left for the table to fill.
    """
    missing_cols = set(table.schema.names) - {*df.columns, *table.defaults}
    generated_cols = {}
    if key in missing_cols:
        generated_cols[key] = monotonically_increasing_id() + (
            (table.greatest(key) or 0) + 1
        )
    if audit_cols := missing_cols & {INSERTED, UPDATED}:
        last_inserted_micros = (
            table.greatest(INSERTED) if INSERTED in table.schema.names else None
        )
        now_micros = max(
            to_micros(datetime.now(UTC) - EPOCH), (last_inserted_micros or 0) + 1
        )
        generated_cols |= dict.fromkeys(
            audit_cols, timestamp_micros(lit(now_micros) + revision)
        )
    load = table.append(df, generated_cols)
    log.info(
        "%s: appended %d of %d offered rows", table.name, load.n_rows, n_input_rows
    )
    return LoadReport(n_input_rows, load.n_rows, load.rows)


def append_changed_facts(
    batch_df: DataFrame,
    table: Table,
    dimensions: Dimensions,
    *,
    by_eic: bool = False,
    null_safe: bool = False,
    uncompared: Sequence[str] = (),
    types: Mapping[str, DataType] | None = None,
) -> LoadReport:
    """Cast a batch, resolve its surrogate keys, and append the new or changed rows.

    Only stored facts within the batch's period range are compared.

    Args:
        by_eic: Look up areas and grids by EIC code instead of name.
        null_safe: Use null-safe equality, so rows with unknown members aren't appended again.
        uncompared: Additional columns to store but exclude from change detection.
        types: Overrides for the types inferred from column names.
    """
    require_columns(batch_df, [PERIOD, VALUE], f"the batch for {table.name}")
    _reject_unknown_columns(batch_df, table)
    typed_df, span, n_cast_failures = _cast_and_profile_batch(
        batch_df, infer_fact_types(batch_df, table.name, types), table
    )
    resolved_df = dimensions.resolve(typed_df, by_eic)
    changed_df = filter_new_or_changed(
        resolved_df,
        table.read(span),
        get_natural_key(resolved_df, uncompared),
        null_safe,
    )
    return replace(
        append_with_audit_columns(changed_df, table, span.n_rows),
        n_unfit=n_cast_failures,
    )


def insert_absent(
    batch_df: DataFrame,
    table: Table,
    conflict_key: Sequence[str],
    offered_by: Sequence[str] = (),
    key: str = FACT_ID,
    same_period: bool = False,
) -> LoadReport:
    """Insert the first row, ordered by ``offered_by``, for each conflict key not in the table.

    Ties are broken by the remaining columns in ascending order. Keys containing a null never
    conflict. The lookup is limited to the batch's period range if the table's period column is
    part of the key, or if ``same_period`` guarantees that rows with equal keys share a period.
    """
    require_columns(
        batch_df, [*conflict_key, *offered_by], f"the batch for {table.name}"
    )
    _reject_unknown_columns(batch_df, table)
    can_prune = table.period is not None and (
        same_period or table.period in conflict_key
    )
    span = compute_time_span(batch_df, table.period) if can_prune else None
    has_complete_key = all_not_null(*conflict_key)
    tiebreak_cols = [
        name for name in batch_df.columns if name not in (*conflict_key, *offered_by)
    ]
    n_input_rows = span.n_rows if span else batch_df.count()
    keyed_df = repartition_by_row_count(
        batch_df.filter(has_complete_key), conflict_key, n_input_rows
    )
    deduplicated_df = get_first_rows(
        keyed_df, Ordering(conflict_key, [*offered_by, *tiebreak_cols])
    )
    new_df = deduplicated_df.join(table.read(span), list(conflict_key), "left_anti")
    return append_with_audit_columns(
        new_df.unionByName(batch_df.filter(~has_complete_key)), table, n_input_rows, key
    )


def append_all(batch_df: DataFrame, table: Table) -> LoadReport:
    """Cast all rows to the table's schema and append them.

    Columns are matched by name, and the table fills any missing ones. The exact string ``None``
    is treated as null, as it is in CSV batches.
    """
    _reject_unknown_columns(batch_df, table)
    string_cols = [field.name for field in batch_df.schema if field.dataType == TEXT]
    cleaned_df = batch_df.withColumns(
        {name: nullif(name, lit(NULL_TEXT)) for name in string_cols}
    )
    typed_df, span, n_cast_failures = _cast_and_profile_batch(
        cleaned_df, types_of(table.schema), table
    )
    return replace(
        append_with_audit_columns(typed_df, table, span.n_rows), n_unfit=n_cast_failures
    )


def _reject_unknown_columns(batch_df: DataFrame, table: Table) -> None:
    unknown_cols = [name for name in batch_df.columns if name not in table.schema.names]
    if unknown_cols:
        raise ValueError(f"{table.name} has no columns named {', '.join(unknown_cols)}")


def _cast_and_profile_batch(
    batch_df: DataFrame, types: Mapping[str, DataType], table: Table
) -> tuple[DataFrame, TimeSpan, int]:
    """Return the cast batch, plus its time span and cast failure count computed in one pass."""
    cast_exprs = build_cast_expressions(batch_df, types)
    failure_flags = (
        all_not_null(name) & expr.isNull() for name, expr in cast_exprs.items()
    )
    failures_per_row = sum((flag.cast("int") for flag in failure_flags), lit(0))
    period = cast_exprs.get(PERIOD, lit(None)).try_cast("timestamp")
    profile_df = batch_df.select(period.alias(PERIOD), failures_per_row.alias("n_lost"))
    *span_fields, n_cast_failures = profile_df.agg(
        *time_span_aggregates(PERIOD), sum_or_zero("n_lost")
    ).first()
    if n_cast_failures:
        log.warning(
            "%s: %d offered values don't fit their type and are null",
            table.name,
            n_cast_failures,
        )
    return batch_df.withColumns(cast_exprs), TimeSpan(*span_fields), n_cast_failures
