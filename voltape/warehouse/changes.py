"""Change detection: find incoming facts that differ from their latest stored revision.

A fact's natural key is every column except its value, audit timestamps and forecast issue time.
Rows written for the same key in a single load tie as its latest revision.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    size,
    when,
    xxhash64,
)

from voltape.functions.columns import all_not_null
from voltape.kernels.batches import with_group_starts
from voltape.names import INSERTED, UPDATED, VALUE
from voltape.operators.groups import CHUNK, Ordering, join_groups, split_groups
from voltape.operators.revisions import get_latest_revisions_with_ties
from voltape.operators.running import last_known, lag, with_running_columns
from voltape.operators.scanning import sort_within_groups
from voltape.workspace.scratch import materialize

# Stored with a fact, but excluded from change detection.
IGNORED_COLUMNS = (INSERTED, UPDATED, "datetime_forecast", "forecast_datetime")

# Sentinel for null in values cast to string. Like null, it is never treated as a match.
_MISSING = ""
# Source of a set of values, in processing order: previous chunk, stored table, incoming batch.
_CARRIED, _STORED, _OFFERED = range(3)


def get_natural_key(
    batch_df: DataFrame, excluded_cols: Sequence[str] = ()
) -> list[str]:
    """Return the batch columns that identify a fact."""
    return [
        name
        for name in batch_df.columns
        if name not in (VALUE, *IGNORED_COLUMNS, *excluded_cols)
    ]


def get_current_values(stored_df: DataFrame, natural_key: Sequence[str]) -> DataFrame:
    """Return the distinct values in the latest revision of each natural key."""
    values_df = stored_df.groupBy(*natural_key, VALUE).agg(
        F.max(INSERTED).alias(INSERTED)
    )
    return get_latest_revisions_with_ties(values_df, natural_key).drop(INSERTED)


def filter_new_or_changed(
    batch_df: DataFrame,
    stored_df: DataFrame,
    natural_key: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Return batch rows that match no row in the latest stored revision of their natural key.

    Rows within the batch aren't compared with each other. Nulls never match unless ``null_safe``
    is set, so by default a row with an unknown dimension member counts as new on every load.
    """
    current_df = get_current_values(stored_df, natural_key)
    join_keys = [*natural_key, VALUE]
    if null_safe:
        return join_groups(batch_df, current_df, join_keys, "left_anti")
    return batch_df.join(current_df, join_keys, "left_anti").select(*batch_df.columns)


def detect_sequential_changes(
    batches_df: DataFrame,
    natural_key: Sequence[str],
    batch_col: str,
    stored_df: DataFrame | None = None,
) -> DataFrame:
    """Return the rows ``filter_new_or_changed`` would keep if batches were loaded sequentially.

    Batches apply in ascending ``batch_col`` order. Each batch's changes depend on what earlier
    batches stored, so each key's history is scanned in order. All batches are processed in one
    job, using the distinct values of each batch.
    """
    # Normalize signed zero: 0.0 and -0.0 are equal but cast to different strings.
    value_str = when(col(VALUE) == 0, "0").otherwise(col(VALUE).cast("string"))
    token = coalesce(value_str, lit(_MISSING))
    incoming_df = batches_df.filter(all_not_null(*natural_key)).withColumn(
        "_token", token
    )
    values_df = incoming_df.select(
        *natural_key, batch_col, "_token", lit(_OFFERED).alias("_stage")
    )
    if stored_df is not None:
        current_df = get_current_values(
            stored_df.filter(all_not_null(*natural_key)), natural_key
        )
        baseline_df = current_df.select(
            *natural_key, token.alias("_token"), lit(_STORED).alias("_stage")
        )
        values_df = values_df.unionByName(baseline_df, allowMissingColumns=True)

    values_df = materialize(values_df.distinct())
    ordering = Ordering(natural_key, ["_stage", batch_col])
    conflicts_df = values_df.groupBy(*ordering.columns).count().filter(col("count") > 1)
    conflict_keys_df = materialize(conflicts_df.select(*natural_key).distinct())
    changes_df = _detect_single_value_changes(
        join_groups(values_df, conflict_keys_df, natural_key, "left_anti"), ordering
    )
    if not conflict_keys_df.isEmpty():
        multi_value_df = join_groups(
            values_df, conflict_keys_df, natural_key, "left_semi"
        )
        changes_df = changes_df.unionByName(
            _detect_multi_value_changes(multi_value_df, ordering)
        )
    batch_changes_df = changes_df.filter(col("_stage") == _OFFERED).drop("_stage")
    changed_rows_df = join_groups(
        incoming_df, batch_changes_df, batch_changes_df.columns, "left_semi"
    ).drop("_token")
    return changed_rows_df.unionByName(batches_df.filter(~all_not_null(*natural_key)))


def _detect_single_value_changes(values_df: DataFrame, ordering: Ordering) -> DataFrame:
    """Detect changes for keys with a single value per batch.

    A lag is enough: the previous batch's value is current whether or not it was written.
    """
    token = col("_token")
    lagged_df = with_running_columns(values_df, ordering, {"_before": lag(token)})
    return lagged_df.filter(
        (token == _MISSING) | ~token.eqNullSafe(col("_before"))
    ).drop("_before")


def _detect_multi_value_changes(values_df: DataFrame, ordering: Ordering) -> DataFrame:
    """Detect changes for keys with conflicting values in at least one batch.

    Values that occur in exactly the same batches are always kept or dropped together, so they
    form one equivalence class (``_kind``), identified by a hash of those batches. Even a batch
    with a million values then reduces to a few classes.
    """
    value_key = [*ordering.keys, "_token"]
    class_key = [*ordering.columns, "_kind"]
    batches_hash = bit_xor(xxhash64(*ordering.by)).cast("string")
    class_id = (
        when(col("_token") == _MISSING, _MISSING).otherwise(batches_hash).alias("_kind")
    )
    classified_df = materialize(
        join_groups(values_df, values_df.groupBy(*value_key).agg(class_id), value_key)
    )
    classes_df = classified_df.groupBy(*ordering.columns).agg(
        collect_set("_kind").alias("_values")
    )
    small_groups_df, chunks_df = split_groups(
        classes_df, ordering, sized_by=classified_df
    )
    changes_df = _filter_changed_values(small_groups_df, ordering)
    if chunks_df is not None:
        changes_df = changes_df.unionByName(
            _filter_changed_values_chunked(chunks_df, ordering)
        )
    changed_classes_df = changes_df.select(
        *ordering.columns, explode("_values").alias("_kind")
    )
    return join_groups(classified_df, changed_classes_df, class_key, "left_semi").drop(
        "_kind"
    )


def _filter_changed_values(values_df: DataFrame, ordering: Ordering) -> DataFrame:
    """Remove from each batch the values written by the last batch that changed the same key."""
    keys = list(ordering.keys)

    def filter_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_values = set()
        for record_batch, group_starts in with_group_starts(record_batches, keys):
            changes = []
            for is_group_start, values in zip(
                group_starts, record_batch["_values"].to_pylist(), strict=True
            ):
                if is_group_start:
                    current_values = set()
                if new_values := set(values or ()) - current_values:
                    current_values = new_values - {_MISSING}
                changes.append(sorted(new_values))
            col_index = record_batch.schema.get_field_index("_values")
            yield record_batch.set_column(
                col_index, "_values", pa.array(changes, record_batch["_values"].type)
            )

    return sort_within_groups(values_df, ordering).mapInArrow(
        filter_partition, values_df.schema
    )


def _filter_changed_values_chunked(
    chunks_df: DataFrame, ordering: Ordering
) -> DataFrame:
    """Run ``_filter_changed_values`` in parallel over the chunks of very long histories.

    Each iteration seeds every chunk with the preceding chunk's final state from the previous
    iteration, until the seeds converge. A seed's effect is usually short-lived, so two or three
    iterations are typical; each finalizes at least one more chunk.
    """
    chunk_ordering = Ordering([*ordering.keys, CHUNK], ordering.by)
    last_stored = last_known(when(size("_values") > 0, col("_values")))
    chunk_window = Window.partitionBy(*ordering.keys).orderBy(CHUNK)
    seeds_df = chunks_df.select(*chunk_ordering.keys, "_values").limit(0)
    while True:
        seeded_df = chunks_df.unionByName(
            seeds_df.withColumn("_stage", lit(_CARRIED)), True
        )
        changes_df = _filter_changed_values(seeded_df, chunk_ordering).filter(
            col("_stage") != _CARRIED
        )
        end_states_df = changes_df.groupBy(*chunk_ordering.keys).agg(
            last_stored.summary(ordering.position()).alias("_values")
        )
        previous_end_state = last_stored.carry(col("_values"), chunk_window)
        next_seeds_df = materialize(
            end_states_df.withColumn("_values", previous_end_state)
        )
        if next_seeds_df.subtract(seeds_df).isEmpty():
            return changes_df.drop(CHUNK)
        seeds_df = next_seeds_df
