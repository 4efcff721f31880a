"""Pre-load checks and maintenance of the dimension and fact tables."""

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    translate,
    trim,
    zeroifnull,
)

from voltape.catalog import job
from voltape.functions.columns import all_not_null
from voltape.functions.numbers import finite_or_null
from voltape.names import INSERTED, PERIOD, VALUE
from voltape.operators.groups import Ordering, join_groups
from voltape.operators.picking import get_first_rows
from voltape.operators.revisions import union_with_source
from voltape.operators.running import lag, with_running_columns
from voltape.operators.spans import count_in_ranges, compute_time_span
from voltape.plans.spot.reports import DAY_AHEAD_LABELS
from voltape.plans.warehouse.loads import resolve_flow_keys
from voltape.sources.store import LOAD, AppendTable, create_scratch_table
from voltape.sources.tables import read_table, read_tables
from voltape.warehouse.changes import get_natural_key, filter_new_or_changed
from voltape.warehouse.dimensions import Dimensions, get_dimension_columns
from voltape.warehouse.loader import (
    FACT_ID,
    LoadReport,
    insert_absent,
    create_working_copy,
)
from voltape.workspace.scratch import materialize

# The columns of each feed that hold members of the small dimensions.
LABEL_COLUMNS = {
    "day_ahead": DAY_AHEAD_LABELS,
    "load_forecast": ["data_provider", "value_type"],
    "load_actual": ["data_provider", "value_type"],
}


def dry_run(
    batches: DataFrame, existing_facts: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Report how many facts each flow batch would read and append if loaded independently."""
    existing_facts = existing_facts.filter(
        compute_time_span(batches, PERIOD).covers(PERIOD)
    )
    resolved = resolve_flow_keys(batches, dimensions)
    batch_stats = materialize(
        resolved.groupBy("batch_id").agg(
            count("*").alias("n_rows"),
            F.min(PERIOD).alias("first_begin"),
            F.max(PERIOD).alias("last_begin"),
            count_if(~all_not_null(*get_dimension_columns(resolved))).alias(
                "n_unresolved"
            ),
        )
    )
    range_counts = count_in_ranges(
        batch_stats, "first_begin", "last_begin", existing_facts, PERIOD
    )
    changed = filter_new_or_changed(
        resolved, existing_facts, get_natural_key(resolved, ["batch_id"])
    )
    return (
        batch_stats.join(range_counts, ["first_begin", "last_begin"], "left")
        .join(changed.groupBy("batch_id").count(), "batch_id", "left")
        .select(
            *("batch_id", "n_rows", "first_begin", "last_begin"),
            zeroifnull("n_in_range").alias("n_stored"),
            "n_unresolved",
            zeroifnull("count").alias("n_appended"),
        )
    )


def find_unknown_members(
    batches: DataFrame, dimensions: Dimensions, by_eic: bool = False
) -> DataFrame:
    """Find unmatched dimension values, suggesting keys that match after trimming and lowercasing."""
    dimension_columns = get_dimension_columns(batches)
    members_by_column = {
        column: dimensions.members(name, by_eic)
        for column, name in dimension_columns.items()
    }
    members = union_with_source(members_by_column, "column_name").withColumnRenamed(
        "member", "member_text"
    )
    join_key = ["column_name", "member_text"]
    unmatched = (
        batches.unpivot(["batch_id", PERIOD], list(dimension_columns), *join_key)
        .filter(all_not_null("member_text"))
        .join(members, join_key, "left_anti")
        .groupBy(*join_key)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("batch_id").alias("n_batches"),
            F.min(PERIOD).alias("first_begin"),
            F.max(PERIOD).alias("last_begin"),
        )
    )
    normalized_text = translate(
        trim("member_text"), string.ascii_uppercase, string.ascii_lowercase
    )
    suggestions = members.groupBy("column_name", normalized_text.alias("tidied")).agg(
        F.min("key").alias("suggested_sk")
    )
    return (
        unmatched.withColumn("tidied", normalized_text)
        .join(suggestions, ["column_name", "tidied"], "left")
        .select(*unmatched.columns, "suggested_sk")
    )


def register_labels(feeds: Sequence[DataFrame], labels: AppendTable) -> LoadReport:
    """Insert new feed values as labels, using each column name as the dimension name."""
    natural_key = ["dim_name", "label"]
    feed_labels = reduce(
        DataFrame.union,
        (feed.unpivot([], feed.columns, *natural_key) for feed in feeds),
    )
    distinct_labels = materialize(feed_labels.filter(all_not_null("label")).distinct())
    return insert_absent(distinct_labels, labels, natural_key, key="label_sk")


def drop_unchanged_revisions(facts: DataFrame) -> DataFrame:
    """Drop revisions that have the same set of values as the previous revision.

    Two revisions are equal if they have the same number of distinct values and every value in the
    later one occurs in the earlier one. Using counts and a semi join avoids collecting the sets.
    """
    natural_key = get_natural_key(facts, [FACT_ID])
    revision_key = [*natural_key, INSERTED]
    cleaned = facts.withColumn(VALUE, finite_or_null(VALUE))
    has_complete_key = all_not_null(*natural_key)
    dedup_order = Ordering([*revision_key, VALUE], [FACT_ID])
    deduplicated = materialize(
        get_first_rows(cleaned.filter(has_complete_key), dedup_order)
    )

    revision_counts = with_running_columns(
        deduplicated.groupBy(*revision_key).agg(count("*").alias("n_values")),
        Ordering(natural_key, [INSERTED]),
        {"inserted_before": lag(INSERTED), "n_before": lag("n_values")},
        sized_by=deduplicated,
    )
    previous_values = deduplicated.select(
        *natural_key, col(INSERTED).alias("inserted_before"), VALUE
    )
    same_count_rows = join_groups(
        deduplicated, revision_counts.filter("n_values = n_before"), revision_key
    )
    unchanged = (
        join_groups(
            same_count_rows, previous_values, previous_values.columns, "left_semi"
        )
        .groupBy(*revision_key, "n_values")
        .agg(count("*").alias("n_repeated"))
        .filter("n_repeated = n_values")
    )
    changed = join_groups(
        deduplicated, unchanged.select(*revision_key), revision_key, "left_anti"
    )
    return changed.unionByName(cleaned.filter(~has_complete_key))


@job
def flow_batch_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each flow batch's time range and counts of existing facts in it and rows to append."""
    batches, existing_facts = read_tables(
        spark, data_dir, "flow_batches", "fact_power_flow"
    )
    return dry_run(batches, existing_facts, Dimensions.read(spark, data_dir))


@job
def unknown_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes in the pending flow batches that would be stored as null keys on every load."""
    batches = read_table(spark, data_dir, "flow_batches")
    return find_unknown_members(batches, Dimensions.read(spark, data_dir), by_eic=True)


@job
def register_new_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new feed labels into a copy of the label dimension and return the full table."""
    labels = create_working_copy(spark, data_dir, "dim_labels")
    is_new = col(LOAD) > labels.last_load()
    feeds = [
        read_table(spark, data_dir, name)[columns]
        for name, columns in LABEL_COLUMNS.items()
    ]
    register_labels(feeds, labels)
    return labels.read_with_load().select(
        "dim_name", "label", "label_sk", is_new.alias("is_new")
    )


@job
def compact_flow_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the flow facts to a new table, dropping unchanged revisions."""
    facts = read_table(spark, data_dir, "fact_power_flow")
    table = create_scratch_table(spark, "fact_power_flow", facts.schema, PERIOD)
    return table.append(drop_unchanged_revisions(facts)).rows
