"""Tests for the fact loader and warehouse table maintenance."""

import random
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.builders import (
    at,
    make_single_delivery_market,
    collect_sorted_rows,
    make_small_dimensions,
)
from tests.comparing import assert_same_rows, run_sql
from voltape.catalog import sql_definition
from voltape.plans.market.validation import (
    read_trades_and_contracts,
    write_validated_trades,
)
from voltape.plans.signal.momentum import find_signals
from voltape.plans.signal.publish import publish_signals
from voltape.plans.warehouse.loads import bulk_append_load_actuals
from voltape.plans.warehouse.maintenance import (
    LABEL_COLUMNS,
    register_labels,
    register_new_labels,
    drop_unchanged_revisions,
)
from voltape.plans.warehouse.star import build_star_warehouse
from voltape.sources.schemas import (
    AUDIT_COLUMNS,
    BIGINT,
    DOUBLE,
    FLOAT,
    TEXT,
    TIME,
    schema_of,
)
from voltape.sources.store import create_scratch_table
from voltape.sources.tables import read_table
from voltape.warehouse.changes import detect_sequential_changes
from voltape.warehouse.conform import conform_batch
from voltape.warehouse.dimensions import Dimensions
from voltape.warehouse.loader import (
    append_all,
    append_changed_facts,
    insert_absent,
    create_working_copy,
)

FACTS_SCHEMA = schema_of(
    fact_id=BIGINT,
    scenario=TEXT,
    datetime_begin=TIME,
    dim_power_price_area_sk=BIGINT,
    fact_value=FLOAT,
    datetime_forecast=TIME,
    **AUDIT_COLUMNS,
)
BATCH_SCHEMA = schema_of(
    scenario=TEXT,
    datetime_begin=TIME,
    dim_power_price_area_sk=TEXT,
    fact_value=DOUBLE,
    datetime_forecast=TIME,
)
KEY_VALUE_SCHEMA = schema_of(key=BIGINT, value=TEXT)
NOON = at("12:00")


@pytest.fixture
def parquet_table(spark):
    return create_scratch_table(
        spark, "fact_power_flow", FACTS_SCHEMA, "datetime_begin"
    )


@pytest.mark.parametrize("limit", [10_000, 60], ids=["whole", "in_pieces"])
def test_multi_batch_change_detection_matches_sequential_loads(
    spark, group_limit, limit
):
    group_limit(limit)
    rng = random.Random(1)
    values = [1.0, 1.0, 1.0, 2.0, 0.0, -0.0, None]
    rows = [
        (i, rng.choice(["hot", "hot", "hot", "cold", None]), i // 4, rng.choice(values))
        for i in range(240)
    ]
    # The first batch has two conflicting values for this fact; both stay current over many batches.
    rows += [
        (1000, "steady", 0, 2.0),
        *((1001 + n, "steady", n, 1.0) for n in range(200)),
    ]
    rows += [(2000, "steady", 200, 2.0)]

    current, expected = {}, []
    for _, batch in groupby(
        sorted(rows, key=lambda row: row[2]), key=lambda row: row[2]
    ):
        changes = [
            row for row in batch if None in row or row[3] not in current.get(row[1], ())
        ]
        current |= {
            fact: [row[3] for row in changes if row[1] == fact]
            for _, fact, _, _ in changes
        }
        expected += [row[:1] for row in changes]
    batches = spark.createDataFrame(
        rows, "id int, fact string, turn int, fact_value float"
    )
    assert collect_sorted_rows(
        detect_sequential_changes(batches, ["fact"], "turn"), "id"
    ) == sorted(expected)


def test_duplicate_code_resolves_to_lowest_surrogate_key_per_role(spark):
    role_schema = (
        "dim_power_price_area_sk_from string, dim_power_price_area_sk_to string"
    )
    rows = [("EIC-A", "EIC-B", "FEED"), ("A", None, "feed")]
    batch = spark.createDataFrame(rows, f"{role_schema}, dim_data_provider_sk string")
    resolved = make_small_dimensions(spark).resolve(batch, by_eic=True)
    assert collect_sorted_rows(resolved) == [(None, None, None), (1, 2, 100)]


def test_conform_batch_casts_columns_by_name(spark):
    columns = [
        "forecast_datetime",
        "dim_auction_sk",
        "block_id",
        "fact_value",
        "value_type",
        "n",
    ]
    batch = spark.createDataFrame(
        [("2025-10-26 13:00+01", 5, 7, "0.5", "price", "3")], columns
    )
    conformed = conform_batch(batch, "fact_signal", {"n": BIGINT})
    types = [
        "timestamp",
        "string",
        "decimal(38,10)",
        "decimal(38,10)",
        "string",
        "bigint",
    ]
    assert conformed.dtypes == list(zip(columns, types, strict=True))
    assert collect_sorted_rows(conformed) == [(NOON, "5", 7, 0.5, "price", 3)]
    assert dict(conform_batch(batch, "fact_day_ahead").dtypes)["fact_value"] == "float"


def test_insert_absent_keeps_existing_row_on_conflict(spark):
    table = create_scratch_table(spark, "pairs", KEY_VALUE_SCHEMA)
    table.append(spark.createDataFrame([(1, "a")], KEY_VALUE_SCHEMA))
    batch = spark.createDataFrame(
        [(1, "b"), (2, "d"), (2, "c"), (None, "e"), (None, "f")], KEY_VALUE_SCHEMA
    )
    null_key_rows = [(None, "e"), (None, "f")]
    for expected in ([*null_key_rows, (2, "c")], null_key_rows):
        assert (
            collect_sorted_rows(insert_absent(batch, table, ["key"], ["value"]).rows)
            == expected
        )


def test_bulk_append_matches_columns_by_name(spark):
    table = create_scratch_table(spark, "pairs", KEY_VALUE_SCHEMA)
    batch = spark.createDataFrame(
        [("None", "1"), (" none ", "1"), ("", "x")], ["value", "key"]
    )
    assert append_all(batch, table).n_appended == 3
    assert append_all(batch.select("key").limit(1), table).n_appended == 1
    assert collect_sorted_rows(table.read()) == [
        (None, ""),
        (1, None),
        (1, None),
        (1, " none "),
    ]
    with pytest.raises(ValueError, match="pairs has no columns named extra"):
        append_all(batch.withColumn("extra", lit(1)), table)


def test_bulk_append_writes_all_meter_readings_with_same_audit_timestamp(
    spark, odd_dir
):
    stored = bulk_append_load_actuals(spark, odd_dir)
    [(inserted_at, updated_at)] = set(collect_sorted_rows(stored, *AUDIT_COLUMNS))
    assert inserted_at == updated_at and inserted_at is not None

    columns = ["revision_id", "datetime_begin", "power_grid", "fact_value"]
    expected = [
        (
            *row,
            None if grid == "None" else grid,
            np.float32(value) if is_finite else None,
        )
        for *row, grid, value in collect_sorted_rows(
            read_table(spark, odd_dir, "load_actual"), *columns
        )
        for is_finite in [value is not None and np.isfinite(value)]
    ]
    assert collect_sorted_rows(stored, *columns) == expected


def test_new_labels_are_registered_once_with_unique_surrogate_keys(spark, odd_dir):
    existing_labels = set(
        collect_sorted_rows(
            read_table(spark, odd_dir, "dim_labels"), "dim_name", "label", "label_sk"
        )
    )
    source_labels = {
        (column, label)
        for name, columns in LABEL_COLUMNS.items()
        for row in read_table(spark, odd_dir, name).collect()
        for column in columns
        if (label := row[column]) is not None
    }
    result = collect_sorted_rows(register_new_labels(spark, odd_dir))
    assert {row[:3] for row in result if not row[3]} == existing_labels
    assert {row[:2] for row in result if row[3]} == source_labels - {
        row[:2] for row in existing_labels
    }
    assert (
        len({row[:2] for row in result})
        == len({row[2] for row in result} - {None})
        == len(result)
    )

    labels = create_working_copy(spark, odd_dir, "dim_labels")
    feeds = [
        spark.createDataFrame([("DA",), ("da",), ("da",), (None,)], "auction string")
    ]
    assert [register_labels(feeds, labels).n_appended for _ in range(2)] == [1, 0]


def test_publish_signals_is_idempotent(spark, odd_dir):
    area = read_table(spark, odd_dir, "dim_power_price_area").first().power_price_area
    signals = find_signals(make_single_delivery_market(spark)).withColumn(
        "power_price_area", lit(area)
    )
    table = create_working_copy(spark, odd_dir, "fact_signal")
    dimensions = Dimensions.read(spark, odd_dir)
    assert [
        publish_signals(signals, table, dimensions).n_appended for _ in range(2)
    ] == [2, 0]


def test_drop_unchanged_revisions_is_idempotent(spark, odd_dir):
    compacted = drop_unchanged_revisions(read_table(spark, odd_dir, "fact_power_flow"))
    assert_same_rows(drop_unchanged_revisions(compacted), compacted)


def test_every_trade_is_valid_or_quarantined_with_a_reason(spark, odd_dir, tmp_path):
    trades, contracts = read_trades_and_contracts(spark, odd_dir)
    valid, quarantine = write_validated_trades(trades, contracts, str(tmp_path))
    stored_ids = collect_sorted_rows(valid.rows, "trade_id") + collect_sorted_rows(
        quarantine.rows, "trade_id"
    )
    assert sorted(stored_ids) == sorted(set(collect_sorted_rows(trades, "trade_id")))
    assert len(set(collect_sorted_rows(quarantine.rows, "reason")) - {(None,)}) == 6


def test_insert_absent_deduplicates_by_conflict_key_across_partitions(spark):
    schema = schema_of(key=BIGINT, value=TEXT, datetime_begin=TIME)
    table = create_scratch_table(spark, "pairs", schema, "datetime_begin")
    for rows in [(1, "b", NOON), (1, "a", NOON)], [(1, "c", NOON + timedelta(days=3))]:
        insert_absent(spark.createDataFrame(rows, schema), table, ["key"])
    assert collect_sorted_rows(table.read()) == [(1, "a", NOON)]


def test_dimension_lookup_uses_dedicated_table_when_present(spark, tmp_path):
    members = spark.createDataFrame(
        [(7, "WIND"), (5, "WIND")], ["dim_fuel_type_sk", "fuel_type"]
    )
    members.write.parquet(f"{tmp_path}/dim_fuel_type.parquet")
    batch = spark.createDataFrame([("WIND",), ("wind",)], ["dim_fuel_type_sk"])
    resolved = Dimensions.read(spark, str(tmp_path)).resolve(batch, by_eic=True)
    assert collect_sorted_rows(resolved) == [(None,), (5,)]


def test_casting_matches_full_column_names_and_reports_failures(spark, parquet_table):
    string_rows = [("MW", "meter", "x", "y")]
    columns = ["fact_value_unit", "datetime_source", "block_id_kind", "n_dim_rows"]
    batch = spark.createDataFrame(string_rows, columns)
    assert collect_sorted_rows(conform_batch(batch, "fact_signal")) == string_rows
    rows = [("noon", "1"), ("2025-10-26", "12,5"), ("2025-10-26", None)]
    batch = spark.createDataFrame(rows, ["datetime_begin", "fact_value"])
    assert (
        append_changed_facts(batch, parquet_table, make_small_dimensions(spark)).n_unfit
        == 2
    )


def test_change_detection_handles_many_values_per_fact_in_one_batch(spark):
    def make_batch(batch_id, start, end):
        columns = "'hot' AS fact", f"{batch_id} AS turn", "id AS fact_value"
        return spark.range(start, end).selectExpr(*columns)

    batches = (
        make_batch(1, 0, 40_000)
        .union(make_batch(2, 10_000, 50_000))
        .union(make_batch(3, 0, 45_000))
    )
    change_counts = (
        detect_sequential_changes(batches, ["fact"], "turn").groupBy("turn").count()
    )
    assert collect_sorted_rows(change_counts) == [(1, 40_000), (2, 10_000), (3, 40_000)]


def test_star_warehouse_returns_every_feed_row_with_unique_fact_id(spark, odd_dir):
    facts = build_star_warehouse(spark, odd_dir).toArrow()
    expected = run_sql(odd_dir, sql_definition("named_series_facts"))
    assert_same_rows(facts.drop_columns("fact_id"), expected)
    assert len(facts["fact_id"].drop_null().unique()) == facts.num_rows
