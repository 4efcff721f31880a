"""Test that writes to stored tables are atomic."""

from dataclasses import replace
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from tests.builders import at, collect_sorted_rows
from voltape.operators.spans import compute_time_span
from voltape.sources.schemas import BIGINT, TIME, schema_of
from voltape.sources.store import AppendTable, KeyedTable
from voltape.workspace.files import Folder
from voltape.workspace.scratch import (
    CHECKPOINT_DIR,
    create_scratch_folder,
    scratch_scope,
)

SCHEMA = schema_of(key=BIGINT, time=TIME, value=BIGINT)
TODAY = at("23:30")
TOMORROW = at("23:30") + timedelta(days=1)


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


def make_late_failing_df(spark):
    value = when(col("id") == 99, raise_error("made to fail")).otherwise(col("id"))
    return spark.range(0, 100, 1, 4).select("id", lit(TODAY), value).toDF(*SCHEMA.names)


@pytest.mark.parametrize("period", [None, "time"])
def test_failed_or_empty_append_leaves_table_unchanged(spark, tmp_path, frame, period):
    table = AppendTable(spark, str(tmp_path), SCHEMA, period)
    assert table.read().isEmpty()
    assert table.append(frame((1, TODAY, 1), (2, None, 2))).n_rows == 2
    with pytest.raises(SparkRuntimeException, match="made to fail"):
        table.append(make_late_failing_df(spark))
    assert table.append(frame()).n_rows == 0
    assert [entry.name for entry in tmp_path.iterdir()] == ["load=1"]
    parquet_df = spark.read.parquet(str(tmp_path))
    assert collect_sorted_rows(parquet_df, *SCHEMA.names) == [
        (1, TODAY, 1),
        (2, None, 2),
    ]


def test_read_returns_snapshot_and_loads_are_counted_per_writer(spark, tmp_path, frame):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.append(frame((1, TODAY, 1)))
    snapshot_df = table.read()
    replace(table, writer="other").append(frame((2, TODAY, 2)))
    assert collect_sorted_rows(
        table.read().distinct().exceptAll(snapshot_df.distinct()), "key"
    ) == [(2,)]
    assert (table.last_load(), table.own_loads()) == (2, 1)


def test_read_with_time_span_prunes_date_partitions(spark, tmp_path, frame):
    table = AppendTable(spark, str(tmp_path), SCHEMA, "time")
    table.append(frame((1, TODAY, 1), (2, TOMORROW, 2), (3, None, 3)))
    for file in tmp_path.glob("load=1/period_date=2025-10-27/*.parquet"):
        file.write_text(
            "Deliberately corrupted for this test: opening the file would fail."
        )
    assert collect_sorted_rows(
        table.read(compute_time_span(frame((9, TODAY, 9)), "time")), "key"
    ) == [(1,)]
    assert collect_sorted_rows(
        table.read(compute_time_span(frame((9, None, 9)), "time")), "key"
    ) == [(3,)]


def test_merge_inserts_updates_and_deletes(spark, tmp_path, frame):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key", "time"], "time")
    initial_df = frame((1, TODAY, 1), (2, TODAY, None), (3, TOMORROW, 3), (4, TODAY, 4))
    assert (table.merge(initial_df), table.merge(initial_df)) == (4, 0)
    with pytest.raises(SparkRuntimeException, match="made to fail"):
        table.merge(make_late_failing_df(spark))
    updates_df = frame((1, TODAY, None), (2, TODAY, None), (5, TODAY, 5))
    assert table.merge(updates_df, replacing=initial_df.filter("key < 4")) == 3
    assert collect_sorted_rows(table.read(), "key", "value") == [
        (1, None),
        (2, None),
        (4, 4),
        (5, 5),
    ]


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    folder = create_scratch_folder(spark, "test")
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    assert folder.startswith(root)


def test_scratch_scope_deletes_only_its_own_folders(spark):
    before = create_scratch_folder(spark, "test")
    with scratch_scope():
        inside = create_scratch_folder(spark, "test")
    after = create_scratch_folder(spark, "test")
    assert [Folder(spark, path).exists() for path in (before, inside, after)] == [
        True,
        False,
        True,
    ]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")
