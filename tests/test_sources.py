"""Tests for CSV file I/O, CSV line ingestion, SQL queries and the CLI."""

from datetime import UTC, datetime

import pytest

from tests.builders import at, collect_sorted_rows
from tests.odd_tables import EDGE_CASE_STRINGS
from voltape.cli import main
from voltape.plans.warehouse.exchange import ingest_tape
from voltape.sources.csv import read_csv, write_csv
from voltape.sources.queries import run_query
from voltape.sources.schemas import BIGINT, DOUBLE, SCHEMAS, TEXT, TIME, schema_of

RECORD_SCHEMA = schema_of(id=BIGINT, note=TEXT, moment=TIME, amount=DOUBLE)


@pytest.mark.parametrize("header", [False, True])
def test_csv_round_trip(spark, tmp_path, header):
    notes = [
        None,
        *EDGE_CASE_STRINGS,
        '"',
        '""',
        "\x00",
        "\t x \t",
        ",",
        "null",
        "x" * 100_000,
    ]
    amounts = [None, 0.1 + 0.2, 5e-324, -1.7976931348623157e308]
    rows = [
        (i, note, at("01:30:00.000001"), amounts[i % len(amounts)])
        for i, note in enumerate(notes)
    ]
    path = str(tmp_path / "batch")
    write_csv(spark.createDataFrame(rows, RECORD_SCHEMA), path, header)
    expected = [(i, None if note == "None" else note, *rest) for i, note, *rest in rows]
    assert collect_sorted_rows(read_csv(spark, path, RECORD_SCHEMA, header)) == expected


def test_malformed_lines_are_quarantined(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        "power_price_area,cut",
        "",
        None,
        "A,junk,,NA,1d,2",
        'A,,,"open,1,2',
        "A,,,,1,2,3",
    ]
    rows = [(i, "day.csv", line) for i, line in enumerate(lines)]
    trades_df = ingest_tape(
        spark.createDataFrame(rows, SCHEMAS["tape_lines"]), str(tmp_path)
    )
    assert collect_sorted_rows(trades_df) == [(3, "A", None, None, "NA", None, 2)]
    quarantined = collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "line_id", "file_name", "reason"
    )
    assert quarantined == [
        (4, "day.csv", "bad_quoting"),
        (5, "day.csv", "wrong_field_count"),
    ]


def test_run_query_casts_time_strings_to_timestamps(spark):
    periods_df = spark.createDataFrame(
        [("2025-10-26 12:00+01", 3), ("junk", 3), ("", 4)], ["t", "n"]
    )
    sql = "SELECT t AS datetime_begin FROM {periods} WHERE n = :total_hours"
    result_df = run_query(
        spark, sql, {"periods": periods_df}, datetime.now(UTC), total_hours=3
    )
    assert collect_sorted_rows(result_df) == [(None,), (at("11:00"),)]


def test_cli_lists_and_runs_jobs(spark, odd_dir, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr("voltape.cli.build_session", lambda master: spark)
    main(["list"])
    assert "momentum_signal" in capsys.readouterr().out
    main(
        [
            "run",
            "hourly_spot_price",
            "--data",
            odd_dir,
            "--output",
            str(tmp_path / "spot"),
        ]
    )
    assert not spark.read.parquet(str(tmp_path / "spot")).isEmpty()
