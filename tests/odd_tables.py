"""Generate test copies of the input tables with synthetic corruption and edge-case rows."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from voltape.sources.schemas import SCHEMAS

NON_NULL_COLUMNS = {
    "trades": {"received_at"},
    "fact_power_flow": {"row_insert_datetime"},
    "fact_signal": {"row_insert_datetime"},
    "tape_lines": {"file_name"},
}
EDGE_CASE_STRINGS = [
    "",
    " ",
    "None",
    "NA",
    "#x",
    'a "b", c',
    "\\",
    '\\"',
    "a\r\nb",
    "\r",
    "\n",
]
EDGE_CASE_STRINGS += ["\N{SLIGHTLY SMILING FACE}", "\N{ZERO WIDTH NO-BREAK SPACE}"]
EDGE_CASE_FLOATS = [math.nan, math.inf, -math.inf, 0.0, -0.0, -250.5, 1e-3]
EDGE_CASE_TIME_OFFSETS = [
    timedelta.resolution,
    *(timedelta(minutes=offset) for offset in (-7, 30, -2880)),
]
SENTINEL_TIMESTAMPS = [
    datetime(1970, 1, 1, tzinfo=UTC),
    datetime(2099, 12, 31, tzinfo=UTC),
]
EDGE_CASE_CSV_LINES = [
    "A,2025-10-26,2025/10/26T01:30-02:30,,+.5,5.",
    "A,2025-02-29,2025-10-26 24:00,None,1e999,1d",
    'A," 2025-10-26 02:30Z ",2025-10-26 02:30:59.123456+02,"a ""b"", c"," 1e3 ",-0',
    "A,2025-10-26Z,2025-10-26 02:30:00.1234567,NA,0x10,NaN",
    'A,2025-10/26,\t2025-10-26,"two\nlines",1\n,１',
    '"",,,,,',
    '"power_price_area",datetime_begin,trade_exec_time,prod,price,qt',
    'A,2025-10-26,2025-10-26,str"ay,1,1',
    'A,2025-10-26,2025-10-26,"closed"early,1,1',
    'A,2025-10-26,2025-10-26, "padded",1,1',
    "A,2025-10-26,2025-10-26,five,1",
    'A,2025-10-26,2025-10-26,"' + '""x' * 20_000 + '",1,1',
]


def write_corrupted_tables(
    source: Path, target: Path, seed: int = 1, fraction: float = 0.015
) -> None:
    """Copy the tables, corrupting about ``fraction`` of the values not covered by a constraint."""
    rng = random.Random(seed)
    for name in SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        if not name.startswith("dim_"):
            rows = _corrupt_rows(name, rows, table.schema, rng, fraction)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )


def _corrupt_rows(
    name: str, rows: list, schema: pa.Schema, rng: random.Random, fraction: float
) -> list:
    id_column = schema.names[0]
    if name != "flow_batches":
        rows = list({row[id_column]: row for row in rows}.values())
    injected_rows = [dict(row) for row in rng.sample(rows, len(rows) // 10)]
    if name == "tape_lines":
        injected_rows += [
            {"file_name": "odd.csv", "line_text": line} for line in EDGE_CASE_CSV_LINES
        ]
    for i, injected_row in enumerate(injected_rows):
        # IDs this large lose precision if they are cast to floating point.
        injected_row[id_column] = 2**60 + (i % 3 if name == "flow_batches" else i)
    rows += injected_rows

    for field in list(schema)[1:]:
        for row in rng.sample(rows, math.ceil(fraction * len(rows))):
            is_nullable = field.name not in NON_NULL_COLUMNS.get(name, ())
            if is_nullable and rng.random() < 0.4:
                row[field.name] = None
            elif row[field.name] is not None:
                row[field.name] = _corrupt_value(field, row[field.name], rng)
    if name in ("trades", "flow_batches"):
        rows += rng.choices(rows, k=len(rows) // 10)
    return rows


def _corrupt_value(field: pa.Field, value, rng: random.Random):
    if pa.types.is_string(field.type):
        return rng.choice([*EDGE_CASE_STRINGS, value.lower(), f"{value} "])
    if pa.types.is_floating(field.type):
        return rng.choice(EDGE_CASE_FLOATS)
    if pa.types.is_timestamp(field.type):
        return rng.choice(
            [
                *(value + offset for offset in EDGE_CASE_TIME_OFFSETS),
                *SENTINEL_TIMESTAMPS,
            ]
        )
    if field.name in ("px", "qty"):
        return rng.choice([0, 1, -value, 100 * value, 20_000_000])
    return value
