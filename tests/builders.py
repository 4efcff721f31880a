"""Builders for small, hand-written test tables."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from voltape.plans.load.error import LOAD_SERIES
from voltape.plans.signal.strategy import HOURLY_PRODUCT
from voltape.plans.spot.hourly import SPOT_SERIES
from voltape.sources.schemas import SCHEMAS
from voltape.sources.tables import MarketTables
from voltape.warehouse.dimensions import Dimensions

# Execution time, EUR/MWh and MW of three trades for the 10:00 delivery. The last two are flagged.
RISING_TAPE = [("06:00", 100, 20), ("06:30", 120, 5), ("08:00", 130, 5)]


def at(clock: str) -> datetime:
    """Return the UTC timestamp for a time of day on the fixed test date."""
    return datetime.fromisoformat(f"2025-10-26 {clock}").replace(tzinfo=UTC)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with timezone-aware timestamps."""
    selected_df = df.select(*columns or df.columns)
    return [
        tuple(row.values())
        for row in selected_df.orderBy(*selected_df.columns).toArrow().to_pylist()
    ]


def table(spark: SparkSession, name: str, rows: list[dict | tuple]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Omitted columns are null."""
    return spark.createDataFrame(_make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(data_dir: Path, tables: dict[str, list[dict | tuple]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            _make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_trade(
    trade_id: int, executed: str, price: float, mw: float, received: str | None = None
) -> dict:
    return {
        "trade_id": trade_id,
        "contract_id": 1,
        "trade_exec_time": at(executed),
        "px": round(price * 100),
        "qty": round(mw * 1000),
        "received_at": at(received or executed),
    }


def price(
    revision_id: int, period: str, value: float | None, inserted: str | None = "00:00"
) -> dict:
    return {
        **_make_revision(revision_id, period, value, inserted),
        "power_price_area": "A",
        **SPOT_SERIES,
    }


def load(
    revision_id: int, period: str, value: float | None, inserted: str | None = "05:00"
) -> dict:
    return {
        **_make_revision(revision_id, period, value, inserted),
        "power_grid": "G",
        **LOAD_SERIES,
    }


def make_single_delivery_market(
    spark: SparkSession, spot: float | None = 75, forecast: float = 3600
) -> MarketTables:
    """Build tables for ``RISING_TAPE``. The latest load error is -10%, so delta = forecast / -9."""
    contract = {
        "contract_id": 1,
        "power_price_area": "A",
        "prod": HOURLY_PRODUCT,
        "dlvrystart": at("10:00"),
        "dlvryend": at("10:00") + timedelta(hours=1),
    }
    area = {"dim_power_price_area_sk": 1, "power_price_area": "A", "power_grid": "G"}
    return MarketTables(
        table(
            spark,
            "trades",
            [
                make_trade(trade_id, *row)
                for trade_id, row in enumerate(RISING_TAPE, start=1)
            ],
        ),
        table(spark, "contract_info", [contract]),
        table(spark, "day_ahead", [price(1, "10:00", spot)]),
        table(
            spark, "load_forecast", [load(1, "03:00", 4500), load(2, "10:00", forecast)]
        ),
        table(spark, "load_actual", [load(1, "03:00", 5000)]),
        table(spark, "dim_power_price_area", [area]),
    )


def make_small_dimensions(spark: SparkSession) -> Dimensions:
    """Build dimensions with two areas, a legacy name sharing one area's code, and one label."""
    areas = [(1, "A", "EIC-A", "G"), (2, "B", "EIC-B", "G"), (9, "B0", "EIC-B", None)]
    rows_by_table = {
        "dim_power_price_area": areas,
        "dim_power_grid": [(20, "G", "EIC-G")],
        "dim_labels": [(100, "data_provider", "FEED")],
    }
    return Dimensions(
        lambda name: table(spark, name, rows_by_table[name]), rows_by_table.__contains__
    )


def _make_arrow_table(name: str, rows: list[dict | tuple]) -> pa.Table:
    schema = SCHEMAS[name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _make_revision(
    revision_id: int, period: str, value: float | None, inserted: str | None
) -> dict:
    return {
        "revision_id": revision_id,
        "datetime_begin": at(period),
        "fact_value": None if value is None else float(value),
        "row_insert_datetime": inserted and at(inserted),
    }
