"""Consolidate trades from the exchange and a second venue, and compare them by delivery hour."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from voltape.catalog import job
from voltape.functions.columns import all_not_null
from voltape.functions.numbers import sum_or_zero, weighted_mean
from voltape.names import DELIVERY, PERIOD
from voltape.operators.revisions import union_with_source
from voltape.plans.market.validation import validate_trades
from voltape.plans.signal.strategy import HOURLY_PRODUCT
from voltape.plans.warehouse.exchange import TAPE_EXPORT_SCHEMA
from voltape.sources.csv import parse_lines
from voltape.sources.store import create_scratch_table
from voltape.sources.tables import read_tables
from voltape.workspace.scratch import materialize

VENUES = ("exchange", "export")
HOURLY_PRODUCTS = (HOURLY_PRODUCT, "Local_Hour_Power")
# Common timestamp formats with a UTC offset that has no colon, such as +0200.
COMPACT_OFFSET_FORMATS = tuple(
    f"{date_format}{separator}HH:mm[:ss[.SSSSSS]]xx"
    for date_format, separator in itertools.product(
        ["yyyy-MM-dd", "yyyy/MM/dd"], [" ", "'T'"]
    )
)


def consolidated_tape(
    trades: DataFrame,
    contracts: DataFrame,
    export_lines: DataFrame,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Union both venues' trades in hourly products, tagging each row with its ``venue``.

    Exchange trades are validated and deduplicated. Export lines are not deduplicated, and are kept
    if every field parses and the quantity is positive. ``time_formats`` lists additional timestamp
    formats to accept.
    """
    exchange_trades, _ = validate_trades(trades, contracts)
    parsed, _ = parse_lines(export_lines, "line_text", TAPE_EXPORT_SCHEMA, time_formats)
    # Materialize to avoid re-parsing the fields for each filter that references them.
    export_trades = materialize(parsed.select(*TAPE_EXPORT_SCHEMA.names))
    export_trades = export_trades.filter(
        all_not_null(*TAPE_EXPORT_SCHEMA.names) & (col("qt") > 0)
    )
    combined = union_with_source(
        dict(
            zip(VENUES, [exchange_trades.select(*export_trades.columns), export_trades])
        ),
        "venue",
    )
    return combined.filter(col("prod").isin(*HOURLY_PRODUCTS))


def compare_venues(tape: DataFrame) -> DataFrame:
    """Compute each venue's trade count, volume and VWAP, and the combined VWAP, per delivery."""

    def venue_quantity(venue: str) -> Column:
        return when(col("venue") == venue, col("qt"))

    return tape.groupBy(*DELIVERY).agg(
        *(count(venue_quantity(venue)).alias(f"{venue}_trades") for venue in VENUES),
        *(
            sum_or_zero(venue_quantity(venue)).alias(f"{venue}_volume")
            for venue in VENUES
        ),
        *(
            weighted_mean("price", venue_quantity(venue)).alias(f"{venue}_price")
            for venue in VENUES
        ),
        weighted_mean("price", "qt").alias("consolidated_price"),
    )


@job
def consolidate_venue_tapes(
    spark: SparkSession,
    data_dir: str,
    time_formats: tuple[str, ...] = COMPACT_OFFSET_FORMATS,
) -> DataFrame:
    """Write both venues' hourly trades to one table, and compare their volumes and prices."""
    inputs = read_tables(spark, data_dir, "trades", "contract_info", "tape_lines")
    tape = consolidated_tape(*inputs, time_formats)
    table = create_scratch_table(spark, "consolidated_tape", tape.schema, PERIOD)
    return compare_venues(table.append(tape).rows)
