"""Day-ahead auction reports: the latest results and the daily price products."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    hour,
    lit,
    make_timestamp,
    max_by,
    month,
    to_date,
    weekday,
    when,
    year,
)

from voltape.catalog import job
from voltape.functions.columns import all_not_null
from voltape.functions.numbers import falls_below, finite_or_null
from voltape.functions.times import (
    HOUR,
    MARKET_TIMEZONE,
    micros_between,
    to_local_time,
    floor_steps,
)
from voltape.names import AREA, INSERTED, PERIOD, VALUE
from voltape.operators.groups import Ordering, join_groups
from voltape.plans.spot.hourly import compute_hourly_spot
from voltape.sources.tables import read_table

DAY_AHEAD_LABELS = [
    "auction",
    "granularity",
    "trading_venue",
    "value_unit",
    "value_type",
    "data_provider",
]
DAY_AHEAD_SERIES_KEY = [AREA, *DAY_AHEAD_LABELS, "own_trade", "block_id"]

# The peak product covers the hours that start from 08:00 to 19:00, Monday to Friday.
FIRST_PEAK_HOUR, LAST_PEAK_HOUR = 8, 19
FRIDAY = 4


def get_latest_auction_results(day_ahead: DataFrame) -> DataFrame:
    """Return all rows tied for latest per series and period, with ``n_tied`` and ``n_revisions``."""
    revision_order = Ordering([*DAY_AHEAD_SERIES_KEY, PERIOD], [INSERTED])
    insert_counts = day_ahead.groupBy(*revision_order.columns).agg(
        count("*").alias("n_tied")
    )
    latest_inserts = insert_counts.groupBy(*revision_order.keys).agg(
        max_by(INSERTED, revision_order.position()).alias(INSERTED),
        max_by("n_tied", revision_order.position()).alias("n_tied"),
        F.sum("n_tied").alias("n_revisions"),
    )
    return join_groups(day_ahead, latest_inserts, revision_order.columns).withColumn(
        VALUE, finite_or_null(VALUE)
    )


def compute_daily_products(
    spot: DataFrame, timezone: str = MARKET_TIMEZONE
) -> DataFrame:
    """Compute base, peak and off-peak means of the hourly spot prices, per area and local date."""
    local_time = to_local_time(PERIOD, timezone)
    is_peak = hour(local_time).between(FIRST_PEAK_HOUR, LAST_PEAK_HOUR) & (
        weekday(local_time) <= FRIDAY
    )
    hourly_prices = spot.filter(all_not_null("spot")).withColumn(
        "local_date", to_date(local_time)
    )
    return hourly_prices.groupBy(AREA, "local_date").agg(
        count("*").alias("n_hours"),
        _hours_in_day(col("local_date"), timezone).alias("hours_in_day"),
        avg("spot").alias("base_price"),
        avg(when(is_peak, col("spot"))).alias("peak_price"),
        avg(when(~is_peak, col("spot"))).alias("offpeak_price"),
        count_if(falls_below("spot", 0)).alias("n_negative"),
    )


@job
def current_day_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of every day-ahead series and period, including ties."""
    latest = get_latest_auction_results(read_table(spark, data_dir, "day_ahead"))
    return latest.select(
        "revision_id", AREA, PERIOD, VALUE, INSERTED, "n_tied", "n_revisions"
    )


@job
def base_and_peak_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily base, peak and off-peak spot prices in the market's time zone."""
    return compute_daily_products(
        compute_hourly_spot(read_table(spark, data_dir, "day_ahead"))
    )


def _hours_in_day(date: Column, timezone: str) -> Column:
    def to_midnight(day: Column) -> Column:
        date_parts = (year(day), month(day), F.day(day))
        time_parts = [lit(0)] * 3
        return make_timestamp(*date_parts, *time_parts, lit(timezone))

    duration_micros = micros_between(to_midnight(date), to_midnight(date_add(date, 1)))
    return floor_steps(duration_micros, HOUR).cast("int")
