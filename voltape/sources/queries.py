"""User-supplied Spark SQL queries over the input tables, with a parameterized lookback window."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from voltape.functions.parsing import cast_columns
from voltape.names import EXECUTED, PERIOD
from voltape.sources.schemas import TIME


def run_query(
    spark: SparkSession,
    sql: str,
    tables: Mapping[str, DataFrame],
    as_of: datetime,
    total_hours: int,
) -> DataFrame:
    """Run SQL that references tables as ``{name}`` and may use ``:as_of`` and ``:total_hours``.

    The period and execution time columns, if present, are cast to timestamps, even from strings.
    """
    if as_of.tzinfo is None:
        raise ValueError(f"{as_of} has no time zone, so it names no instant")
    result = spark.sql(sql, args={"as_of": as_of, "total_hours": total_hours}, **tables)
    return cast_columns(result, {PERIOD: TIME, EXECUTED: TIME})
