"""Readers for the input tables, each a Parquet file or directory named ``<name>.parquet``."""

from dataclasses import dataclass, fields
from functools import lru_cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from voltape.functions.columns import require_columns
from voltape.sources.schemas import SCHEMAS
from voltape.workspace.files import Folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    A missing table or column raises an error. Otherwise Spark would fill missing columns with
    nulls, and a broken feed would look like an inactive market.
    """
    path = f"{data_dir}/{name}.parquet"
    _validate_columns(spark, path, name, Folder(spark, path).modified_at())
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


@dataclass(frozen=True)
class MarketTables:
    """The six input tables used to compute the momentum signal."""

    trades: DataFrame
    contract_info: DataFrame
    day_ahead: DataFrame
    load_forecast: DataFrame
    load_actual: DataFrame
    dim_power_price_area: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read all six tables from ``data_dir``."""
        return cls(
            *read_tables(spark, data_dir, *(field.name for field in fields(cls)))
        )


@lru_cache(maxsize=256)
def _validate_columns(
    spark: SparkSession, path: str, name: str, version: int | None
) -> None:
    """Check for missing columns. Cached per table version, as schema inference runs a Spark job."""
    require_columns(spark.read.parquet(path), SCHEMAS[name].names, name)
