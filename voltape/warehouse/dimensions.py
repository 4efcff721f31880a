"""Lookups between dimension members and their surrogate keys.

A fact column ``dim_<x>_sk`` references dimension x; an extra suffix, such as ``_from``, marks a
role-playing dimension. The dimension table is ``dim_<x>``, with columns ``dim_<x>_sk`` and ``<x>``.
Small dimensions without a dedicated table may share the table ``dim_labels``.
No broadcast hints are used: Spark decides whether to broadcast based on table size.
"""

import re
from collections.abc import Callable, Sequence
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from voltape.names import AREA, GRID
from voltape.sources.schemas import SCHEMAS
from voltape.sources.tables import read_table
from voltape.workspace.files import Folder

REGISTRY_DIMENSIONS = (AREA, GRID)

_KEY_COLUMN_PATTERN = re.compile(r"dim_(\w+?)_sk(?:_\w+)?")


def key_column(dimension: str) -> str:
    """Return the surrogate key column name for a dimension."""
    return f"dim_{dimension}_sk"


def get_dimension_columns(df: DataFrame) -> dict[str, str]:
    """Map each surrogate key column to the dimension it references."""
    return {
        name: match[1]
        for name in df.columns
        if (match := _KEY_COLUMN_PATTERN.fullmatch(name))
    }


def rename_to_key_columns(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Rename dimension member columns to their surrogate key names, ready for key lookup."""
    return df.withColumnsRenamed({name: key_column(name) for name in dimensions})


class Dimensions:
    """Dimension lookups backed by a function that loads a table by name.

    Each dimension is assumed to have its own table unless ``has_table`` returns False for it.
    """

    def __init__(
        self,
        table: Callable[[str], DataFrame],
        has_table: Callable[[str], bool] | None = None,
    ):
        self._table = cache(table)
        self._has_table = has_table or (lambda name: True)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read dimensions from a directory, loading each table lazily on first use."""

        def load_table(name: str) -> DataFrame:
            if name in SCHEMAS:
                return read_table(spark, data_dir, name)
            return spark.read.parquet(f"{data_dir}/{name}.parquet")

        return cls(
            load_table, lambda name: Folder(spark, data_dir).holds(f"{name}.parquet")
        )

    def members(self, dimension: str, by_eic: bool = False) -> DataFrame:
        """Return each ``member`` and its ``key``. With ``by_eic``, areas and grids use EIC codes."""
        if dimension in REGISTRY_DIMENSIONS or self._has_table(f"dim_{dimension}"):
            dim_df = self._table(f"dim_{dimension}")
            key_col = key_column(dimension)
            member_col = (
                "eic_code" if by_eic and dimension in REGISTRY_DIMENSIONS else dimension
            )
        else:
            dim_df = self._table("dim_labels").filter(col("dim_name") == dimension)
            member_col, key_col = "label", "label_sk"
        return dim_df.select(col(member_col).alias("member"), col(key_col).alias("key"))

    def key_of(self, dimension: str, member: str) -> int | None:
        """Eagerly look up a member's smallest surrogate key, or None if the member is unknown."""
        return (
            self.members(dimension)
            .filter(col("member") == member)
            .agg(F.min("key"))
            .first()[0]
        )

    def resolve(self, batch_df: DataFrame, by_eic: bool = False) -> DataFrame:
        """Replace the members in all key columns with surrogate keys, by exact string match.

        Unknown members resolve to null and aren't added to the dimension. A duplicated code
        resolves to its smallest key, so the join never fans out.
        """
        resolved_df = batch_df
        for key_col, dimension in get_dimension_columns(batch_df).items():
            grouped_members = self.members(dimension, by_eic).groupBy(
                col("member").alias(key_col)
            )
            joined_df = resolved_df.join(
                grouped_members.agg(F.min("key").alias("_key")), key_col, "left"
            )
            resolved_df = joined_df.drop(key_col).withColumnRenamed("_key", key_col)
        return resolved_df.select(*batch_df.columns)

    def with_names(
        self, facts: DataFrame, dimensions: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Replace surrogate keys with member names. A "left" join keeps facts with unknown keys."""
        for dimension in dimensions:
            key_col = key_column(dimension)
            lookup_df = self.members(dimension).toDF(dimension, key_col)
            facts = facts.join(lookup_df, key_col, how).drop(key_col)
        return facts
