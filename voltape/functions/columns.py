"""Column validation and predicate helpers."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


class MissingColumnsError(KeyError):
    """Raised when a table is missing required columns."""

    def __init__(self, table: str, missing: list[str]):
        super().__init__(table, missing)
        self.table = table
        self.missing = missing

    def __str__(self) -> str:
        return f"{self.table} is missing required columns: {', '.join(self.missing)}"


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> None:
    """Raise an error listing all required columns missing from ``df``. Triggers no Spark job."""
    present = set(df.columns)
    missing = [name for name in dict.fromkeys(columns) if name not in present]
    if missing:
        raise MissingColumnsError(table, missing)


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(*columns: str) -> Column:
    """Return a predicate matching rows where all the given columns are non-null."""
    return all_of(col(name).isNotNull() for name in columns)


def has_labels(labels: Mapping[str, object]) -> Column:
    """Return a predicate selecting one series: each column must equal its value in ``labels``."""
    return all_of(col(name) == lit(value) for name, value in labels.items())
