"""Lossless CSV export and import of batches, and strict parsing of third-party CSV exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from voltape.functions.columns import require_columns
from voltape.functions.numbers import finite_or_null
from voltape.functions.parsing import cast_columns
from voltape.sources.schemas import types_of

NULL_TEXT = "None"

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "nullValue": NULL_TEXT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

# A field is either quoted, with inner quotes doubled, or contains no quotes. The possessive
# quantifiers prevent backtracking, keeping matching time linear on very long lines.
_FIELD_PATTERN = r'(?:"[^"]*+")++|[^",]*+'


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Write ``df`` as CSV to a new directory. Null and non-finite values become ``None``."""
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    cleaned = df.withColumns({name: finite_or_null(name) for name in float_columns})
    cleaned.write.options(**_CSV_OPTIONS).csv(path, header=header)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, header: bool = False
) -> DataFrame:
    """Read CSV files in the format written by ``write_csv``, failing on malformed records."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(path, header=header, enforceSchema=not header)


def parse_lines(
    lines: DataFrame,
    text_column: str,
    schema: StructType,
    time_formats: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Parse a column of CSV records, returning typed rows and rejected lines with a ``reason``.

    Null lines, empty lines and headers are skipped. Lines are rejected only for bad quoting or a
    wrong field count; empty or uncastable values become null. Spark's CSV parser is not used
    because it repairs stray quotes instead of reporting them. See ``parse_time`` for formats.
    """
    require_columns(lines, [text_column], "the CSV lines")
    line = col(text_column)
    first_column = schema.names[0]
    is_header = substring_index(line, ",", 1).isin(first_column, f'"{first_column}"')
    records = lines.filter((line != "") & ~is_header)

    is_well_formed = line.rlike(
        rf"\A(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN})){{{len(schema) - 1}}}\z"
    )
    has_valid_quoting = line.rlike(
        rf"\A(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+\z"
    )
    reason = when(has_valid_quoting, "wrong_field_count").otherwise("bad_quoting")
    rejected = records.filter(~is_well_formed).withColumn("reason", reason)

    fields = regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"))
    tokenized = records.filter(is_well_formed).withColumn("_fields", fields)
    unquoted = tokenized.withColumns(
        {
            name: _unquote(get("_fields", index))
            for index, name in enumerate(schema.names)
        }
    )
    return (
        cast_columns(unquoted, types_of(schema), time_formats).drop(
            "_fields", text_column
        ),
        rejected,
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unescaped).otherwise(field), lit(""))
