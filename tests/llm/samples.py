"""Sample data and helpers for corpus operator tests. All texts are synthetic."""

import random
from importlib.resources import files
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ka ki ku ta te to na ni no ma mi sa shi ra ri".split(),
    "bb": "sch ber ung ein ach lich ver gen st pf".split(),
    "cc": "é eau oi que tion ment ou elle ê ier".split(),
}
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = [
    *(
        "score",
        "predicted",
        "lang_pred",
        "accepted",
        "fingerprint",
        "component_id",
        "quality",
    ),
    *(
        "key",
        "document",
        "size",
        "offset",
        "words",
        "whole",
        "count",
        "place",
        "n",
        "n_words",
    ),
    *(
        "spans",
        "token_ids",
        "host",
        "rule",
        "verdict",
        "partition",
        "position",
        "odd.name",
    ),
]


def make_df(
    spark: SparkSession, rows: list[tuple], schema_ddl: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = (
        lit("mine").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    )
    return df.select("*", *extra_cols)


def prose(seed: int, n_words: int = 80, lang: str = "aa") -> str:
    """Generate deterministic sentences in a synthetic language."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, n_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def junk(seed: int, n_words: int = 80) -> str:
    """Generate low-quality text: all caps, symbol-heavy or a single repeated word."""
    words = prose(seed, n_words).split()
    variants = (
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join(words[:1] * n_words),
    )
    return variants[seed % len(variants)]


def run_corpus_sql(data_dir: Path, sql: str) -> pa.Table:
    """Run DuckDB SQL over views of the Parquet files in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in data_dir.glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def run_reference_sql(data_dir: Path, name: str) -> pa.Table:
    return run_corpus_sql(
        data_dir, files("voltape.llm").joinpath("sql", f"{name}.sql").read_text()
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
