"""Scratch tables stored in the shared checkpoint directory, so they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from voltape.workspace.files import TempFolder, write_parquet

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory accessible to all executors and return its path.

    It is deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    folder = TempFolder(spark, _get_shared_root(spark), f"voltape-{purpose}")
    if (scope := _scope.get()) is not None:
        scope.callback(folder.discard)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit. Intended for long-lived sessions.

    DataFrames built in the block may read those directories, so consume them before it exits.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Eagerly write a DataFrame to scratch storage and read it back.

    This truncates the lineage and freezes nondeterministic values. It also gives Spark accurate
    size statistics for deciding whether the table is small enough to broadcast.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    write_parquet(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path)


def _get_shared_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="voltape-"))
    return spark.sparkContext.getCheckpointDir()
