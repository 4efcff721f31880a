"""Directory operations and Parquet writes for any file system supported by Spark."""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Spark's default timestamp encoding (INT96) has no statistics, so time filters couldn't skip data.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# A task sorts its rows before a partitioned write, unless it can keep a writer open per partition.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark settings, without overriding any that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame as Parquet to a path that must not already exist."""
    with session_settings(df.sparkSession, PARQUET_SETTINGS):
        df.write.partitionBy(list(partition_by)).parquet(path)


class Folder:
    """A directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._location = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def modified_at(self) -> int | None:
        """Return the modification time of the directory or file, or None if it doesn't exist."""
        if not self.exists():
            return None
        return self._system.getFileStatus(self._location).getModificationTime()

    def create(self) -> None:
        """Create the directory if it doesn't exist."""
        self._system.mkdirs(self._location)

    def holds(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory with this name."""
        return self._system.exists(self._location.suffix(f"/{name}"))

    def read_note(self, name: str) -> dict:
        """Read a small JSON file; return ``{}`` if it is missing or left empty by a failed write."""
        if not self.holds(name):
            return {}
        with closing(self._system.open(self._location.suffix(f"/{name}"))) as stream:
            return json.loads(stream.readAllBytes() or b"{}")

    def write_note(self, name: str, content: Mapping) -> None:
        """Write or overwrite a small JSON file in the directory."""
        with closing(
            self._system.create(self._location.suffix(f"/{name}"), True)
        ) as stream:
            stream.write(json.dumps(content).encode())

    def rename_to(self, target: "Folder") -> None:
        """Rename the directory to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._system.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")


class TempFolder(Folder):
    """A uniquely named temporary directory, the only kind of ``Folder`` that is ever deleted.

    It is deleted when the application exits, or earlier by calling ``discard``.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self.create()
        self._system.deleteOnExit(self._location)

    def discard(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
