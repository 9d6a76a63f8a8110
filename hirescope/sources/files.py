"""Path utilities for the Hadoop file system that Spark is configured to use.

Landing batches, exports and commits are published by rename, which must be atomic. This holds on
local disks, HDFS and stores with a hierarchical namespace, but not on plain object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

MAX_BATCH_BYTES = 64 * 2**30


class HadoopPath:
    """A file or directory accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self}/{name}")

    def hidden_sibling(self, label: str) -> HadoopPath:
        """Return a unique, dot-prefixed sibling path that Spark's readers ignore."""
        name = f".{self._path.getName()}.{label}-{uuid.uuid4().hex}"
        parent = self._files.makeQualified(self._path).getParent().toString()
        return HadoopPath(self.spark, parent) / name

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a directory that is deleted when Spark exits. It must not already exist."""
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a file containing `text`. It must not already exist."""
        staging_path = self.hidden_sibling("pending")
        stream = self._files.create(staging_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_path.move_to(self)


def write_to_landing(df: DataFrame, landing_dir: str) -> None:
    """Atomically append `df` to a landing directory as a single batch."""
    batch_path = (
        HadoopPath(df.sparkSession, landing_dir) / f"delivery-{uuid.uuid4().hex}"
    )
    staging_path = batch_path.hidden_sibling("pending")
    df.write.parquet(str(staging_path))
    staging_path.move_to(batch_path)


def read_landing(
    spark: SparkSession, landing_dir: str, schema: StructType
) -> DataFrame:
    """Read all Parquet files under a landing directory."""
    return spark.read.schema(schema).parquet(landing_dir, recursiveFileLookup=True)


def read_landing_stream(
    spark: SparkSession, landing_dir: str, schema: StructType
) -> DataFrame:
    """Read the Parquet files under a landing directory as a stream."""
    return (
        build_stream_reader(spark)
        .schema(schema)
        .parquet(landing_dir, recursiveFileLookup=True)
    )


def build_stream_reader(
    spark: SparkSession, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataStreamReader:
    """Return a stream reader that processes a file backlog in size-limited micro-batches."""
    return spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
