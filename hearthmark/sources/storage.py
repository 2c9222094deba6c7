"""Shared storage utilities: the checkpoint directory and small-file I/O on any file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Use small row groups, and disable dictionary encoding since each would build its own dictionary.
_TEMPORARY_OPTIONS = {
    "parquet.block.size": 4 * 1024 * 1024,
    "parquet.enable.dictionary": False,
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared directory configured for checkpoints and intermediate results.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="hearthmark-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/hearthmark-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet under the checkpoint directory and read it back.

    Like a checkpoint, the table survives executor loss. It also gives downstream queries column
    pruning and size statistics for planning. The files are deleted when Spark exits.
    """
    spark = df.sparkSession
    temp_dir = ManagedFolder(spark, get_checkpoint_dir(spark), "stash")
    temp_dir.remove_on_exit()
    df.write.parquet(f"{temp_dir.path}/rows", compression="zstd")
    return spark.read.schema(df.schema).parquet(f"{temp_dir.path}/rows")


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` under the checkpoint directory, deleting the files when the block exits.

    A cache retains its input partitions, however large. This table has small row groups, so its
    scans can be split into evenly sized tasks of any size.
    """
    spark = df.sparkSession
    temp_dir = ManagedFolder(spark, get_checkpoint_dir(spark), "temporary")
    try:
        df.write.options(**_TEMPORARY_OPTIONS).parquet(f"{temp_dir.path}/rows")
        yield spark.read.schema(df.schema).parquet(f"{temp_dir.path}/rows")
    finally:
        temp_dir.remove()


class StoragePath:
    """A path on any Hadoop-compatible file system, resolved from its URI scheme."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._file_system.getFileStatus(self._path).isFile()

    def child_names(self) -> list[str]:
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        ]

    def size_in_bytes(self) -> int:
        return self._file_system.getContentSummary(self._path).getLength()

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to a new file, failing if the file already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self) -> bytes:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()


class ManagedFolder(StoragePath):
    """A new, uniquely named directory. This is the only kind of path the package can delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex[:12]}"
        super().__init__(spark, self.path)
        self._file_system.mkdirs(self._path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def publish_as(self, path: str) -> None:
        """Rename the completed directory to `path`, which must not already exist."""
        target = StoragePath(self._spark, path)
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise FileExistsError(f"could not publish {self.path} as {path}")

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)
