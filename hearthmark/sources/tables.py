"""Readers for the input tables. Table NAME is the Parquet file or directory `NAME.parquet`.

Directories may be partitioned, e.g. `day=3/`. Partition columns are returned only if declared.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from hearthmark.sources.schemas import SCHEMAS, check_schema
from hearthmark.sources.storage import StoragePath

_ROW_GROUP_BYTES = 128 * 1024 * 1024
# Target on-disk bytes per partition when repartitioning. Shuffled rows are several times larger.
_SPREAD_BYTES = 8 * 1024 * 1024
_SMALL_SPLIT_BYTES = 24 * 1024 * 1024
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet path, selecting exactly the columns in `schema`."""
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def scan_repartitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet path with enough parallelism for expensive per-row work, e.g. text processing.

    Row groups are not splittable, so a table with too few of them to use half the cores is
    repartitioned across all cores, into partitions of bounded size. Other tables are returned
    without a shuffle.
    """
    df = scan(spark, path, schema)
    n_cores = spark.sparkContext.defaultParallelism
    size_bytes = StoragePath(spark, path).size_in_bytes()
    if (
        size_bytes / _ROW_GROUP_BYTES > n_cores / 2
        or len(df.inputFiles()) > n_cores / 2
    ):
        return df
    if size_bytes > _SPREAD_BYTES and _max_partition_fraction(df) < 2 / n_cores:
        return df
    return _repartition_by_size(df, size_bytes)


def _repartition_by_size(df: DataFrame, size_bytes: int) -> DataFrame:
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        n_cores * max(1, math.ceil(size_bytes / _SPREAD_BYTES / n_cores))
    )


def _max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, without reading any column data."""
    counts = df.select(spark_partition_id().alias("task")).groupBy("task").count()
    return counts.agg(F.max("count") / F.sum("count")).first()[0] or 0.0


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Cap the input split size of scans run in this block, for queries that greatly expand rows."""
    original_value = spark.conf.get(_SPLIT_SETTING)
    n_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        original_value
    )
    if n_bytes <= _SMALL_SPLIT_BYTES:
        yield
        return
    spark.conf.set(_SPLIT_SETTING, _SMALL_SPLIT_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_SPLIT_SETTING, original_value)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return scan(spark, table_path(data_dir, table), SCHEMAS[table])


def read_table_repartitioned(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read a table with its declared schema, repartitioning if needed to keep the cores busy."""
    return scan_repartitioned(spark, table_path(data_dir, table), SCHEMAS[table])


def read_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    path = table_path(data_dir, table)
    if StoragePath(spark, path).is_file():
        # The file source accepts only a directory or a glob pattern.
        path = table_path(data_dir, "{" + table + "}")
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        # The default would skip files that are over a week older than the newest file.
        .option("maxFileAge", "36500d")
        .parquet(path)
        .selectExpr(*SCHEMAS[table].names)
    )


def read_stream_repartitioned(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Like `read_stream`, but repartitioned for expensive per-row work.

    A micro-batch may be a single row group, which would run as one task. Rows are therefore
    repartitioned across all cores, and partitions stay small even if the whole table is backlogged.
    """
    df = read_stream(spark, data_dir, table)
    return _repartition_by_size(
        df, StoragePath(spark, table_path(data_dir, table)).size_in_bytes()
    )


def check_tables(spark: SparkSession, data_dir: str, *tables: str) -> None:
    """Raise `SchemaMismatchError` if a stored table differs from its declared schema."""
    for table in tables:
        path = table_path(data_dir, table)
        file_columns = spark.read.parquet(path, recursiveFileLookup=True).columns
        checked_cols = {*file_columns, *SCHEMAS[table].names}
        fields = [
            field
            for field in spark.read.parquet(path).schema
            if field.name in checked_cols
        ]
        check_schema(table, StructType(fields))
