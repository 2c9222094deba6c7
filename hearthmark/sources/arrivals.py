"""Incremental batch reads: load only the files of a table that have not been processed yet."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, unix_millis

from hearthmark.sources.append_only_table import AppendOnlyTable
from hearthmark.sources.storage import StoragePath
from hearthmark.sources.tables import read_table, table_path


@contextmanager
def new_rows(
    spark: SparkSession, data_dir: str, table: str, ledger_dir: str
) -> Iterator[DataFrame]:
    """Yield the rows of unprocessed files, and record the files in the ledger on success.

    A file whose size or modification time has changed is treated as new.
    """
    df = read_table(spark, data_dir, table)
    base_path = table_path(data_dir, table)
    file_key = concat_ws("|", "path", "length", unix_millis("modificationTime")).alias(
        "state"
    )
    files_df = spark.read.format("binaryFile").load(base_path).select(file_key, "path")
    ledger = AppendOnlyTable(spark, ledger_dir, files_df.schema, "state")
    new_paths = [row.path for row in ledger.unseen(files_df).collect()]
    if not new_paths:
        yield df.limit(0)
        return
    reader = spark.read.schema(df.schema)
    if not StoragePath(spark, base_path).is_file():
        reader = reader.option("basePath", base_path)
    yield reader.parquet(*new_paths).select(df.columns)
    ledger.append(files_df)
