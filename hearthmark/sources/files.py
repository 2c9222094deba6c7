"""CSV, JSON and Parquet readers and writers that round-trip data unchanged.

The writers never overwrite; `sources.versions` provides new output directories.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthmark.concurrency import map_concurrently

# RFC 4180 quoting that preserves whitespace, backslashes and line breaks.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from fields containing quotes.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# A multiline CSV file is not splittable and is read by a single task, so keep files small.
_CSV_ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    df.write.options(**_CSV_DIALECT, maxRecordsPerFile=_CSV_ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    reader = spark.read.schema(schema).options(
        **_CSV_DIALECT, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write one JSON object per row, including null fields."""
    df.write.json(path, ignoreNullFields=False)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.json(path, schema, mode="FAILFAST")


def store(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write `df` as Parquet and read it back, to avoid recomputing it."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], base_dir: str
) -> None:
    """Write each table as Parquet to a subdirectory named after it."""
    map_concurrently(
        spark, lambda name: tables[name].write.parquet(f"{base_dir}/{name}"), tables
    )
