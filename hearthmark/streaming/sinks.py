"""Idempotent `foreachBatch` sinks that write a stream to a stored table.

Both sinks process all data that has arrived since the last call and return the table in `job_dir`.
If `every_seconds` is set, they trigger at that interval until the query is stopped. The checkpoint
is stored next to the table, and replaying a micro-batch neither loses nor duplicates rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from hearthmark.sources.append_only_table import AppendOnlyTable
from hearthmark.sources.keyed_table import KeyedTable


def upsert_stream(
    stream: DataFrame,
    job_dir: str,
    keys: Sequence[str],
    every_seconds: int = 0,
    key_range: Column | None = None,
) -> DataFrame:
    """Upsert the stream by `keys`, keeping each key's row from the latest micro-batch."""

    def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_id", lit(batch_id).cast("long"))

    spark = stream.sparkSession
    schema = with_batch_id(stream, 0).schema
    table = KeyedTable(spark, f"{job_dir}/table", schema, keys, ["batch_id"], key_range)
    _run_stream(
        stream, job_dir, every_seconds, lambda *args: table.merge(with_batch_id(*args))
    )
    return table.read().drop("batch_id")


def append_new_keys(
    stream: DataFrame, job_dir: str, key: str, every_seconds: int = 0
) -> DataFrame:
    """Append the first row for each key and drop later duplicates."""
    table = AppendOnlyTable(stream.sparkSession, f"{job_dir}/table", stream.schema, key)
    _run_stream(
        stream, job_dir, every_seconds, lambda batch_df, _: table.append(batch_df)
    )
    return table.read()


def _run_stream(
    stream: DataFrame,
    job_dir: str,
    every_seconds: int,
    write_fn: Callable[[DataFrame, int], None],
) -> None:
    interval_trigger = {"processingTime": f"{every_seconds} seconds"}
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_fn)
        .option("checkpointLocation", f"{job_dir}/progress")
        .trigger(**(interval_trigger if every_seconds else {"availableNow": True}))
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
