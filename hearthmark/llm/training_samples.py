"""Deterministic, size-limited document samples for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64


def sample_ids(df: DataFrame, max_rows: int) -> DataFrame:
    """Return the `max_rows` rows with the lowest `doc_id` hashes. `doc_id` must be unique."""
    non_null_df = df.filter(col("doc_id").isNotNull())
    return non_null_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)


def join_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Add `text` to rows from `sample_ids`, using a broadcast join to avoid a corpus shuffle."""
    return docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
