"""Ranking, top-k selection and deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, row_number, spark_partition_id, struct

from hearthmark.sources.storage import checkpoint

Order = Sequence[Column | str]


def with_rank(
    df: DataFrame, order_by: Order, rank_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group.

    Each group is sorted by a single task, so this is meant for small summaries, such as one row
    per model or feature. Use `with_position` for groups of any size.
    """
    return df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )


def top_k(df: DataFrame, order_by: Order, k: int, rank_col: str) -> DataFrame:
    """Return the top `k` rows with their rank. Each task emits only its local top `k`."""
    return with_rank(df.orderBy(*order_by).limit(k), order_by, rank_col)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, rank_col: str
) -> DataFrame:
    """Return the top `k` rows of each group with their rank.

    Spark also applies the row number limit before the shuffle, so each task shuffles at most `k`
    rows per group, even for a hot key.
    """
    return with_rank(df, order_by, rank_col, keys).filter(col(rank_col) <= k)


def with_position(
    df: DataFrame, keys: Sequence[str], order_col: str, position_col: str
) -> DataFrame:
    """Add a 0-based row number within each group, ordered by `order_col`, for groups of any size.

    Rows are range-partitioned and numbered in parallel, with each partition offset by the group's
    row count in the preceding partitions. The keys must not be null.
    """
    # Range boundaries are sampled, so checkpoint to keep the partitioning stable across retries.
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, order_col).withColumn(
            "_range", spark_partition_id()
        )
    )
    cumulative_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets_df = (
        partitioned_df.groupBy(*keys, "_range")
        .count()
        .select(*keys, "_range", (cumulative_count - col("count")).alias("_start"))
    )
    return (
        with_rank(partitioned_df, [order_col], "_rank", [*keys, "_range"])
        .join(offsets_df, [*keys, "_range"])
        .select(*df.columns, (col("_start") + col("_rank") - 1).alias(position_col))
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the latest row according to `recency_cols`.

    Uses an aggregate instead of a window so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*recency_cols)).alias("_latest")
    return (
        df.groupBy(*keys).agg(latest_row).select(*keys, "_latest.*").select(df.columns)
    )
