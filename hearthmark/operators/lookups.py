"""Lookup joins. A table is broadcast only if its size is measured or bounded."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from hearthmark.functions.numeric import sum_columns

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_MAX_SALTED_KEYS = 10_000
_MAX_SALTS = 65_536
_ROWS_PER_SALT = 256


def localize_if_small(df: DataFrame) -> DataFrame:
    """Return `df` as a local relation if it is within the broadcast limits, otherwise unchanged.

    The size check runs on an executor, so rows are sent to the driver only if they fit.
    """
    if df.isLocal():
        return df
    column_sizes = (_size_in_bytes(df[name], dtype) for name, dtype in df.dtypes)
    n_bytes = coalesce(F.sum(sum_columns(column_sizes)), lit(0))
    within_limits = (F.count("*") <= MAX_BROADCAST_ROWS) & (
        n_bytes <= MAX_BROADCAST_BYTES
    )
    collected_df = df.limit(MAX_BROADCAST_ROWS + 1).agg(
        when(within_limits, collect_list(struct("*")))
    )
    rows = collected_df.toArrow()[0][0]
    if not rows.is_valid:
        return df
    return df.sparkSession.createDataFrame(
        pa.Table.from_struct_array(rows.values), df.schema
    )


def _size_in_bytes(value: Column, kind: str) -> Column:
    if kind.startswith(("array", "map", "struct")):
        value = to_json(value)
    elif kind not in ("string", "binary"):
        return lit(8)
    return coalesce(octet_length(value).cast("bigint"), lit(0)) + 8


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of `df` is within the broadcast limits.

    Spark cannot know the size of an aggregate in advance, and would shuffle the large side before
    finding out. A DataFrame over the limits falls back to a shuffle join, where adaptive query
    execution splits skewed partitions.
    """
    localized_df = localize_if_small(df)
    return broadcast(localized_df) if localized_df.isLocal() else localized_df


def broadcast_if_bounded(df: DataFrame, max_rows: int | None) -> DataFrame:
    """Add a broadcast hint if the known upper bound `max_rows` is within the broadcast limit."""
    return (
        broadcast(df) if max_rows is not None and max_rows <= MAX_BROADCAST_ROWS else df
    )


def null_safe_join_key(keys: Sequence[str]) -> Column:
    """Build a struct join key that matches even if a key is null or `keys` is empty."""
    return struct(lit(True).alias("_any"), *keys)


def lookup(rows: DataFrame, dimension_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join a dimension table with one row per key; its columns are null for unmatched rows."""
    return rows.join(broadcast_if_small(dimension_df), list(keys), "left")


def salted_lookup(
    rows: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    count: str,
    salt_by: Column,
) -> DataFrame:
    """Left join a dimension table of any size with a salted shuffle join.

    The `count` column holds each key's frequency. Up to 10,000 of the most frequent keys are
    salted with a hash of `salt_by`; any key beyond that limit accounts for under 0.01% of the rows.
    `dimension_df` is read twice, so materialize it first.
    """
    n_salts = least(ceil(col(count) / _ROWS_PER_SALT), lit(_MAX_SALTS))
    hot_keys_df = broadcast(
        dimension_df.filter(col(count) > _ROWS_PER_SALT)
        .orderBy(desc(count), *keys)
        .limit(_MAX_SALTED_KEYS)
        .select(*keys, n_salts.alias("_n_salts"))
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys_df, list(keys), "left")
            .withColumn("_salt", salt)
            .drop("_n_salts")
        )

    salts_per_key = coalesce("_n_salts", lit(1))
    salted_df = with_salt(rows, pmod(xxhash64(salt_by), salts_per_key))
    replicated_df = with_salt(
        dimension_df, explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], "left").drop("_salt")


def with_sector_details(
    rows: DataFrame, sectors: DataFrame, key: str = "sector"
) -> DataFrame:
    """Add `base_price` and `sector_tier` by an exact match of `key` on the sector name."""
    details_df = sectors.select(
        col("sector").alias(key), "base_price", col("tier").alias("sector_tier")
    )
    return lookup(rows, details_df, [key])
