"""Label encoding for categorical columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, count_distinct, lit, struct
from pyspark.sql.types import NumericType

from hearthmark.functions.listing_features import MISSING_CATEGORY
from hearthmark.functions.numeric import to_indicator, sum_columns
from hearthmark.operators.lookups import (
    broadcast_if_small,
    localize_if_small,
    salted_lookup,
)
from hearthmark.operators.ranking import with_position
from hearthmark.sources.storage import materialize_to_storage

FALLBACK_CODE = 0

_SCHEMA = "column_name string, category string, code int, n_rows bigint"


def code_column(column: str) -> str:
    """Return the name of the encoded column for a categorical column."""
    return f"{column}_enc"


@dataclass(frozen=True)
class CategoryCodes:
    """Label encoder that indexes each column's values from 0 in code point order.

    Nulls are treated as the string `nan`. Values are free text entered by sellers, so cardinality
    is unbounded: the codes are stored in a lookup table (`column_name`, `category`, `code`,
    `n_rows`) and applied with joins. The table is held in memory only if its measured size is
    small enough to broadcast.
    """

    columns: Sequence[str]
    table: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit the codes for all columns in a single scan."""
        counts_df = (
            _stack_categories(df, columns).groupBy("column_name", "category").count()
        )
        codes_df = with_position(counts_df, ["column_name"], "category", "code").select(
            "column_name",
            "category",
            col("code").cast("int"),
            col("count").alias("n_rows"),
        )
        return cls(columns, localize_if_small(codes_df))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the encoded columns and `n_unseen`, the count of unseen values that defaulted to 0."""
        numeric_cols = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        for column in self.columns:
            codes_df = self.table.filter(col("column_name") == column).select(
                col("category").alias("_category"),
                col("code").alias(code_column(column)),
                col("n_rows").alias("_n_rows"),
            )
            keyed_df = df.withColumn("_category", _to_category(column))
            # Check size per column so one high-cardinality column does not block other broadcasts.
            if (
                self.table.isLocal()
                or (codes_df := localize_if_small(codes_df)).isLocal()
            ):
                keyed_df = keyed_df.join(broadcast(codes_df), "_category", "left")
            else:
                salt_by = struct("_category", *numeric_cols)
                keyed_df = salted_lookup(
                    keyed_df,
                    materialize_to_storage(codes_df),
                    ["_category"],
                    "_n_rows",
                    salt_by,
                )
            df = keyed_df.drop("_category", "_n_rows")
        encoded_cols = [code_column(column) for column in self.columns]
        return df.withColumns(
            {
                **{name: coalesce(name, lit(FALLBACK_CODE)) for name in encoded_cols},
                "n_unseen": sum_columns(
                    to_indicator(col(name).isNull()) for name in encoded_cols
                ),
            }
        )

    def code_of(self, column: str, category: str) -> int:
        """Return the code of a category, or raise `KeyError` if it is unknown."""
        is_match = (col("column_name") == column) & (col("category") == category)
        row = self.table.filter(is_match).first()
        if row is None:
            raise KeyError(f"{column} has no category {category!r}")
        return row["code"]

    def unseen(self, df: DataFrame, key: str) -> DataFrame:
        """Return the categories in `df` that were not seen during fitting.

        `n_keys` counts the distinct keys with each unseen category, and `fallback_category` is
        the category whose code is used instead.
        """
        codes_df = broadcast_if_small(self.table)
        fallback_df = codes_df.filter(col("code") == FALLBACK_CODE).select(
            "column_name", col("category").alias("fallback_category")
        )
        return (
            _stack_categories(df, self.columns, keep=[key])
            .join(codes_df, ["column_name", "category"], "left_anti")
            .groupBy("column_name", "category")
            .agg(count_distinct(key).alias("n_keys"))
            .join(fallback_df, "column_name", "left")
        )

    def save(self, path: str) -> None:
        self.table.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, columns: Sequence[str]) -> Self:
        return cls(columns, localize_if_small(spark.read.schema(_SCHEMA).parquet(path)))


def _to_category(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(MISSING_CATEGORY))


def _stack_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    categories_df = df.select(
        *keep, *(_to_category(column).alias(column) for column in columns)
    )
    return categories_df.unpivot(list(keep), list(columns), "column_name", "category")
