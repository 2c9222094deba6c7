"""Helpers for creating and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from hearthmark.functions.numeric import as_double, zero_if_missing


def create_local_df(
    spark: SparkSession, columns: Mapping[str, Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from in-memory values, such as column names or model coefficients."""
    return spark.createDataFrame(pa.table(dict(columns)), schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into rows of `column_name` and a double `value`, preserving nulls.

    Aggregating the result by `column_name` covers any number of columns in one scan and keeps the
    generated code small; rows are partially aggregated before the shuffle.
    """
    long_df = df.unpivot(list(keep), list(columns), "column_name", "value")
    return long_df.withColumn("value", as_double("value"))


def fill_missing_column_stats(stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Ensure per-column statistics have a row for every column, even if the input was empty."""
    names_df = create_local_df(
        stats_df.sparkSession, {"column_name": columns}, "column_name string"
    )
    return names_df.join(stats_df, "column_name", "left")


def vector_to_columns(
    df: DataFrame, vector_col: str, output_cols: Sequence[str]
) -> DataFrame:
    """Replace a Spark ML vector column with one column per element."""
    elements = {name: get(vector_col, index) for index, name in enumerate(output_cols)}
    return (
        df.withColumn(vector_col, vector_to_array(col(vector_col)))
        .withColumns(elements)
        .drop(vector_col)
    )


def align_columns(
    df: DataFrame, expected_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select `keep`, then `expected_cols` as doubles, filling missing columns and values with 0."""
    existing_cols = set(df.columns)
    aligned_cols = [
        (zero_if_missing(col(name)) if name in existing_cols else lit(0.0)).alias(name)
        for name in expected_cols
    ]
    return df.select(*keep, *aligned_cols)
