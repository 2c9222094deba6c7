"""Test helpers for reading tables without Spark and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from hearthmark.models.base import Model
from hearthmark.operators.reshaping import create_local_df
from hearthmark.sources.schemas import SCHEMAS


def read_pandas(data_dir: str, table: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.register(table, pq.read_table(path))
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    result: DataFrame, expected: pa.Table | DataFrame, rel: float = 1e-9
) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for floats."""
    actual = result.toArrow()
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(_values_match(row[name], expected_row[name], rel) for name in row), (
            row,
            expected_row,
        )


def assert_proportion(mask: pd.Series, expected: float) -> None:
    """Assert that the proportion of true values is within four standard errors of `expected`."""
    assert abs(mask.mean() - expected) <= 4 * math.sqrt(
        expected * (1 - expected) / len(mask)
    )


def assert_halves_baseline_error(predictions: pd.DataFrame) -> None:
    """Assert that the median absolute test error is at most half that of a train-mean baseline."""
    assert np.isfinite(predictions["predicted"]).all()
    test = predictions.query("split_name == 'test'")
    baseline = predictions.query("split_name == 'train'")["actual"].mean()
    error, baseline_error = (
        (test["actual"] - pred).abs() for pred in (test["predicted"], baseline)
    )
    assert error.median() <= baseline_error.median() / 2


def compute_r2(actual: np.ndarray, predicted: np.ndarray) -> float:
    return 1 - np.mean((actual - predicted) ** 2) / np.var(np.asarray(actual))


def compute_metrics(predictions: pd.DataFrame) -> dict[str, float]:
    errors = (predictions["actual"] - predictions["predicted"]).abs()
    return {
        "r2": compute_r2(predictions["actual"], predictions["predicted"]),
        "mae": errors.mean(),
        "rmse": math.sqrt((errors**2).mean()),
        "mape": 100 * (errors / predictions["actual"]).mean(),
    }


def make_labelled_df(
    spark: SparkSession, features: np.ndarray, labels: np.ndarray
) -> DataFrame:
    """Build a regression input DataFrame, using the row index as `listing_id`."""
    columns = {
        "listing_id": range(len(labels)),
        "features": list(features),
        "label": labels,
    }
    df = create_local_df(
        spark, columns, "listing_id long, features array<double>, label double"
    )
    return df.withColumn("features", array_to_vector(df["features"]))


def collect_predictions(model: Model, df: DataFrame) -> np.ndarray:
    """Return the model's predictions, ordered by `listing_id`."""
    scored = to_pandas(model.transform(df).select("listing_id", "prediction"))
    return scored.sort_values("listing_id")["prediction"].to_numpy()


def executed_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same rows, along with an accumulator that counts every row evaluation."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    @arrow_udf("boolean")
    def count_rows(values: pa.Array) -> pa.Array:
        row_counter.add(len(values))
        return pa.repeat(True, len(values))

    return df.where(count_rows.asNondeterministic()(df.columns[0])), row_counter


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _values_match(actual: object, expected: object, rel: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=1e-10)
    return actual == expected
