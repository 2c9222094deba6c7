"""Feature standardization to mean 0 and population standard deviation 1.

Spark ML's scaler divides by n - 1 and fails on missing values, so the statistics are computed here.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, concat, expr, inline, lit, sqrt, when

from hearthmark.functions.vectors import array_literal
from hearthmark.operators.reshaping import fill_missing_column_stats, create_local_df

_SCHEMA = "position int, feature_name string, mean_value double, scale_value double"
_FILL_MISSING_SQL = "coalesce(nanvl(_x, 0D), 0D)"


def scaling_statistics(
    df: DataFrame, features: Sequence[str], count_missing: bool = True
) -> DataFrame:
    """Compute each feature's `mean_value` and `scale_value` in a single scan.

    Missing values are imputed with 0. Setting `count_missing` reports their count as `n_filled`,
    but doubles the size of the summarized vector. A constant feature has scale 1.
    """
    input_array = _transform_features(features, _FILL_MISSING_SQL)
    if count_missing:
        input_array = concat(
            input_array,
            _transform_features(features, "double(_x IS NULL OR isnan(_x))"),
        )
    vector = array_to_vector(input_array)
    summary = Summarizer.metrics(
        "count", "sum", "mean", "variance", "min", "max"
    ).summary(vector)
    # Group by a constant so empty input yields no rows; a global summary would fail on it.
    summary_df = df.groupBy(lit("all")).agg(summary.alias("summary"))

    def slice_metric(metric: str, offset: int = 0) -> Column:
        values = vector_to_array(col("summary")[metric])
        return F.slice(values, offset + 1, len(features)).alias(metric)

    feature_stats = arrays_zip(
        lit(list(features)).alias("column_name"),
        slice_metric("sum", len(features)),
        *map(slice_metric, ("mean", "variance", "min", "max")),
    )
    n_rows = col("count")
    has_variance = col("min") < col("max")
    stddev_pop = sqrt(col("variance") * (n_rows - 1) / n_rows)
    stats_df = summary_df.select("summary.count", inline(feature_stats)).select(
        "column_name",
        F.round("sum").cast("bigint").alias("n_filled"),
        when(has_variance, col("mean")).otherwise(col("min")).alias("mean_value"),
        when(has_variance, stddev_pop).otherwise(1.0).alias("scale_value"),
    )
    return (
        fill_missing_column_stats(stats_df, features)
        .fillna({"n_filled": 0, "mean_value": 0.0, "scale_value": 1.0})
        .withColumnRenamed("column_name", "feature_name")
        .drop(*([] if count_missing else ["n_filled"]))
    )


def _transform_features(features: Sequence[str], sql_expr: str) -> Column:
    """Build an array by applying `sql_expr` to each feature's value `_x` and index `_i`.

    Repeating the expression for dozens of features would generate a method too large for the JVM
    to compile.
    """
    values_sql = ", ".join(f"double(`{name}`)" for name in features)
    return expr(f"transform(array({values_sql}), (_x, _i) -> {sql_expr})")


@dataclass(frozen=True)
class Scaling:
    """Standard scaler holding each feature's fitted mean and scale, in model input order."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Self:
        stats_df = scaling_statistics(df, features, count_missing=False)
        stats_by_feature = {row["feature_name"]: row for row in stats_df.collect()}
        return cls(
            tuple(features),
            tuple(stats_by_feature[name]["mean_value"] for name in features),
            tuple(stats_by_feature[name]["scale_value"] for name in features),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the standardized `features` vector, imputing missing values with 0 before scaling."""
        z_score_sql = f"({_FILL_MISSING_SQL} - {array_literal(self.means)}[_i]) / {array_literal(self.scales)}[_i]"
        return df.withColumn(
            "features", array_to_vector(_transform_features(self.features, z_score_sql))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        columns = {
            "position": range(len(self.features)),
            "feature_name": self.features,
            "mean_value": self.means,
            "scale_value": self.scales,
        }
        create_local_df(spark, columns, _SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        rows = sorted(spark.read.schema(_SCHEMA).parquet(path).collect())
        _, features, means, scales = zip(*rows, strict=True)
        return cls(features, means, scales)
