"""Prediction evaluation and model comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, least, try_divide, when

from hearthmark.functions.error_metrics import error_metrics
from hearthmark.functions.numeric import is_close, rounded_sort_key
from hearthmark.operators.histograms import histogram
from hearthmark.operators.ranking import top_k_per_group, with_rank

RESIDUAL_BINS = 50


def evaluate(
    predictions_df: DataFrame, keys: Sequence[str], prediction_col: str = "predicted"
) -> DataFrame:
    """Compute `n_pairs`, `mae`, `rmse`, `r2` and `mape` per group, against `actual`."""
    return predictions_df.groupBy(*keys).agg(
        *error_metrics(col("actual"), col(prediction_col))
    )


def with_r2_rank(metrics_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add `r2_rank`, where 1 is the best model in each group. Ties are broken by `model_name`."""
    order_by = [rounded_sort_key(col("r2")).desc_nulls_last(), "model_name"]
    return with_rank(metrics_df, order_by, "r2_rank", keys)


def best_models(metrics_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the row with the highest `r2` per group, omitting groups where it is always null."""
    ranked_df = with_r2_rank(metrics_df.filter(col("r2").isNotNull()), keys)
    return ranked_df.filter(col("r2_rank") == 1).drop("r2_rank")


def best_per_metric(metrics_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the best model per group and `metric`: highest `r2`, lowest `mae` and `mape`."""
    long_df = metrics_df.unpivot(
        [*keys, "model_name"], ["r2", "mae", "mape"], "metric", "metric_value"
    )
    value = col("metric_value")
    loss = when(col("metric") == "r2", -value).otherwise(value)
    is_best = is_close(loss, F.min(loss).over(Window.partitionBy(*keys, "metric")))
    tied_df = long_df.withColumn("is_best", is_best).filter("is_best")
    best_df = top_k_per_group(tied_df, [*keys, "metric"], ["model_name"], 1, "place")
    return best_df.select(*keys, "metric", "model_name", "metric_value")


def residual_histogram(
    predictions_df: DataFrame, keys: Sequence[str], prediction_col: str = "predicted"
) -> DataFrame:
    """Compute a histogram of residuals (actual - predicted) per group, with `mean_residual`."""
    bins_df = histogram(
        predictions_df, keys, col("actual") - col(prediction_col), RESIDUAL_BINS
    )
    return bins_df.withColumnRenamed("mean_value", "mean_residual")


def axis_limits(
    predictions_df: DataFrame,
    keys: Sequence[str],
    prediction_col: str = "predicted",
    margins: tuple[float, float] = (0.9, 1.1),
) -> DataFrame:
    """Compute `axis_low` and `axis_high` for each group's square predicted vs. actual plot."""
    low_factor, high_factor = margins
    return predictions_df.groupBy(*keys).agg(
        (F.min(least("actual", prediction_col)) * low_factor).alias("axis_low"),
        (F.max(greatest("actual", prediction_col)) * high_factor).alias("axis_high"),
    )


def importance_shares(importances_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank features per group, with `importance` as a percentage of the total and the maximum."""
    window = Window.partitionBy(*keys)
    scaled_importance = 100 * col("importance")
    ranked_df = with_rank(
        importances_df, [desc("importance"), "feature_name"], "importance_rank", keys
    )
    shares_df = ranked_df.select(
        *keys,
        "feature_name",
        "importance_rank",
        try_divide(scaled_importance, F.sum("importance").over(window)).alias(
            "importance_pct"
        ),
        try_divide(scaled_importance, F.max("importance").over(window)).alias(
            "pct_of_top"
        ),
    )
    return shares_df.withColumn(
        "running_pct", F.sum("importance_pct").over(window.orderBy("importance_rank"))
    )
