"""Jobs that compute error metrics for logged estimates. Each market is evaluated separately."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, log1p

from hearthmark.functions.error_metrics import mape, mean_huber_loss
from hearthmark.operators import evaluation
from hearthmark.operators.lookups import broadcast_if_small, with_sector_details
from hearthmark.sources.files import read_json, write_json
from hearthmark.sources.tables import read_table
from hearthmark.sources.versions import job_output

MODEL_KEYS = ["market", "model_name"]


def filter_evaluable_estimates(estimates: DataFrame) -> DataFrame:
    """Keep rows with a non-null estimate and a positive actual sale price."""
    return estimates.filter((col("actual") > 0) & col("estimate").isNotNull())


def logged_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per market and model."""
    return evaluation.evaluate(
        _read_evaluable_estimates(spark, data_dir), MODEL_KEYS, "estimate"
    )


def estimate_error_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate and rank the logged models within each market, and export the metrics as JSON."""
    metrics = evaluation.with_r2_rank(logged_model_metrics(spark, data_dir), ["market"])
    with job_output(spark, output_dir, "estimate_error_metrics") as job_dir:
        write_json(metrics, f"{job_dir}/metrics")
    return read_json(spark, f"{job_dir}/metrics", metrics.schema)


def estimate_huber_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate logged estimates with the log-scale Huber loss used to train the deep model."""
    log_error = log1p("actual") - log1p("estimate")
    return (
        _read_evaluable_estimates(spark, data_dir)
        .filter(col("estimate") > -1)
        .groupBy(*MODEL_KEYS)
        .agg(
            count("*").alias("n_pairs"),
            mean_huber_loss(log_error).alias("huber_loss"),
            avg(F.abs(log_error)).alias("log_mae"),
            count_if(F.abs(log_error) > 1).alias("n_gross"),
        )
    )


def estimate_errors_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute main-market errors by model and tier. Positive residuals are underestimates."""
    estimates = _read_evaluable_estimates(spark, data_dir).filter(
        col("market") == "main"
    )
    enriched = with_sector_details(
        estimates, read_table(spark, data_dir, "sectors"), key="area"
    )
    actual = col("actual")
    estimate = col("estimate")
    tier = coalesce("sector_tier", lit("unknown")).alias("tier")
    return enriched.groupBy("model_name", tier).agg(
        count("*").alias("n_pairs"),
        avg(actual - estimate).alias("mean_residual"),
        avg(F.abs(actual - estimate)).alias("mae"),
        mape(actual, estimate).alias("mape"),
    )


def best_model_per_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's best model for each of R², MAE and MAPE."""
    return evaluation.best_per_metric(logged_model_metrics(spark, data_dir), ["market"])


def best_model_residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the residual histogram of each market's best model."""
    best_models = _best_models(spark, data_dir)
    estimates = _read_evaluable_estimates(spark, data_dir).join(
        broadcast_if_small(best_models), MODEL_KEYS
    )
    return evaluation.residual_histogram(estimates, MODEL_KEYS, "estimate").select(
        "market",
        "bin_no",
        "model_name",
        "bin_low",
        "bin_high",
        "n_rows",
        "mean_residual",
    )


def best_model_actual_vs_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual vs. estimated prices for each market's best model, with plot axis limits."""
    estimates = _read_evaluable_estimates(spark, data_dir)
    limits = evaluation.axis_limits(estimates, MODEL_KEYS, "estimate")
    best_model_limits = _best_models(spark, data_dir).join(limits, MODEL_KEYS)
    return estimates.join(broadcast_if_small(best_model_limits), MODEL_KEYS).select(
        "estimate_id",
        *MODEL_KEYS,
        "actual",
        "estimate",
        (col("actual") - col("estimate")).alias("residual"),
        "axis_low",
        "axis_high",
    )


def _read_evaluable_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_evaluable_estimates(read_table(spark, data_dir, "estimate_log"))


def _best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = logged_model_metrics(spark, data_dir)
    return evaluation.best_models(metrics, ["market"]).select(MODEL_KEYS)
