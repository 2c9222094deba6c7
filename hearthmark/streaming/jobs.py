"""Structured Streaming jobs that incrementally update an output table from new input files.

A run processes the available data and stops, or keeps running if `every_seconds` is set. The next
run with the same `output_dir` resumes from the checkpoint. Late data is never dropped, so there are
no watermarks. The stateful jobs use built-in aggregates, whose partial aggregation reduces hot keys
before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_format, lit, struct

from hearthmark.markets import MARKETS
from hearthmark.models.listing_pricer import PRICE_COLUMNS
from hearthmark.operators.evaluation import evaluate
from hearthmark.operators.pricing import with_base_quote
from hearthmark.operators.reshaping import union_all
from hearthmark.operators.statistics import price_range
from hearthmark.plans.estimates.errors import MODEL_KEYS, filter_evaluable_estimates
from hearthmark.plans.valuation.publishing import pinned_pricer
from hearthmark.sources.keyed_table import id_range
from hearthmark.sources.tables import read_stream, read_stream_repartitioned, read_table
from hearthmark.sources.versions import job_folder, resolve_output_dir
from hearthmark.streaming.sinks import append_new_keys, upsert_stream


def stream_score_new_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pricer_dir: str | None = None,
    every_seconds: int = 0,
) -> DataFrame:
    """Score submitted listings as they arrive, using the model saved by `score_new_listings`.

    Each request is stored once. Redeliveries may arrive months later, so requests are deduplicated
    against the output table to avoid unbounded streaming state. A resumed stream keeps using the
    model it started with.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    job_dir = job_folder(spark, output_dir, "stream_score_new_listings")
    pricer = pinned_pricer(spark, data_dir, output_dir, pricer_dir, f"{job_dir}/pricer")
    scored_df = pricer.price(read_stream_repartitioned(spark, data_dir, "new_listings"))
    prices_df = scored_df.select("request_id", "draft_id", *PRICE_COLUMNS)
    return append_new_keys(prices_df, job_dir, "request_id", every_seconds)


def stream_latest_scenario_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every_seconds: int = 0,
) -> DataFrame:
    """Maintain the request count and the latest request's quote for each calculator session."""
    areas = read_table(spark, data_dir, "market_areas")
    requests = union_all(
        with_base_quote(
            read_stream(spark, data_dir, market.scenarios_table), areas, market
        ).select(
            lit(market.name).alias("market"),
            "session_id",
            struct("requested_at", "scenario_id", "base_quote").alias("request"),
        )
        for market in MARKETS
    )
    keys = ["market", "session_id"]
    sessions = (
        requests.filter(col("session_id").isNotNull())
        .groupBy(*keys)
        .agg(count("*").alias("n_requests"), F.max("request").alias("latest"))
        .select(*keys, "n_requests", "latest.scenario_id", "latest.base_quote")
    )
    job_dir = job_folder(spark, output_dir, "stream_latest_scenario_quotes")
    return upsert_stream(sessions, job_dir, keys, every_seconds, id_range("session_id"))


def stream_sector_price_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every_seconds: int = 0,
) -> DataFrame:
    """Maintain the listing count, price range and mean price for each sector."""
    sector_summary = (
        read_stream(spark, data_dir, "listings")
        .filter(col("sector").isNotNull())
        .groupBy("sector")
        .agg(
            count("*").alias("n_rows"),
            count("price_cr").alias("n_priced"),
            *price_range("price_cr"),
        )
    )
    job_dir = job_folder(spark, output_dir, "stream_sector_price_summary")
    return upsert_stream(sector_summary, job_dir, ["sector"], every_seconds)


def stream_estimate_error_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every_seconds: int = 0,
) -> DataFrame:
    """Maintain estimate error metrics for each model and calendar month."""
    estimates = filter_evaluable_estimates(read_stream(spark, data_dir, "estimate_log"))
    monthly_df = estimates.withColumn(
        "estimate_month", date_format("estimated_at", "yyyy-MM")
    )
    keys = [*MODEL_KEYS, "estimate_month"]
    job_dir = job_folder(spark, output_dir, "stream_estimate_error_metrics")
    return upsert_stream(
        evaluate(monthly_df, keys, "estimate"), job_dir, keys, every_seconds
    )
