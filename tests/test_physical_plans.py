"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import col, count, repeat, spark_partition_id

from hearthmark import plans
from hearthmark.operators.lookups import localize_if_small, salted_lookup
from hearthmark.operators.scaling import scaling_statistics
from hearthmark.sources.tables import read_table_repartitioned, read_table
from tests.helpers import executed_plan


@pytest.fixture(scope="module")
def many_files(spark, small_data, tmp_path_factory):
    """Return a data directory with enough listing files for a parallel scan, as at scale."""
    data_dir = tmp_path_factory.mktemp("many_files")
    read_table_repartitioned(spark, small_data, "listings").write.parquet(
        f"{data_dir}/listings.parquet"
    )
    for table in ("sectors", "stop_words"):
        read_table(spark, small_data, table).write.parquet(
            f"{data_dir}/{table}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        plans.description_topic_scores,
        plans.engineered_listing_features,
        plans.rule_price_listings,
    ],
)
def test_row_wise_jobs_do_not_shuffle(spark, many_files, job):
    assert not re.search(r"\bExchange", executed_plan(job(spark, many_files)))


def test_top_listings_per_sector_are_limited_before_shuffle(spark, many_files):
    plan = executed_plan(plans.underpriced_listings_by_sector(spark, many_files))
    assert re.search(r"WindowGroupLimit.*Partial", plan)


def test_term_weights_clean_text_once_and_avoid_python_udfs(spark, many_files):
    weights_df = plans.description_term_weights(spark, many_files)
    # Only the logical plan shows expressions that are collapsed into an aggregate's output.
    plan = weights_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == plan.count("aggregate(") == 1
    assert "Python" not in executed_plan(weights_df)


def test_rate_medians_scan_each_market_once(spark, small_data):
    assert (
        executed_plan(plans.market_rate_comparison(spark, small_data)).count("FileScan")
        == 2
    )


def test_scaling_statistics_do_not_explode_rows_before_aggregating(spark, many_files):
    listings_df = read_table(spark, many_files, "listings")
    plan = executed_plan(scaling_statistics(listings_df, ["bhk", "parking"]))
    assert not re.search("Expand|Generate", plan[plan.rindex("Aggregate(") :])


def test_salted_lookup_distributes_skewed_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(60_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    counts_df = skewed_df.groupBy("key").count().filter("key != 1")
    joined_df = salted_lookup(skewed_df, counts_df, ["key"], "count", col("id"))
    assert dict(joined_df.groupBy("count").agg(count("*")).collect()) == {
        None: 1,
        1: 29_999,
        30_000: 30_000,
    }
    partition_sizes = (
        joined_df.groupBy(spark_partition_id()).agg(count("count")).collect()
    )
    assert max(size for _, size in partition_sizes) < 12_000


def test_wide_rows_are_not_collected_to_driver(spark):
    wide_df = spark.range(40).withColumn(
        "text", repeat(col("id").cast("string"), 1 << 20)
    )
    assert localize_if_small(wide_df) is wide_df
    assert localize_if_small(wide_df.filter("id < 0")).isLocal()
