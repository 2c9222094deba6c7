"""Tests for how single-file tables are partitioned for expensive per-row processing."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from hearthmark.sources.tables import scan_repartitioned
from tests.helpers import executed_plan


@pytest.fixture
def spread(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("hearthmark.sources.tables._SPREAD_BYTES", 10_000)
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1")

    def write_and_scan(rows_per_core, rows_per_group=None):
        values = np.random.default_rng(0).random(
            rows_per_core * spark.sparkContext.defaultParallelism
        )
        path = f"{tmp_path}/{rows_per_core}.parquet"
        pq.write_table(pa.table({"value": values}), path, row_group_size=rows_per_group)
        df = scan_repartitioned(session, path, StructType.fromDDL("value double"))
        assert df.count() == len(values)
        return df

    return write_and_scan


def test_file_with_enough_row_groups_is_not_shuffled(spread):
    assert "Exchange" not in executed_plan(spread(2000, rows_per_group=200))


@pytest.mark.parametrize("rows_per_core", [2000, 8000])
def test_single_large_row_group_is_split_into_bounded_partitions(spread, rows_per_core):
    partition_sizes = (
        spread(rows_per_core).groupBy(spark_partition_id()).count().collect()
    )
    assert max(size for _, size in partition_sizes) <= 1300
