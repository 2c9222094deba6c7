"""Tests for reading, writing and replacing stored data. The malformed inputs are synthetic."""

import os
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, floor, raise_error
from hearthmark.sources.append_only_table import AppendOnlyTable
from hearthmark.sources.keyed_table import KeyedTable
from hearthmark.sources.schemas import LISTING_RECORD
from hearthmark.sources.storage import new_scratch_dir, get_checkpoint_dir
from hearthmark.sources.tables import read_table_repartitioned, read_table
from hearthmark.sources.versions import (
    OUTPUT_DIR_SETTING,
    VersionedFolder,
    resolve_output_dir,
)
from tests.helpers import executed_plan
from tests.made_up_tables import csv_line

LINE_STATUSES = {
    "ok": [
        csv_line(),
        csv_line(bhk='"3"', parking='""', price_cr="-0.5", amenity_score="7"),
        csv_line(bhk="-2147483648", listing_id="9223372036854775807"),
        csv_line(description='"' + 'long, ""text"" ' * 20_000 + '"'),
    ],
    "header": [",".join(LISTING_RECORD.names), "listing_id,anything"],
    "rejected": [
        None,
        "",
        csv_line()[: -len(",plain")],
        csv_line() + ",",
        csv_line() + "\n",
        *(csv_line(description=text) for text in ('"open', 'in"side', '"closed"late')),
        *(csv_line(listing_id=text) for text in ("", '""', "9223372036854775808")),
        *(
            csv_line(bhk=text)
            for text in ("2.0", "+2", " 2", "two", "٢", "-", "2147483648")
        ),
        *(
            csv_line(price_cr=text)
            for text in ("1e3", "NaN", ".5", "5.", "1d", "9" * 400)
        ),
    ],
}


def test_table_is_repartitioned_only_when_it_has_too_few_files(
    spark, odd_data, tmp_path
):
    repartitioned_df = read_table_repartitioned(spark, odd_data, "listings")
    assert (
        repartitioned_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    )
    repartitioned_df.write.parquet(f"{tmp_path}/listings.parquet")
    assert "Exchange" not in executed_plan(
        read_table_repartitioned(spark, str(tmp_path), "listings")
    )


def test_scratch_dir_is_under_checkpoint_dir(spark):
    assert new_scratch_dir(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_publish_keeps_previous_version_current(spark, tmp_path):
    versions = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versions.current()
    with versions.publishing("run") as first_version:
        pass
    with pytest.raises(RuntimeError), versions.publishing("run"):
        raise RuntimeError("stopped")
    assert versions.current() == first_version
    with versions.publishing("run") as third_version:
        pass
    assert versions.current() == third_version


def test_discard_deletes_only_versions_published_by_same_instance(spark, tmp_path):
    with VersionedFolder(spark, str(tmp_path)).publishing("run") as existing_dir:
        pass
    versions = VersionedFolder(spark, str(tmp_path))
    own_dirs = []
    for _ in range(3):
        with versions.publishing("run") as path:
            own_dirs.append(path)
    versions.discard_own_versions(keep=1)
    assert [os.path.exists(path) for path in (existing_dir, *own_dirs)] == [
        True,
        False,
        False,
        True,
    ]


class TestKeyedTable:
    SCHEMA = "key int, time int, note string"
    BATCHES = (
        [(1, 5, "late"), (1, 1, "early"), (2, 1, "only")],
        [(1, 3, "stale"), (3, 1, "old")],
        [(3, 2, None)],
    )
    CURRENT = [(1, 5, "late"), (2, 1, "only"), (3, 2, None)]

    def open(self, spark, path, **options):
        schema = spark.createDataFrame([], self.SCHEMA).schema
        return KeyedTable(spark, str(path), schema, ["key"], ["time"], **options)

    @pytest.mark.parametrize("max_layers", [1, 16])
    @pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1)])
    def test_merge_keeps_latest_record_regardless_of_batch_order(
        self, spark, tmp_path, order, max_layers
    ):
        table = self.open(spark, tmp_path, max_layers=max_layers)
        assert table.read().count() == 0
        for batch_index in order:
            table.merge(spark.createDataFrame(self.BATCHES[batch_index], self.SCHEMA))
        assert sorted(self.open(spark, tmp_path).read().collect()) == self.CURRENT

    def test_failed_merge_leaves_table_unchanged_and_can_be_retried(
        self, spark, tmp_path
    ):
        table = self.open(spark, tmp_path)
        table.merge(spark.createDataFrame(self.BATCHES[0], self.SCHEMA))
        batch_df = spark.createDataFrame(self.BATCHES[2], self.SCHEMA)
        with pytest.raises(PySparkException):
            table.merge(
                batch_df.withColumn("note", raise_error("stopped").cast("string"))
            )
        assert sorted(table.read().collect()) == self.CURRENT[:2]
        self.open(spark, tmp_path).merge(batch_df)
        assert sorted(table.read().collect()) == self.CURRENT

    def test_compaction_skips_unchanged_key_ranges(self, spark, tmp_path):
        def reopen_and_merge(rows):
            table = self.open(
                spark, tmp_path, key_range=floor(col("key") / 100), max_layers=2
            )
            table.merge(spark.createDataFrame(rows, self.SCHEMA))
            return table

        unchanged_rows = [(key, 0, "settled") for key in range(100)]
        initial_files = set(reopen_and_merge(unchanged_rows).read().inputFiles())
        for time in range(3):
            table = reopen_and_merge([(100, time, "busy")])

        assert sorted(table.read().collect()) == [*unchanged_rows, (100, 2, "busy")]
        assert initial_files < set(table.read().inputFiles())
        assert len(list(tmp_path.glob("*/rows/key_range=0"))) == 1
        assert "Exchange" not in executed_plan(table.read())
        assert len(table.superseded_folders()) == 3


def test_append_only_table_keeps_first_row_per_key_and_appends_atomically(
    spark, tmp_path
):
    def make_batch(*rows):
        return spark.createDataFrame(list(rows), "key int, note string")

    table = AppendOnlyTable(spark, f"{tmp_path}/table", make_batch().schema, "key")
    assert table.read().isEmpty()
    table.append(make_batch((1, "first"), (1, "first"), (5, "first")))
    with pytest.raises(PySparkException):
        table.append(
            make_batch((3, "lost")).withColumn(
                "note", raise_error("stop").cast("string")
            )
        )
    table.append(make_batch())
    table.append(make_batch((5, "again"), (3, "first")))
    stored_df = spark.read.parquet(f"{tmp_path}/table").drop("batch")
    assert sorted(stored_df.collect()) == [(1, "first"), (3, "first"), (5, "first")]
    assert "GreaterThanOrEqual(key,4)" in executed_plan(
        table.unseen(make_batch((4, ""), (9, "")))
    )


def test_default_output_dir_is_configured_or_logged(spark, tmp_path, caplog):
    assert resolve_output_dir(spark, None) in caplog.text
    session = spark.newSession()
    session.conf.set(OUTPUT_DIR_SETTING, str(tmp_path))
    assert resolve_output_dir(session, None) == str(tmp_path)
    assert resolve_output_dir(session, "given") == "given"
