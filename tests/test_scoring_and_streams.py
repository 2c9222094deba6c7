"""Batch scoring, merging and streams agree, however the input is cut and the jobs are stopped."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hearthmark import streaming
from hearthmark.plans.sql_statements import sql_statement
from hearthmark.sources.append_only_table import AppendOnlyTable
from hearthmark.sources.keyed_table import KeyedTable
from tests.helpers import assert_same_rows, run_duckdb, to_pandas


def write_stream_file(
    source_dir: str,
    target: Path,
    table: str,
    part: int,
    n_parts: int = 2,
    day: int | None = None,
) -> None:
    """Let every `n_parts`-th row of a table arrive as one file, the last row first."""
    rows = pq.read_table(f"{source_dir}/{table}.parquet")
    folder = target / f"{table}.parquet" / ("" if day is None else f"day={day}")
    folder.mkdir(parents=True, exist_ok=True)
    chosen = np.arange(part, rows.num_rows, n_parts)[::-1]
    # Streams ignore names with a leading underscore, and so never see a half-written file.
    pq.write_table(rows.take(chosen), folder / "_arriving")
    (folder / "_arriving").rename(folder / f"part-{part}-of-{n_parts}.parquet")


def run_and_fail_before_commit(monkeypatch, job, *arguments) -> None:
    """Stop a stream when a micro-batch is in the table but not yet recorded as done."""

    def and_stop(write):
        def write_and_stop(table, batch):
            write(table, batch)
            raise RuntimeError("stopped for the test")

        return write_and_stop

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(KeyedTable, "merge", and_stop(KeyedTable.merge))
        patch.setattr(AppendOnlyTable, "append", and_stop(AppendOnlyTable.append))
        job(*arguments)


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (streaming.stream_sector_price_summary, ["listings"]),
        (streaming.stream_estimate_error_metrics, ["estimate_log"]),
        (streaming.stream_latest_scenario_quotes, ["scenarios_usd", "scenarios_inr"]),
    ],
)
def test_stream_resumes_without_losing_or_doubling(
    spark, small_data, tmp_path, monkeypatch, job, tables
):
    arrivals = tmp_path / "in"
    arguments = (spark, str(arrivals), str(tmp_path / "out"))
    write_stream_file(small_data, arrivals, "market_areas", 0, n_parts=1)

    def deliver_third(part):
        for table in tables:
            write_stream_file(small_data, arrivals, table, part, n_parts=3, day=part)

    deliver_third(2)
    job(*arguments)
    deliver_third(1)
    run_and_fail_before_commit(monkeypatch, job, *arguments)
    deliver_third(0)
    expected = run_duckdb(small_data, sql_statement(job.__name__))
    assert_same_rows(job(*arguments), expected)
    assert_same_rows(job(*arguments), expected)


def test_a_running_stream_picks_up_new_files(spark, small_data, tmp_path):
    write_stream_file(small_data, tmp_path, "listings", 0)
    with ThreadPoolExecutor(1) as pool:
        job = streaming.stream_sector_price_summary
        running = pool.submit(job, spark, str(tmp_path), every_seconds=1)
        while not (spark.streams.active or running.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                write_stream_file(small_data, tmp_path, "listings", 1)
                query.processAllAvailable()
            finally:
                query.stop()
        assert_same_rows(
            running.result(), run_duckdb(small_data, sql_statement(job.__name__))
        )
