"""Pre-sort pass that finds recurring seeds and decides how to partition their suffixes.

A suffix whose seed occurs only once in the corpus is distinguished by that prefix alone and need
not be shuffled (Bingmann, Sanders and Schimek, "Communication-efficient string sorting", 2020).
Seeds are counted by hash. A collision only causes an extra suffix to be shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when, xxhash64

from hearthmark.llm.arrays import hash_rows, is_run_start, iter_utf8_texts
from hearthmark.llm.suffixes.anchors import WindowSizes, iter_anchored_chunks
from hearthmark.llm.suffixes.runs import as_strings

_CHUNKS_PER_AGGREGATION = 16
_SAMPLE_INTERVAL = 64
_SAMPLES_PER_RANGE = 32
# These two limits cap the partitioner's size at about 1.5 MB.
_MAX_RANGES = 16_384
_MAX_HOT_SEEDS = 131_072


def iter_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, bytes]]:
    """Yield (doc_id, doc_key, UTF-8 text) for each row with a non-null id."""
    for batch in batches:
        doc_ids = batch["doc_id"].to_pylist()
        doc_keys = batch["doc_key"].to_pylist()
        for doc_id, doc_key, text in zip(
            doc_ids, doc_keys, iter_utf8_texts(batch["text"])
        ):
            if doc_id is not None:
                yield doc_id, doc_key, text


def find_recurring_seeds(docs: DataFrame, windows: WindowSizes) -> DataFrame:
    """Return a row per `doc_key` and `seed`, for seeds that occur more than once in the corpus.

    Each task pre-aggregates its seed counts. Only the row holding a partial count (`tally`) is
    shuffled by seed alone to be summed. The seed's other rows are already known to recur, so they
    are salted with `doc_key` to avoid skew.
    """
    schema = "seed bigint, doc_key bigint, tally int, sample binary"
    # Sort so that a retried task aggregates the same documents together.
    partial_counts = docs.sortWithinPartitions("doc_key").mapInArrow(
        partial(_count_seeds, windows), schema
    )
    known_to_recur = col("tally") == 0
    seed_window = Window.partitionBy(
        "seed", when(known_to_recur, col("doc_key")).otherwise(0)
    )
    return partial_counts.withColumn("total", F.sum("tally").over(seed_window)).filter(
        known_to_recur | (col("total") > 1)
    )


@dataclass(frozen=True)
class SuffixPartitioner:
    """Splits the suffix array into partitions ("parts") that are merged independently.

    Suffixes are range-partitioned lexicographically, with sampled seeds as splitters. If the capped
    number of splitters is not enough, each range is further split into stripes by seed hash. A hot
    seed (listed in `crowded`) would overload any partition, so its windows are hash-partitioned
    individually.
    """

    splitters: np.ndarray
    n_stripes: int
    n_parts: int
    crowded: np.ndarray

    @classmethod
    def fit(
        cls, seeds: DataFrame, windows: WindowSizes, suffixes_per_part: int
    ) -> Self:
        """Compute balanced partitions from the materialized output of `find_recurring_seeds`."""
        n_suffixes = seeds.agg(F.sum("tally")).first()[0] or 0
        n_cores = seeds.sparkSession.sparkContext.defaultParallelism
        n_parts = max(8 * n_cores, math.ceil(n_suffixes / suffixes_per_part))
        n_ranges = min(n_parts, _MAX_RANGES)
        n_stripes = math.ceil(n_parts / n_ranges)

        sampled = seeds.filter(col("sample").isNotNull()).orderBy(
            xxhash64("seed", "doc_key")
        )
        sampled = (
            sampled.limit(n_ranges * _SAMPLES_PER_RANGE).select("sample").toArrow()
        )
        sample = np.unique(
            np.array(sampled["sample"].to_pylist(), f"S{windows.seed_bytes}")
        )
        step = max(1, math.ceil(len(sample) / n_ranges))

        hot_seeds = seeds.filter(col("total") > suffixes_per_part // 4).select(
            "total", "seed"
        )
        hot_seeds = (
            hot_seeds.distinct().orderBy(desc("total"), "seed").limit(_MAX_HOT_SEEDS)
        )
        return cls(
            splitters=sample[step::step],
            n_stripes=n_stripes,
            n_parts=n_ranges * n_stripes,
            crowded=hot_seeds.toArrow()["seed"].to_numpy(),
        )

    def band_widths(self, max_fan_out: int) -> list[int]:
        """Return the number of adjacent partitions per band for each shuffle, ending with 1."""
        n_levels = max(1, math.ceil(math.log(self.n_parts, max_fan_out)))
        fan_out = math.ceil(self.n_parts ** (1 / n_levels))
        return [fan_out**level for level in reversed(range(n_levels))]

    def is_crowded(self, seeds: np.ndarray) -> np.ndarray:
        return np.isin(hash_rows(seeds), self.crowded)

    def parts_of_seeds(self, seeds: np.ndarray) -> np.ndarray:
        range_ids = np.searchsorted(self.splitters, as_strings(seeds))
        return range_ids * self.n_stripes + hash_rows(seeds) % self.n_stripes

    def parts_of_windows(self, texts: np.ndarray) -> np.ndarray:
        return hash_rows(texts) % self.n_parts


def _count_seeds(
    windows: WindowSizes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = iter_anchored_chunks(iter_documents(batches), windows)
    while chunk_group := list(islice(chunks, _CHUNKS_PER_AGGREGATION)):
        seeds = np.concatenate(
            [chunk.bytes_at(0, windows.seed_bytes) for chunk in chunk_group]
        )
        doc_keys = np.concatenate([chunk.anchors["doc_key"] for chunk in chunk_group])
        hashes = hash_rows(seeds)
        order = np.argsort(hashes, kind="stable")
        group_starts = np.flatnonzero(is_run_start(hashes[order]))
        counts = np.zeros(len(hashes), np.int32)
        counts[order[group_starts]] = np.diff(group_starts, append=len(hashes))
        rows = np.sort(order[is_run_start(hashes[order], doc_keys[order])])

        samples = [None] * len(rows)
        samples[::_SAMPLE_INTERVAL] = map(bytes, seeds[rows[::_SAMPLE_INTERVAL]])
        yield pa.record_batch(
            {
                "seed": hashes[rows],
                "doc_key": doc_keys[rows],
                "tally": counts[rows],
                "sample": pa.array(samples, pa.binary()),
            }
        )
