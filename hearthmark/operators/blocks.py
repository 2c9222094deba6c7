"""Iterative NumPy passes over a DataFrame, for models that Spark ML has no estimator for."""

import math
import pickle
from collections.abc import Callable, Hashable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame

Block = tuple[np.ndarray, ...]
Sums = dict[Hashable, "np.ndarray | float | Sums"]
Key = tuple[int, ...]
Result = TypeVar("Result")

# Approximate number of partial results merged at each node of the tree aggregation.
_FAN_IN = 32


class CachedBlocks:
    """Context manager that caches a DataFrame on the executors as blocks of NumPy arrays.

    Rows are transferred from the JVM once, through Arrow. The RDD API is used for its tree
    aggregation: each partial result is a full gradient or set of weights, too large for one task
    to collect from every partition. Blocks lost with an executor are recomputed from the DataFrame.
    """

    def __init__(
        self,
        df: DataFrame,
        to_block: Callable[[pa.RecordBatch], Block],
        max_rows: int = 10_000,
    ) -> None:
        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, max_rows):
                    block = to_block(batch.slice(start, max_rows))
                    yield pa.record_batch({"block": [pickle.dumps(block)]})

        serialized_rdd = df.mapInArrow(serialize_blocks, "block binary").rdd
        self._blocks = serialized_rdd.map(lambda row: pickle.loads(row["block"]))

    def __enter__(self) -> Self:
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.unpersist()

    def update(self, update_fn: Callable[[Iterator[Block]], Iterator[Block]]) -> None:
        """Replace each partition's cached blocks with the output of `update_fn`."""
        previous_rdd = self._blocks
        self._blocks = previous_rdd.mapPartitions(update_fn).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            self._blocks.count()
        finally:
            previous_rdd.unpersist()

    def sum(self, aggregate_fn: Callable[[int, Iterator[Block]], Sums]) -> Sums:
        """Call `aggregate_fn` with each partition's ID and blocks, and sum the results by key."""
        partial_sums = self._blocks.mapPartitionsWithIndex(
            lambda partition_id, blocks: [aggregate_fn(partition_id, blocks)]
        )
        depth = math.ceil(math.log(max(partial_sums.getNumPartitions(), 2), _FAN_IN))
        return partial_sums.treeAggregate({}, _add_sums, _add_sums, depth)

    def sum_over(
        self,
        partition_ids: Sequence[int],
        aggregate_fn: Callable[[int, Iterator[Block]], Sums],
    ) -> Sums:
        """Like `sum`, but for a small subset of partitions, summed in the given order."""

        def aggregate_partition(blocks: Iterator[Block]) -> list[Sums]:
            return [aggregate_fn(TaskContext.get().partitionId(), blocks)]

        return reduce(
            _add_sums,
            self._blocks.context.runJob(
                self._blocks, aggregate_partition, partition_ids
            ),
        )

    def regroup(
        self,
        map_fn: Callable[[int, Iterator[Block]], Iterator[tuple[Key, Block]]],
        reduce_fn: Callable[[Key, list[Block]], Result],
        n_partitions: int,
    ) -> list[tuple[Key, Result]]:
        """Shuffle the keyed blocks that `map_fn` emits per partition and apply `reduce_fn` per key.

        Each key's blocks are ordered by source partition, and the results are sorted by key.
        Shuffle files are cleaned up immediately, so repeated calls do not fill executor disks.
        """

        def tag_with_partition_id(
            partition_id: int, blocks: Iterator[Block]
        ) -> Iterator[tuple]:
            return (
                (key, (partition_id, block))
                for key, block in map_fn(partition_id, blocks)
            )

        def reduce_partition(records: Iterator[tuple]) -> Iterator[tuple[Key, Result]]:
            sorted_records = sorted(
                records, key=lambda record: (record[0], record[1][0])
            )
            for key, group in groupby(sorted_records, itemgetter(0)):
                yield key, reduce_fn(key, [block for _, (_, block) in group])

        shuffled_rdd = self._blocks.mapPartitionsWithIndex(
            tag_with_partition_id
        ).partitionBy(n_partitions)
        results = shuffled_rdd.mapPartitions(reduce_partition).collect()
        shuffled_rdd.cleanShuffleDependencies()
        return sorted(results, key=itemgetter(0))


def scale_sums(sums: Sums, factor: float) -> Sums:
    return {
        name: scale_sums(value, factor) if isinstance(value, dict) else value * factor
        for name, value in sums.items()
    }


def _add_sums(left: Sums, right: Sums) -> Sums:
    if not left or not right:
        return left or right
    return {
        name: (
            _add_sums(value, right[name])
            if isinstance(value, dict)
            else value + right[name]
        )
        for name, value in left.items()
    }
