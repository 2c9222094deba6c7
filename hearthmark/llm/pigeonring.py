"""An exact Hamming-distance self-join of 64-bit fingerprints using the pigeonring principle.

The bits form a ring of m segments. If two fingerprints differ in at most d bits, there is a
starting segment from which every chain of l consecutive segments differs in at most l * d / m bits
(Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search", 2018).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from hearthmark.llm.arrays import rebatch_by_group
from hearthmark.llm.components import EDGE_SCHEMA, DisjointSets
from hearthmark.llm.tiles import replicate_to_tiles
from hearthmark.operators.lookups import MAX_BROADCAST_ROWS, salted_lookup
from hearthmark.sources.storage import materialize_to_storage

_BITS = 64
# Shuffling one more row costs about as much as this many comparisons inside a bucket.
_COMPARISONS_PER_ROW = 100


@dataclass(frozen=True)
class PigeonringLayout:
    """A ring of `max_distance + 1` segments, so a chain's first segment must match exactly."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < _BITS:
            raise ValueError(f"max_distance must lie between 0 and {_BITS - 1}")

    @property
    def n_segments(self) -> int:
        return self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance allowed in a chain of `length` segments."""
        return length * self.max_distance // self.n_segments

    def chain_mask(self, start: int, length: int) -> int:
        return _bit_mask(self._edge(start), self._edge(start + length))

    def key_masks(self, start: int, length: int) -> list[int]:
        """Return the bit masks that define the bucket keys for a chain.

        Two fingerprints match under at least one mask if the chain is within its budgets. Each
        mask covers the first segment and one of `budget + 1` parts of the remaining segments.
        """
        low = self._edge(start + 1)
        high = self._edge(start + length)
        n_parts = self.budget(length) + 1
        boundaries = [
            low + (high - low) * part // n_parts for part in range(n_parts + 1)
        ]
        return [
            self.chain_mask(start, 1) | _bit_mask(*part)
            for part in pairwise(boundaries)
        ]

    def best_key_length(self, n_fingerprints: int) -> int:
        """Return the chain length for bucket keys that has the lowest estimated cost.

        Longer chains shuffle more rows but produce smaller buckets.
        """

        def cost(length: int) -> float:
            sizes = [
                n_fingerprints / 2 ** mask.bit_count()
                for mask in self.key_masks(0, length)
            ]
            return sum(_COMPARISONS_PER_ROW + size / 2 for size in sizes)

        return min(range(1, self.n_segments + 1), key=cost)

    def viable(self, diff_bits: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of the pairs whose chains from `starts` are all within budget."""
        candidates = np.arange(len(diff_bits))
        for length in range(2, self.n_segments):
            masks = [self.chain_mask(start, length) for start in range(self.n_segments)]
            chain_diff = (
                diff_bits[candidates] & np.array(masks, np.uint64)[starts[candidates]]
            )
            candidates = candidates[np.bitwise_count(chain_diff) <= self.budget(length)]
        return candidates

    def _edge(self, segment: int) -> int:
        return segment * _BITS // self.n_segments


def find_hamming_edges(
    fingerprints: DataFrame,
    ring: PigeonringLayout,
    key_length: int | None = None,
    block_rows: int = 1024,
) -> DataFrame:
    """Return edges connecting `node`s whose `fingerprint`s are within `ring.max_distance` bits.

    The input must be a materialised table of distinct fingerprints. Each task returns a spanning
    forest of the pairs it finds rather than every pair. Buckets larger than `block_rows` are split
    into tiles, and `key_length` defaults to a value chosen from the row count. Neither setting
    affects the connected components.
    """
    key_length = key_length or ring.best_key_length(fingerprints.count())
    bucketed = fingerprints.select(
        "node", "fingerprint", inline(_bucket_keys(ring, key_length))
    )
    large_buckets = materialize_to_storage(
        bucketed.groupBy("bucket").count().filter(col("count") > block_rows)
    )
    if large_buckets.count() <= MAX_BROADCAST_ROWS:
        bucketed = bucketed.join(broadcast(large_buckets), "bucket", "left")
    else:
        bucketed = salted_lookup(
            bucketed, large_buckets, ["bucket"], "count", col("node")
        )

    n_blocks = coalesce(ceil(col("count") / block_rows), lit(1))
    return (
        replicate_to_tiles(bucketed, pmod(xxhash64("fingerprint"), n_blocks), n_blocks)
        .select(
            xxhash64("bucket", "tile").alias("tile"),
            "side",
            "start",
            "fingerprint",
            "node",
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(partial(_find_tile_edges, ring), EDGE_SCHEMA)
    )


def _bit_mask(low: int, high: int) -> int:
    return sum(1 << (bit % _BITS) for bit in range(low, high))


def _bucket_keys(ring: PigeonringLayout, key_length: int) -> Column:
    buckets = []
    for start in range(ring.n_segments):
        for mask in (
            np.array(ring.key_masks(start, key_length), np.uint64)
            .view(np.int64)
            .tolist()
        ):
            key = xxhash64(lit(len(buckets)), col("fingerprint").bitwiseAND(mask))
            buckets.append(struct(lit(start).alias("start"), key.alias("bucket")))
    return array(*buckets)


def _find_tile_edges(
    ring: PigeonringLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "tile"):
        tiles, sides, starts, fingerprints, nodes = (
            column.to_numpy() for column in batch.columns
        )
        fingerprints = fingerprints.view(np.uint64)
        rows = np.arange(len(tiles))
        n_following = np.searchsorted(tiles, tiles, side="right") - rows - 1
        components = DisjointSets(len(rows))
        # Vectorised across tiles: compare each row with the one `offset` rows later in its tile.
        for offset in range(1, n_following.max() + 1):
            rows = rows[n_following[rows] >= offset]
            left = rows[sides[rows] + sides[rows + offset] == 0]
            diff_bits = fingerprints[left] ^ fingerprints[left + offset]
            candidates = ring.viable(diff_bits, starts[left])
            matches = left[
                candidates[np.bitwise_count(diff_bits[candidates]) <= ring.max_distance]
            ]
            components.unite(matches, matches + offset)
        parents = nodes[components.lowest]
        has_parent = parents != nodes
        yield pa.record_batch(
            {"node": nodes[has_parent], "parent": parents[has_parent]}
        )
