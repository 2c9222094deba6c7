"""Find near-duplicate embeddings with an exact metric range join.

For unit vectors, cosine similarity >= t is equivalent to Euclidean distance <= r = sqrt(2 - 2t).
Each vector's home cell is the Voronoi cell of its nearest pivot. If a matching pair spans two
cells, one vector lies within r/2 of their boundary and, by the triangle inequality, the other's
pivot is at most r further from it than its own. Vectors are replicated only to cells that satisfy
both bounds, and each cell is then joined independently. A pair found in both cells is counted in
the cell where the replica is closer to the boundary.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    first,
    forall,
    lit,
    pmod,
    sha2,
    size,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from hearthmark.llm.arrays import is_run_start, lengths_to_offsets
from hearthmark.llm.components import DisjointSets, connected_components
from hearthmark.llm.tiles import replicate_to_tiles
from hearthmark.operators.lookups import lookup, salted_lookup
from hearthmark.sources.storage import materialize_to_storage

# Maximum total number of elements across all pivot vectors (32 MB).
_MAX_PIVOT_COMPONENTS = 1 << 22
_MAX_PIVOTS = 16_384
_MIN_PIVOTS = 4
_ROWS_PER_MATMUL = 128
# Margin that ensures rounding error never prevents a vector from being replicated to a cell.
_TOLERANCE = 1e-6


def embedding_components(
    vectors: DataFrame, min_cosine: float = 0.95, block_rows: int = 8192
) -> DataFrame:
    """Group `embedding`s into components connected by cosine similarity >= `min_cosine`.

    Returns `vec_id`, `n_links`, `component_id` (the smallest id in the component) and `kept`.
    Matches are exact to double precision. Identical vectors are deduplicated before the join. Each
    cell is tiled into blocks of about `block_rows` vectors, and each tile emits neighbor counts and
    a spanning forest instead of its matching pairs.

    Vectors that are null, empty, all zero or contain a null or non-finite value match nothing, and
    vectors of different dimensions never match. Rows with the same id are reduced to their smallest
    valid vector. Rows with a null id are kept, with zero links and a null component. Other columns
    are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    vec_id = col("vec_id").cast("bigint")
    vectors_by_id = materialize_to_storage(
        vectors.filter(vec_id.isNotNull())
        .groupBy(vec_id.alias("vec_id"))
        .agg(
            F.min(when(_is_valid_vector(col("embedding")), col("embedding"))).alias(
                "embedding"
            )
        )
        .withColumn("digest", _vector_digest())
    )
    distinct_vectors = materialize_to_storage(
        vectors_by_id.filter(col("embedding").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            count("*").alias("size"),
            first("embedding").alias("embedding"),
        )
    )
    matches = materialize_to_storage(
        _range_join(distinct_vectors.drop("digest"), min_cosine, block_rows)
    )
    roots = connected_components(matches.filter(col("node") != col("parent")))
    neighbor_counts = matches.groupBy("node").agg(
        F.sum("n_partners").alias("n_partners")
    )
    components = materialize_to_storage(
        distinct_vectors.join(neighbor_counts, "node", "left")
        .join(roots, "node", "left")
        .select(
            "digest",
            "size",
            (col("size") - 1 + coalesce("n_partners", lit(0))).alias("n_links"),
            coalesce("root", "node").alias("root"),
        )
    )
    rows = salted_lookup(
        vectors_by_id.drop("embedding"), components, ["digest"], "size", vec_id
    )
    rows = rows.unionByName(
        vectors.filter(vec_id.isNull()).select(vec_id), allowMissingColumns=True
    )
    component_id = coalesce("root", "vec_id")
    return rows.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        vec_id.eqNullSafe(component_id).alias("kept"),
    )


def assign_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's home cell and a mask of the other cells to replicate it to."""
    cosines = unit_vectors @ pivots.T
    home_cells = cosines.argmax(axis=1)
    home_cosines = cosines.max(axis=1, keepdims=True)
    replica_mask = (
        _cosine_to_euclidean(cosines)
        <= _cosine_to_euclidean(home_cosines) + radius + _TOLERANCE
    )
    # Tighter bound: in Euclidean space, the boundary is the hyperplane bisecting the two pivots.
    replica_mask &= (
        home_cosines - cosines
        <= radius / 2 * _cosine_to_euclidean(pivots[home_cells] @ pivots.T) + _TOLERANCE
    )
    replica_mask[np.arange(len(unit_vectors)), home_cells] = False
    return home_cells, replica_mask


def deduplicate_pivots(candidates: np.ndarray, min_cosine: float) -> np.ndarray:
    """Drop unit vectors that are near-duplicates of an earlier candidate.

    Multiple pivots in one near-duplicate cluster would replicate all its members to each of their
    cells.
    """
    is_distinct = [
        (candidates[:i] @ vector < min_cosine).all()
        for i, vector in enumerate(candidates)
    ]
    return candidates[is_distinct]


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_finite & exists(vector, lambda x: x != 0)


def _vector_digest() -> Column:
    """Hash the embedding, falling back to `vec_id` so that null embeddings are not a hot key."""
    serialized = coalesce(col("embedding").cast("string"), col("vec_id").cast("string"))
    return unhex(sha2(serialized, 256))


def _cosine_to_euclidean(cosines: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by powers of two so squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _units(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    dims = batch["embedding"].value_lengths().to_numpy()
    for dim in np.unique(dims).tolist():
        yield dim, batch.filter(dims == dim)


def _sample_pivots(
    vectors: DataFrame, min_cosine: float, block_rows: int
) -> dict[int, np.ndarray]:
    """Select pivots by hash-sampling the vectors, and return them keyed by dimension."""
    n_vectors, max_dim = vectors.agg(count("*"), F.max(size("embedding"))).first()
    target_pivots = max(_MIN_PIVOTS, math.ceil(2 * n_vectors / block_rows))
    n_pivots = min(target_pivots, _MAX_PIVOTS, _MAX_PIVOT_COMPONENTS // (max_dim or 1))
    sample = (
        vectors.orderBy(xxhash64("node")).limit(n_pivots).select("embedding").toArrow()
    )
    return {
        dim: deduplicate_pivots(
            _units(_to_scaled_matrix(rows["embedding"])), min_cosine
        )
        for batch in sample.combine_chunks().to_batches()
        for dim, rows in _group_by_dimension(batch)
    }


def _get_pivots_for_dimension(pivots: Broadcast, dim: int) -> np.ndarray:
    """Return the pivots for `dim`, or a single default pivot if that dimension was not sampled."""
    return pivots.value.get(dim, np.eye(1, dim))


def _range_join(vectors: DataFrame, min_cosine: float, block_rows: int) -> DataFrame:
    """Self-join the vectors on cosine similarity and return one row per tile and matched `node`.

    `n_partners` is the node's neighbor count in that tile, and `parent` is its root in the tile's
    spanning forest.
    """
    sc = vectors.sparkSession.sparkContext
    pivots = sc.broadcast(_sample_pivots(vectors, min_cosine, block_rows))
    schema = StructType(
        [*vectors.schema, *StructType.fromDDL("home int, visits array<int>")]
    )
    routed = materialize_to_storage(
        vectors.mapInArrow(
            partial(_route_rows, pivots, _cosine_to_euclidean(min_cosine)), schema
        )
    )
    cell_members = routed.select(
        "*",
        size("embedding").alias("length"),
        explode(array_append("visits", col("home"))).alias("cell"),
    ).drop("visits")

    is_home_cell = col("cell") == col("home")
    block_counts = cell_members.groupBy("length", "cell").agg(
        ceil(count_if(is_home_cell) / block_rows).alias("n_home"),
        ceil(count_if(~is_home_cell) / block_rows).alias("n_visiting"),
    )
    n_home_blocks = col("n_home")
    n_replica_blocks = col("n_visiting")
    node_hash = xxhash64("node")
    tiled = replicate_to_tiles(
        lookup(cell_members, block_counts, ["length", "cell"]).filter(
            n_home_blocks > 0
        ),
        when(is_home_cell, pmod(node_hash, n_home_blocks)).otherwise(
            n_home_blocks + pmod(node_hash, n_replica_blocks)
        ),
        when(is_home_cell, n_home_blocks + n_replica_blocks).otherwise(n_home_blocks),
    )
    return (
        tiled.select(
            "length", "cell", "tile", "side", "home", "node", "size", "embedding"
        )
        .groupBy("length", "cell", "tile")
        .applyInArrow(
            lambda tile: _join_tile(tile, pivots, min_cosine),
            "node bigint, n_partners bigint, parent bigint",
        )
    )


def _route_rows(
    pivots: Broadcast, radius: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dim, dim_batch in _group_by_dimension(batch):
            dim_pivots = _get_pivots_for_dimension(pivots, dim)
            for start in range(0, len(dim_batch), _ROWS_PER_MATMUL):
                rows = dim_batch.slice(start, _ROWS_PER_MATMUL)
                home_cells, replica_mask = assign_cells(
                    _units(_to_scaled_matrix(rows["embedding"])), dim_pivots, radius
                )
                replica_cells = pa.ListArray.from_arrays(
                    lengths_to_offsets(replica_mask.sum(axis=1)),
                    np.nonzero(replica_mask)[1].astype(np.int32),
                )
                rows = rows.append_column("home", pa.array(home_cells, pa.int32()))
                yield rows.append_column("visits", replica_cells)


class _CellBoundaries:
    """Deduplicates cross-cell pairs by assigning each to this cell or to the replica's home cell.

    Both cells compute bit-identical boundary distances, so exactly one of them counts the pair.
    """

    def __init__(
        self,
        unit_vectors: np.ndarray,
        home_cells: np.ndarray,
        cell: int,
        pivots: np.ndarray,
    ) -> None:
        self._units = unit_vectors
        self._homes = home_cells
        self._cell = cell
        self._pivots = pivots
        self._visitor_depths = self._depths(
            np.arange(len(unit_vectors)), np.full(len(unit_vectors), cell)
        )

    def counts_here(
        self, home_rows: np.ndarray, replica_rows: np.ndarray
    ) -> np.ndarray:
        """Return True where the replica is closer to the boundary. Ties go to the lower cell id."""
        source_cells = self._homes[replica_rows]
        is_first = is_run_start(home_rows, source_cells)
        home_distances = self._depths(home_rows[is_first], source_cells[is_first])[
            np.cumsum(is_first) - 1
        ]
        replica_distances = self._visitor_depths[replica_rows]
        return np.where(
            self._cell < source_cells,
            replica_distances <= home_distances,
            replica_distances < home_distances,
        )

    def _depths(self, rows: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return each row's distance to the boundary between its home cell and the given cell.

        The result is scaled by the distance between the two cells' pivots.
        """
        distances = np.empty(len(rows))
        for chunk in np.array_split(
            np.arange(len(rows)), len(rows) // len(self._units) + 1
        ):
            normals = (
                self._pivots[self._homes[rows[chunk]]] - self._pivots[cells[chunk]]
            )
            distances[chunk] = (self._units[rows[chunk]] * normals).sum(axis=1)
        return distances


def _join_tile(tile: pa.Table, pivots: Broadcast, min_cosine: float) -> pa.Table:
    """Find a tile's matching pairs in float32, rechecking those near the threshold in float64."""
    sort_keys = ("side", "home", "node")
    tile = tile.sort_by([(name, "ascending") for name in sort_keys])
    sides, home_cells, nodes, sizes = (
        tile[name].to_numpy() for name in (*sort_keys, "size")
    )
    vectors = _to_scaled_matrix(tile["embedding"].combine_chunks())
    cell, boundaries = tile["cell"][0].as_py(), None
    # Replicas are placed in separate blocks, which are always on the right side of a tile.
    if home_cells[-1] != cell:
        dim_pivots = _get_pivots_for_dimension(pivots, vectors.shape[1])
        boundaries = _CellBoundaries(_units(vectors), home_cells, cell, dim_pivots)
    unit_vectors = _units(vectors).astype(np.float32)
    # Twice the worst-case cosine error from rounding two unit vectors and taking their dot product.
    error_bound = (unit_vectors.shape[1] + 3) * float(np.finfo(np.float32).eps)
    neighbor_counts = np.zeros(len(nodes), np.int64)
    union_find = DisjointSets(len(nodes))

    n_left = np.count_nonzero(sides <= 0)
    for start in range(0, n_left, _ROWS_PER_MATMUL):
        right_start = start if sides[0] == 0 else n_left
        cosines = (
            unit_vectors[start : min(start + _ROWS_PER_MATMUL, n_left)]
            @ unit_vectors[right_start:].T
        )
        candidates = np.flatnonzero(cosines >= min_cosine - error_bound)
        left, right = np.divmod(candidates, max(1, cosines.shape[1]))
        left, right = left + start, right + right_start
        is_match = left < right
        borderline = np.flatnonzero(cosines.take(candidates) < min_cosine + error_bound)
        for chunk in np.array_split(borderline, len(borderline) // len(nodes) + 1):
            is_match[chunk] &= (
                _pairwise_cosines(vectors[left[chunk]], vectors[right[chunk]])
                >= min_cosine
            )
        if boundaries:
            is_match &= boundaries.counts_here(left, right)
        left, right = left[is_match], right[is_match]
        np.add.at(neighbor_counts, left, sizes[right])
        np.add.at(neighbor_counts, right, sizes[left])
        union_find.unite(left, right)

    result = pa.table(
        {
            "node": nodes,
            "n_partners": neighbor_counts,
            "parent": nodes[union_find.lowest],
        }
    )
    return result.filter(neighbor_counts > 0)


def _pairwise_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute cosines row by row, so results at the threshold do not depend on the tile's shape."""
    return (left * right).sum(axis=1) / np.sqrt(
        (left**2).sum(axis=1) * (right**2).sum(axis=1)
    )
