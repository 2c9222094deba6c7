"""Latent semantic analysis (LSA): the truncated SVD of the uncentred TF-IDF matrix A.

The topics are the leading eigenvectors of AᵀA, found by block Krylov iteration (Musco and Musco,
"Randomized block Krylov methods", 2015). For a typical vocabulary size, the executors compute AᵀA
in a single pass without caching any rows. For larger vocabularies, each pass multiplies a block of
vectors by AᵀA on the executors. A few passes suffice, whereas `RowMatrix.computeSVD` scans the
rows once per Lanczos vector. Only matrices with one row per vocabulary term reach the driver.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from hearthmark.functions.splits import DEFAULT_SEED
from hearthmark.operators.blocks import Block, CachedBlocks, Sums
from hearthmark.operators.reshaping import create_local_df

N_TOPICS = 15

# Number of extra vectors per block, beyond the number of topics.
_N_OVERSAMPLES = 10
# Convergence threshold on the relative change of each squared singular value per pass.
_TOLERANCE = 5e-3
# Relative threshold below which a squared norm is treated as rounding error.
_EPSILON = 1e-13
# Small enough for a block to stay in the CPU cache while it is multiplied by every vector.
_BLOCK_ROWS = 500
# Up to this many terms, AᵀA takes at most 128 MB and fits in a task's memory.
_MAX_GRAM_TERMS = 4096
# Approximate number of products a task materialises at a time while accumulating AᵀA.
_PRODUCTS_PER_CHUNK = 1 << 14
# Rows above this density are faster to multiply as dense vectors.
_DENSITY_THRESHOLD = 0.1
# The per-task partial sums of AᵀA are merged in bands of this many rows.
_BAND_TERMS = 16

_SCHEMA = "topic int, singular_value double, loadings array<double>"


def topic_columns(n_topics: int = N_TOPICS) -> tuple[str, ...]:
    return tuple(f"nlp_lsa_{topic}" for topic in range(n_topics))


@dataclass(frozen=True)
class Topics:
    """A fitted LSA model with one row of term `loadings` per topic, by descending singular value.

    If the matrix rank is lower than the number of topics, the remaining topics are all zero.
    """

    loadings: np.ndarray
    singular_values: np.ndarray

    @classmethod
    def fit(cls, tfidf_df: DataFrame, n_terms: int, n_topics: int = N_TOPICS) -> Self:
        """Fit the topics on sparse TF-IDF vectors given as `term_indices` and `term_weights`."""
        vectors = tfidf_df.select("term_indices", "term_weights")
        if n_terms <= _MAX_GRAM_TERMS:
            gram = _gram_matrix(vectors, n_terms)
            eigvals, eigvecs = _leading_eigenvectors(
                lambda block: block @ gram, n_terms, n_topics
            )
        else:
            blocks = CachedBlocks(
                vectors, lambda batch: _to_coo_block(*batch.columns), _BLOCK_ROWS
            )
            with blocks:
                eigvals, eigvecs = _leading_eigenvectors(
                    lambda block: _multiply_by_gram_matrix(blocks, block),
                    n_terms,
                    n_topics,
                )

        loadings = np.zeros((n_topics, n_terms))
        singular_values = np.zeros(n_topics)
        for topic, eigvec in enumerate(eigvecs):
            # A singular vector's sign is arbitrary, so make its largest-magnitude loading positive.
            loadings[topic] = eigvec * np.sign(eigvec[np.abs(eigvec).argmax()])
            singular_values[topic] = np.sqrt(eigvals[topic])
        return cls(loadings, singular_values)

    def transform(self, tfidf_df: DataFrame) -> DataFrame:
        """Add one score column per topic, named by `topic_columns`."""
        loadings = self.loadings

        @arrow_udf("array<double>")
        def compute_scores(indices: pa.Array, weights: pa.Array) -> pa.Array:
            rows, terms, values = _to_coo_block(indices, weights)
            scores = [
                np.bincount(rows, values * topic[terms], len(indices))
                for topic in loadings
            ]
            offsets = np.arange(len(indices) + 1) * len(loadings)
            return pa.ListArray.from_arrays(
                offsets, np.column_stack(scores).astype(float).ravel()
            )

        names = topic_columns(len(loadings))
        return (
            tfidf_df.withColumn(
                "_scores", compute_scores("term_indices", "term_weights")
            )
            .withColumns(
                {name: col("_scores")[topic] for topic, name in enumerate(names)}
            )
            .drop("_scores")
        )

    def to_dataframe(self, spark: SparkSession) -> DataFrame:
        """Return one row per `topic`, with its `singular_value` and `loadings` by term index."""
        columns = {
            "topic": range(len(self.loadings)),
            "singular_value": self.singular_values,
            "loadings": list(self.loadings),
        }
        return create_local_df(spark, columns, _SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_dataframe(spark).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        topics = spark.read.schema(_SCHEMA).parquet(path).toArrow().sort_by("topic")
        return cls(
            np.array(topics["loadings"].to_pylist()),
            topics["singular_value"].to_numpy(),
        )


def _to_coo_block(indices: pa.Array, weights: pa.Array) -> Block:
    """Convert a batch of sparse vectors to COO format: row indices, term indices and values."""
    rows = pc.list_parent_indices(indices).to_numpy().astype(np.int32)
    return rows, indices.flatten().to_numpy(), weights.flatten().to_numpy()


def _gram_matrix(vectors: DataFrame, n_terms: int) -> np.ndarray:
    """Compute AᵀA in one pass over A. It is symmetric, so each band starts at the diagonal."""
    schema = "start bigint, products binary"

    def compute_partial_bands(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_terms, n_terms))
        for batch in batches:
            _add_products(sums, *batch.columns)
        sums[np.diag_indices(n_terms)] /= 2
        for start in range(0, n_terms, _BAND_TERMS):
            band_slice = slice(start, start + _BAND_TERMS)
            band = sums[band_slice, start:] + sums[start:, band_slice].T
            if band.any():
                yield pa.record_batch({"start": [start], "products": [band.tobytes()]})

    def merge_bands(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffers = (band.as_buffer() for batch in batches for band in batch["products"])
        band = sum(map(np.frombuffer, buffers))
        yield pa.record_batch({"start": [key[0].as_py()], "products": [band.tobytes()]})

    # Use as many reduce tasks as map tasks, so each reads about one partial matrix's worth of data.
    n_tasks = max(1, vectors.rdd.getNumPartitions())
    partials = vectors.mapInArrow(compute_partial_bands, schema).repartition(
        n_tasks, "start"
    )
    bands = partials.groupBy("start").applyInArrow(merge_bands, schema).toArrow()
    gram = np.zeros((n_terms, n_terms))
    for start, products in zip(
        bands["start"].to_pylist(), bands["products"], strict=True
    ):
        band_slice = slice(start, start + _BAND_TERMS)
        band = np.frombuffer(products.as_buffer()).reshape(-1, n_terms - start)
        gram[band_slice, start:], gram[start:, band_slice] = band, band.T
    return gram


def _add_products(sums: np.ndarray, indices: pa.Array, weights: pa.Array) -> None:
    """Accumulate each row's pairwise products in `sums`, at either (i, j) or (j, i), not both."""
    is_dense = pc.list_value_length(indices).fill_null(
        0
    ).to_numpy() > _DENSITY_THRESHOLD * len(sums)
    _add_sparse_products(
        sums, *_to_coo_block(indices.filter(~is_dense), weights.filter(~is_dense))
    )
    for chunk in _iter_chunks(np.flatnonzero(is_dense), _BLOCK_ROWS):
        rows, terms, values = _to_coo_block(indices.take(chunk), weights.take(chunk))
        unique_terms, columns = np.unique(terms, return_inverse=True)
        dense = np.zeros((len(chunk), len(unique_terms)))
        dense[rows, columns] = values
        sums[np.ix_(unique_terms, unique_terms)] += np.triu(dense.T @ dense)


def _add_sparse_products(
    sums: np.ndarray, rows: np.ndarray, terms: np.ndarray, values: np.ndarray
) -> None:
    """Accumulate the product of each entry with itself and with each later entry in its row.

    Entries are processed in term order, so the cells being updated stay in the CPU cache.
    """
    terms = terms.astype(np.min_scalar_type(len(sums)))
    order = np.argsort(terms, kind="stable")
    n_pairs = np.bincount(rows).cumsum().take(rows.take(order)) - order
    chunk_bounds = np.arange(_PRODUCTS_PER_CHUNK, n_pairs.sum(), _PRODUCTS_PER_CHUNK)
    split_idx = np.searchsorted(n_pairs.cumsum(), chunk_bounds)
    for left_idx, counts in zip(
        np.split(order, split_idx), np.split(n_pairs, split_idx), strict=True
    ):
        right_idx = (left_idx - counts.cumsum() + counts).repeat(counts)
        right_idx += np.arange(len(right_idx))
        flat_idx = (terms.take(left_idx).astype(np.intp) * len(sums)).repeat(counts)
        flat_idx += terms.take(right_idx)
        products = values.take(left_idx).repeat(counts)
        products *= values.take(right_idx)
        np.add.at(sums.reshape(-1), flat_idx, products)


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _multiply_by_gram_matrix(blocks: CachedBlocks, vectors: np.ndarray) -> np.ndarray:
    """Multiply each row of `vectors` by AᵀA, in one pass over A."""

    def multiply_partition(_: int, partition: Iterator[Block]) -> Sums:
        products = np.zeros_like(vectors)
        for rows, terms, values in partition:
            rows = rows.astype(np.intp)
            terms = terms.astype(np.intp)
            for product, vector in zip(products, vectors, strict=True):
                scores = np.bincount(rows, values * vector[terms])
                product += np.bincount(terms, values * scores[rows], len(vector))
        return {"products": products}

    return blocks.sum(multiply_partition).get("products", np.zeros_like(vectors))


def _leading_eigenvectors(
    matmul: Callable[[np.ndarray], np.ndarray], size: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `k` leading non-zero eigenvalues and row eigenvectors of a PSD matrix."""
    basis = products = eigvecs = np.empty((0, size))
    eigvals = np.empty(0)
    initial_block = np.random.default_rng(DEFAULT_SEED).normal(
        size=(k + _N_OVERSAMPLES, size)
    )
    block = _orthonormalize_against(initial_block, basis)
    while len(block):
        product = matmul(block)
        basis = np.vstack([basis, block])
        products = np.vstack([products, product])

        prev_eigvals = eigvals
        ritz_values, rotation = np.linalg.eigh(basis @ products.T)
        top_idx = np.flatnonzero(ritz_values > _EPSILON * ritz_values[-1])[::-1][:k]
        eigvals = ritz_values[top_idx]
        eigvecs = rotation[:, top_idx].T @ basis
        if len(eigvals) == len(prev_eigvals) and np.allclose(
            prev_eigvals, eigvals, _TOLERANCE, 0
        ):
            break
        block = _orthonormalize_against(product, basis)
    return eigvals, eigvecs


def _orthonormalize_against(candidates: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalise `candidates` against the orthonormal `basis`, dropping dependent vectors."""
    # The second pass removes basis components left by rounding error in the first.
    for _ in range(2):
        residual = candidates - candidates @ basis.T @ basis
        eigvals, rotation = np.linalg.eigh(residual @ residual.T)
        is_nonzero = eigvals > _EPSILON * np.square(candidates).sum()
        candidates = (
            rotation[:, is_nonzero] / np.sqrt(eigvals[is_nonzero])
        ).T @ residual
    return candidates
