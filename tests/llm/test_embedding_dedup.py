import itertools
import math

import numpy as np
import pytest

from hearthmark.llm import jobs
from hearthmark.llm.embedding_dedup import (
    embedding_components,
    assign_cells,
    deduplicate_pivots,
)
from tests.helpers import read_pandas
from tests.llm.made_up_corpus import (
    reference_connected_components,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def reference_components(vectors, min_cosine):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= min_cosine
    np.fill_diagonal(adjacency, False)
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, n, components[i], components[i] == i)
        for i, n in enumerate(adjacency.sum(axis=1).tolist())
    ]


@pytest.mark.parametrize("dimensions, min_cosine", [(3, 0.997), (24, 0.95)])
def test_components_match_brute_force(spark, dimensions, min_cosine):
    rng = np.random.default_rng(dimensions)
    centroids = l2_normalize(rng.normal(size=(90, dimensions)))
    noise_std = math.sqrt((1 - min_cosine) / dimensions)
    base_vectors = centroids[
        np.concatenate([rng.integers(0, 90, 350), np.zeros(150, int)])
    ]
    vectors = base_vectors + rng.normal(scale=noise_std, size=base_vectors.shape)
    vectors = rng.permutation(np.vstack([vectors, np.tile(vectors[-1], (300, 1))]))
    result = embedding_components(
        table(spark, enumerate(vectors), SCHEMA), min_cosine, 48
    )
    assert collect_sorted_tuples(result) == reference_components(vectors, min_cosine)


@pytest.mark.parametrize("dimensions", [64, 1536])
def test_near_threshold_cosines_are_resolved_in_double_precision(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    originals, orthogonal = (
        l2_normalize(rng.normal(size=(100, dimensions))) for _ in range(2)
    )
    orthogonal = l2_normalize(
        orthogonal - originals * (orthogonal * originals).sum(axis=1, keepdims=True)
    )
    cosines = 0.95 + np.tile([[1e-11], [-1e-11]], (50, 1))
    vectors = np.vstack(
        [originals, cosines * originals + np.sqrt(1 - cosines**2) * orthogonal]
    )
    result = embedding_components(table(spark, enumerate(vectors), SCHEMA))
    assert [degree for _, degree, _, _ in collect_sorted_tuples(result)] == [1, 0] * 100


def test_vectors_are_replicated_only_to_cells_within_radius():
    rng = np.random.default_rng(0)
    _, replica_mask = assign_cells(
        l2_normalize(rng.normal(size=(2000, 3))),
        l2_normalize(rng.normal(size=(50, 3))),
        0.05,
    )
    assert 0 < replica_mask.sum(axis=1).mean() < 0.5


def test_replication_fraction_decreases_with_cell_count():
    rng = np.random.default_rng(0)
    vectors, pivots = (l2_normalize(rng.normal(size=(n, 64))) for n in (500, 4096))
    coarse_fraction, fine_fraction = (
        assign_cells(vectors, pivots[:n], math.sqrt(0.1))[1].mean() for n in (64, 4096)
    )
    assert fine_fraction < 0.07 < 0.25 < coarse_fraction


def test_near_duplicate_pivots_are_removed():
    rng = np.random.default_rng(0)
    distinct_pivots = l2_normalize(rng.normal(size=(20, 64)))
    near_duplicates = l2_normalize(
        distinct_pivots[0] + rng.normal(scale=0.005, size=(30, 64))
    )
    assert np.array_equal(
        deduplicate_pivots(np.vstack([distinct_pivots, near_duplicates]), 0.95),
        distinct_pivots,
    )


def test_pairs_symmetric_about_cell_boundary_are_counted_once(spark):
    lattice = [
        point for point in itertools.product([-1.0, 0.0, 1.0], repeat=5) if any(point)
    ]
    vectors = np.array(lattice)
    result = embedding_components(table(spark, enumerate(vectors), SCHEMA), 0.55, 16)
    assert collect_sorted_tuples(result) == reference_components(vectors, 0.55)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [(100 + i, vector) for i, vector in enumerate(invalid_vectors)]
    rows += [(1, [3.0, 4.0]), (1, [3.0, 4.0]), (2, [1e200, 0.0]), (3, [3.0, 4.0, 0.0])]
    rows += [(None, [3.0, 4.0]), (4, [1.0] * 5000), (5, [2.0] * 5000)]
    # The cosine similarity of vectors 1 and 2 is exactly the threshold.
    result = embedding_components(
        with_conflicting_columns(table(spark, rows, SCHEMA)), 0.6
    )
    assert collect_sorted_tuples(result) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
        *((100 + i, 0, 100 + i, True) for i in range(len(invalid_vectors))),
        (None, 0, None, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(table(spark, [], SCHEMA)).isEmpty()


def test_job_matches_brute_force(spark, small_data):
    vectors = np.stack(
        read_pandas(small_data, "embeddings").sort_values("vec_id")["embedding"]
    )
    expected = reference_components(vectors.astype(float), 0.95)
    assert collect_sorted_tuples(jobs.embedding_groups(spark, small_data)) == expected
