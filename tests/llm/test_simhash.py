import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthmark.llm import jobs, pigeonring
from hearthmark.llm.components import connected_components
from hearthmark.llm.pigeonring import PigeonringLayout, find_hamming_edges
from hearthmark.llm.simhash import drop_near_duplicates, simhash, simhash_components
from tests.helpers import read_pandas
from tests.llm.made_up_corpus import (
    make_documents_df,
    generate_text,
    reference_connected_components,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance=4):
    pairs = combinations(fingerprints.items(), 2)
    edges = [(i, j) for (i, a), (j, b) in pairs if (a ^ b).bit_count() <= max_distance]
    return reference_connected_components(fingerprints, edges)


@given(st.text("aBÉ \t\n\x0b\x0c\r\x1c\xa0", max_size=40))
def test_simhash_matches_reference_implementation(text):
    assert simhash(text.encode(), 4) % 2**64 == reference_simhash(text)


def test_simhash_counts_all_shingles_in_long_text():
    assert simhash(b"a " * 70_000 + b"b " * 80_000, 4) == simhash(b"b b b b", 4)


@settings(max_examples=300, deadline=None)
@given(st.data(), st.integers(0, 9))
def test_every_pair_within_max_distance_has_viable_chain(data, max_distance):
    layout = PigeonringLayout(max_distance)
    flipped_bits = data.draw(st.sets(st.integers(0, 63), max_size=max_distance))
    key_length = data.draw(st.integers(1, layout.n_segments))
    xor_diff = sum(1 << bit for bit in flipped_bits)
    matching_starts = [
        start
        for start in range(layout.n_segments)
        if any(not xor_diff & mask for mask in layout.key_masks(start, key_length))
    ]
    assert layout.viable(
        np.full(len(matching_starts), xor_diff, np.uint64), np.array(matching_starts)
    ).size


def test_chain_filter_prunes_candidates_with_matching_segment():
    two_in_second_segment = 0b11 << 13
    one_in_each = 1 << 13 | 1 << 26 | 1 << 39 | 1 << 52
    xor_diffs = np.array([two_in_second_segment, one_in_each], np.uint64)
    assert PigeonringLayout(4).viable(xor_diffs, np.array([0, 0])).tolist() == [1]


@pytest.mark.parametrize(
    "key_length, block_rows, broadcast_rows", [(1, 16, 1000), (3, 8, 0)]
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, key_length, block_rows, broadcast_rows
):
    monkeypatch.setattr(pigeonring, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(key_length)
    centroids = [rng.getrandbits(64) for _ in range(40)]
    values = {
        centroid ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        for centroid in centroids * 8 + centroids[:1] * 300
    }
    fingerprints = dict(enumerate(values))
    rows = [(node, value - (value >> 63 << 64)) for node, value in fingerprints.items()]
    fingerprints_df = table(spark, rows, "node bigint, fingerprint bigint")
    edges = collect_sorted_tuples(
        find_hamming_edges(fingerprints_df, PigeonringLayout(4), key_length, block_rows)
    )
    assert reference_connected_components(fingerprints, edges) == reference_groups(
        fingerprints
    )


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    shuffled_nodes = random.Random(0).sample(range(1000, 1150), 150)
    edges = [
        *pairwise(range(60)),
        *pairwise(shuffled_nodes),
        *((9000, i) for i in range(2000, 2500)),
    ]
    components_df = connected_components(
        table(session, [*edges, (7, 7)], "node bigint, parent bigint")
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_tuples(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_handles_edge_case_rows(spark):
    text = generate_text(random.Random(3), 20_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (5, text),
        (5, text),
        (4, text.upper() + " more"),
    ]
    rows += [(None, text), (6, "alone"), (6, "alone")]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    components_df = simhash_components(docs).select("doc_id", "component_id")
    assert collect_sorted_tuples(components_df) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 4),
        (6, 6),
        (None, None),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "row")) == [
        (i, "extra") for i in (1, 4, 6, None)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, small_data):
    docs = read_pandas(small_data, "documents")
    fingerprints = {
        doc.doc_id: reference_simhash(doc.text) for doc in docs.itertuples()
    }
    components = reference_groups(fingerprints)
    expected = sorted(
        (i, f"{value:016x}", components[i]) for i, value in fingerprints.items()
    )
    assert collect_sorted_tuples(jobs.simhash_groups(spark, small_data)) == expected
