import math
import random
import re
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from hearthmark.llm import imatch
from hearthmark.llm.imatch import SUBSET_FRACTIONS, Lexicon, fingerprint_similarity
from tests.helpers import executed_plan
from tests.llm.made_up_corpus import (
    make_documents_df,
    sort_nulls_last,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

RNG = random.Random(0)
TEXTS = [generate_text(RNG, 150, "south") for _ in range(100)]


def signed_hash(data, seed=42):
    return int.from_bytes(xxhash.xxh64_digest(data, seed % 2**64), signed=True)


def hash_terms(text):
    return {signed_hash(word.encode()) for word in re.findall(r"[^\W_]+", text.lower())}


def plain_code(term):
    term_seed = signed_hash(struct.pack("<i", 42), signed_hash(struct.pack("<q", term)))
    return (term >> 32 << 32) + sum(
        1 << subset
        for subset, fraction in enumerate(SUBSET_FRACTIONS)
        if signed_hash(struct.pack("<i", subset), term_seed) % 2**30 / 2**30 < fraction
    )


def reference_fingerprint(text, code_by_term):
    doc_freqs = Counter(
        term for corpus_text in TEXTS for term in hash_terms(corpus_text)
    )
    n_common = sum(doc_freqs[term] > 10 for term in hash_terms(text))
    codes, signatures = (
        sorted(map(code_by_term.get, hash_terms(text) & code_by_term.keys())),
        [],
    )
    if len(codes) < max(5, (len(codes) + n_common) / 4):
        codes = sorted(map(plain_code, hash_terms(text)))
    for subset in range(len(SUBSET_FRACTIONS)):
        digest = 42
        for code in (subset_codes := [code for code in codes if code >> subset & 1]):
            digest = signed_hash(struct.pack("<q", code), digest)
        signatures.append(f"{digest % 2**64:x}" if subset_codes else "")
    if not codes:
        signatures[0] = f"{signed_hash(text.encode()) % 2**64:x}"
    return ":".join(signatures)


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon.fit(
        with_conflicting_columns(
            make_documents_df(spark, enumerate([*TEXTS, None, ""]))
        )
    )


def test_lexicon_matches_idf_band_and_subset_fractions(lexicon):
    doc_freqs = Counter(term for text in TEXTS for term in hash_terms(text))
    rows = lexicon.terms.collect()
    expected = {term: n_docs for term, n_docs in doc_freqs.items() if 2 <= n_docs <= 10}
    assert {row.term: row.n_docs for row in rows} == expected
    for subset, fraction in enumerate(SUBSET_FRACTIONS):
        size = sum(row.code >> subset & 1 for row in rows)
        assert abs(size - fraction * len(rows)) <= 4 * math.sqrt(
            fraction * (1 - fraction) * len(rows)
        )


@pytest.mark.parametrize("max_broadcast_terms", [0, 1_000_000])
def test_edge_case_rows_match_reference_fingerprint(
    spark, lexicon, monkeypatch, max_broadcast_terms
):
    monkeypatch.setattr(imatch, "MAX_BROADCAST_TERMS", max_broadcast_terms)
    rows = [(1, None), (2, ""), (3, "?!"), (None, TEXTS[0]), (4, " ".join(TEXTS * 3))]
    rows += [
        (5, TEXTS[1]),
        (5, TEXTS[1]),
        (5, TEXTS[2]),
        (6, TEXTS[3][:20] + " unheardof"),
    ]
    fingerprints_df = lexicon.fingerprints(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    code_by_term = dict(lexicon.terms.select("term", "code").collect())
    expected = {
        (doc_id, reference_fingerprint(text or "", code_by_term))
        for doc_id, text in rows
    }
    assert collect_sorted_tuples(fingerprints_df) == sort_nulls_last(expected)
    assert "Python" not in executed_plan(fingerprints_df)


def test_similarity_decreases_with_edit_size(spark, lexicon):
    words = TEXTS[0].split()
    other_words = TEXTS[1].split()
    reordered_text = " ".join(reversed(words)).upper() + " unheardof"
    edited_texts = [
        " ".join(words[n_replaced:] + other_words[:n_replaced])
        for n_replaced in (0, 5, 40, 150)
    ]
    fingerprints = dict(
        lexicon.fingerprints(
            make_documents_df(spark, enumerate([*edited_texts, reordered_text]))
        ).collect()
    )
    scores = [
        fingerprint_similarity(lit(fingerprints[0]), lit(fingerprints[doc_id]))
        for doc_id in range(5)
    ]
    identical, small_edit, large_edit, unrelated, reordered = (
        spark.range(1).select(scores).first()
    )
    assert identical == reordered == 1 > small_edit > large_edit > unrelated


@pytest.mark.parametrize("too_many_to_broadcast", [False, True])
def test_exact_duplicates_do_not_change_lexicon(
    spark, lexicon, monkeypatch, too_many_to_broadcast
):
    if too_many_to_broadcast:
        monkeypatch.setattr(imatch, "MAX_BROADCAST_HASHES", 0)
    refitted_lexicon = Lexicon.fit(
        make_documents_df(spark, enumerate([*TEXTS, "", *[TEXTS[0]] * 50]))
    )
    assert collect_sorted_tuples(refitted_lexicon.terms) == collect_sorted_tuples(
        lexicon.terms
    )


def test_near_duplicates_stay_similar_when_cluster_is_one_third_of_corpus(spark):
    # The near-duplicates are synthetic edits of the first text.
    words = TEXTS[0].split()
    other_words = TEXTS[1].split()
    near_duplicates = [
        " ".join([*words[:i], f"typo{i}", *words[i + 1 :]]) for i in range(30)
    ]
    quarter_replaced = " ".join(words[:113] + other_words[:37])
    cluster = [
        *[TEXTS[0]] * 18,
        TEXTS[0].replace(" ", "  ", 1),
        *near_duplicates,
        quarter_replaced,
    ]
    docs = make_documents_df(spark, enumerate(cluster + TEXTS[1:]))
    fingerprints_df = Lexicon.fit(docs).fingerprints(docs)
    original = lit(fingerprints_df.filter("doc_id = 0").first().fingerprint)
    scored_df = fingerprints_df.select(
        "doc_id", fingerprint_similarity(original, col("fingerprint"))
    )
    scores = [score for _, score in collect_sorted_tuples(scored_df)]
    assert scores[:19] == [1] * 19
    assert min(scores[19:49]) > 0.5
    assert scores[49] > 0.2 > max(scores[50:])


def test_empty_lexicon_still_identifies_exact_duplicates(spark):
    lexicon = Lexicon.fit(make_documents_df(spark, []))
    assert lexicon.fingerprints(make_documents_df(spark, [])).isEmpty()
    fingerprints = dict(
        lexicon.fingerprints(
            make_documents_df(spark, enumerate(["a", "a", "b"]))
        ).collect()
    )
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]
