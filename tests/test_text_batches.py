"""Tests that batched text features match their row-wise reference implementations."""

from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import arrays_zip, col, inline

from hearthmark.functions.description_features import (
    description_feature_struct,
    description_features,
)
from hearthmark.operators.reshaping import create_local_df
from hearthmark.operators.tfidf import Vocabulary
from tests.helpers import assert_same_rows, executed_plan

# Synthetic descriptions, already cleaned.
TEXTS = [
    "",
    "a",
    "the",
    "spacious goldfish pool pool pool ready to move",
    "already to moved under the construction",
    "ultra premium high end parking near the metro under construction",
    "pool the pool x pool",
    "dark old basic " * 300 + "corner",
]


@pytest.fixture(scope="module", params=[1, 16])
def texts(spark, request):
    df = create_local_df(
        spark, {"id": range(len(TEXTS)), "text": TEXTS}, "id int, text string"
    )
    return df.repartition(request.param, "id")


@pytest.fixture(scope="module")
def vocabulary(spark, texts):
    stop_words = create_local_df(spark, {"word": ["the", "to"]}, "word string")
    return Vocabulary.fit(texts, "text", stop_words, min_documents=1)


def test_feature_struct_matches_feature_columns(texts):
    struct_df = texts.select(
        "id", description_feature_struct(col("text")).alias("features")
    )
    expected_df = texts.withColumns(description_features(col("text"))).drop("text")
    assert_same_rows(struct_df.select("id", "features.*"), expected_df)


def test_terms_are_counted_per_document(vocabulary):
    term_counts = Counter()
    document_counts = Counter()
    for text in TEXTS:
        tokens = [
            word for word in text.split() if len(word) > 1 and word not in ("the", "to")
        ]
        terms = [*tokens, *map(" ".join, pairwise(tokens))]
        term_counts.update(terms)
        document_counts.update(set(terms))
    assert vocabulary.terms.select(
        ["term", "n_occurrences", "n_documents"]
    ).to_pylist() == [
        {
            "term": term,
            "n_occurrences": term_counts[term],
            "n_documents": document_counts[term],
        }
        for term in sorted(term_counts)
    ]


def test_transform_matches_term_weights_without_interpreted_lambdas(texts, vocabulary):
    vectors_df = vocabulary.transform(texts, "text")
    assert "lambdafunction" not in executed_plan(vectors_df)
    exploded_terms = inline(arrays_zip("term_indices", "term_counts", "term_weights"))
    actual_df = vectors_df.select("id", exploded_terms).select(
        "id",
        vocabulary.term_at(col("term_indices")).alias("term"),
        col("term_counts").cast("int").alias("tf"),
        col("term_weights").alias("weight"),
    )
    assert_same_rows(actual_df, vocabulary.term_weights(texts, "id", "text"))
