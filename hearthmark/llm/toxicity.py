"""Toxicity classifier trained with positive-unlabelled (PU) learning; needs no negative labels."""

from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    count_if,
    explode,
    first,
    lit,
    log,
    xxhash64,
)

from hearthmark.llm.additive_model import sigmoid
from hearthmark.llm.arrays import (
    is_run_start,
    letter_code_points,
    lengths_to_offsets,
    iter_utf8_texts,
)
from hearthmark.llm.bpe import split_at_safe_boundaries
from hearthmark.llm.model_files import read_model, write_model
from hearthmark.llm.positive_unlabelled import BinaryRows, fit_non_negative_pu
from hearthmark.llm.training_samples import sample_ids, join_texts
from hearthmark.sources.storage import materialize_to_storage

_STEM_LENGTHS = (4, 5, 7)
_CHUNK_CHARS = 1 << 18
# The term hash multiplies each letter by a fixed random weight for its position in the word.
_POSITION_WEIGHTS = np.random.PCG64(0).random_raw(64).view(np.int64) | 1
# Minimum log-likelihood ratio, in nats, of a term's count under its own rate vs. the corpus rate.
_MIN_EVIDENCE = 5.0


def term_hashes(text: str) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's lowercased words and their stems."""
    hashes = []
    for chunk in split_at_safe_boundaries(text, _CHUNK_CHARS):
        code_points = letter_code_points(f" {chunk.lower()} ")
        is_letter = code_points != 0
        word_boundaries = np.flatnonzero(is_letter[1:] != is_letter[:-1])
        lengths = word_boundaries[1::2] - word_boundaries[::2]
        starts = lengths_to_offsets(lengths)[:-1]
        letters = code_points[is_letter]
        positions = np.arange(len(letters)) - np.repeat(starts, lengths)
        prefix_sums = lengths_to_offsets(
            letters * _POSITION_WEIGHTS[positions % len(_POSITION_WEIGHTS)]
        )
        hashes.append(prefix_sums[starts + lengths] - prefix_sums[starts] + 1)
        for stem_length in _STEM_LENGTHS:
            stem_starts = starts[lengths >= stem_length]
            hashes.append(
                prefix_sums[stem_starts + stem_length] - prefix_sums[stem_starts]
            )
    hashes = np.sort(np.concatenate(hashes))
    return hashes[is_run_start(hashes)]


@dataclass(frozen=True)
class ToxicityClassifier:
    """Linear model over binary features for the `vocabulary` terms. The last weight is the bias."""

    vocabulary: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        confirmed: DataFrame,
        class_prior: float,
        max_positives: int = 10_000,
        max_unlabelled: int = 30_000,
    ) -> Self:
        """Train with the `doc_id`s in `confirmed` as positives and all of `docs` as unlabelled.

        `class_prior` is the estimated fraction of `docs` that is toxic. Training uses hash-based
        samples of at most `max_positives` and `max_unlabelled` documents. Feature selection runs in
        Spark and keeps every term that is clearly over-represented in the positives; only the
        presence of those terms is passed to the learner.

        Texts are deduplicated, and rows with a null id are skipped. If there are no positives,
        every text scores the prior. Other columns are ignored.
        """
        if not 0 < class_prior < 1:
            raise ValueError("class_prior must lie strictly between 0 and 1")
        examples = _sample_training_examples(
            docs, confirmed, max_positives, max_unlabelled
        )
        vocabulary = _select_informative_terms(examples)

        @arrow_udf("array<int>")
        def lookup_terms(texts: pa.Array) -> pa.Array:
            return pa.array(_find_term_indices(vocabulary, texts), pa.list_(pa.int32()))

        features = examples.select("*", lookup_terms("text").alias("terms")).drop(
            "text"
        )
        features = features.toArrow().sort_by("text_hash")

        def build_matrix(flag_column: str) -> BinaryRows:
            terms = features["terms"].filter(features[flag_column]).combine_chunks()
            nonzero_indices = (
                terms.value_parent_indices().to_numpy(),
                terms.flatten().to_numpy(),
            )
            return BinaryRows(len(terms), len(vocabulary), *nonzero_indices)

        weights = fit_non_negative_pu(
            build_matrix("positive"), build_matrix("unlabelled"), class_prior
        )
        return cls(vocabulary, weights)

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null is treated as empty."""

        @arrow_udf("double")
        def toxicity_scores(texts: pa.Array) -> pa.Array:
            weight_sums = [
                self.weights[terms].sum()
                for terms in _find_term_indices(self.vocabulary, texts)
            ]
            return pa.array(sigmoid(np.array(weight_sums) + self.weights[-1]))

        return toxicity_scores(text)

    def save(self, spark: SparkSession, path: str) -> None:
        write_model(spark, path, type(self).__name__, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        fields = read_model(spark, path, cls.__name__)
        return cls(
            np.array(fields["vocabulary"], np.int64), np.array(fields["weights"])
        )


def _find_term_indices(vocabulary: np.ndarray, texts: pa.Array) -> list[np.ndarray]:
    """Return, for each text, the indices of its terms in the sorted vocabulary."""
    padded_vocabulary = np.append(vocabulary, 0)
    indices_per_text = []
    for text in iter_utf8_texts(texts):
        hashes = term_hashes(text.decode())
        indices = np.searchsorted(vocabulary, hashes).astype(np.int32)
        indices_per_text.append(
            indices[
                (padded_vocabulary[indices] == hashes) & (indices < len(vocabulary))
            ]
        )
    return indices_per_text


def _sample_training_examples(
    docs: DataFrame, confirmed: DataFrame, max_positives: int, max_unlabelled: int
) -> DataFrame:
    """Return the distinct sampled texts, flagged as `positive`, `unlabelled` or both."""
    positive_ids = sample_ids(confirmed.select("doc_id").distinct(), max_positives)
    unlabelled_ids = sample_ids(docs.select("doc_id").distinct(), max_unlabelled)
    sample = positive_ids.withColumn("positive", lit(True)).union(
        unlabelled_ids.withColumn("positive", lit(False))
    )
    return materialize_to_storage(
        join_texts(sample, docs)
        .groupBy(xxhash64("text").alias("text_hash"))
        .agg(
            first("text").alias("text"),
            bool_or("positive").alias("positive"),
            bool_or(~col("positive")).alias("unlabelled"),
        )
    )


def _select_informative_terms(examples: DataFrame) -> np.ndarray:
    @arrow_udf("array<bigint>")
    def extract_terms(texts: pa.Array) -> pa.Array:
        hashes = [term_hashes(text.decode()) for text in iter_utf8_texts(texts)]
        return pa.array(hashes, pa.list_(pa.int64()))

    count_exprs = count_if("positive").alias("seen"), count_if("unlabelled").alias(
        "in_corpus"
    )
    n_positive, n_unlabelled = examples.agg(*count_exprs).first()
    observed = col("seen")
    expected = (col("in_corpus") + 1) * (n_positive + 1) / (n_unlabelled + 1)
    selected_terms = (
        examples.select(
            "positive", "unlabelled", explode(extract_terms("text")).alias("term")
        )
        .groupBy("term")
        .agg(*count_exprs)
        .filter(observed > 2 * expected)
        .select(
            "term",
            (observed * log(observed / expected) - observed + expected).alias(
                "evidence"
            ),
        )
        .filter(col("evidence") >= _MIN_EVIDENCE)
    )
    return np.sort(selected_terms.toArrow()["term"].to_numpy())
