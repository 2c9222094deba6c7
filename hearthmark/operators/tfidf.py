"""TF-IDF weights for the unigrams and bigrams in cleaned text."""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrays_zip,
    arrow_udf,
    col,
    concat,
    desc,
    from_json,
    inline,
    length,
    lit,
    log,
    size,
    split,
    sqrt,
    unwrap_udt,
    zip_with,
)

from hearthmark.operators.ranking import with_rank
from hearthmark.operators.reshaping import create_local_df

MAX_TERMS = 3000
MIN_DOCUMENTS = 3

# The stop word list is serialized with every task. No real list comes close to this limit.
MAX_STOP_WORDS = 100_000

_TERMS_SCHEMA = (
    "term string, term_index int, n_occurrences bigint, n_documents bigint, idf double"
)
_VECTOR_SCHEMA = (
    "term_indices array<int>, term_counts array<double>, term_weights array<double>"
)


@dataclass(frozen=True)
class Vocabulary:
    """A fitted TF-IDF vocabulary with each term's inverse document frequency.

    Tokens are words of two or more characters, excluding stop words. Terms are the unigrams and
    bigrams of those tokens. `terms` has one row per vocabulary term, sorted by `term_index`.
    """

    terms: pa.Table
    stop_words: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        text_col: str,
        stop_words_df: DataFrame,
        max_terms: int = MAX_TERMS,
        min_documents: int = MIN_DOCUMENTS,
    ) -> Self:
        """Select the `max_terms` most frequent terms that occur in at least `min_documents` rows.

        Unlike `CountVectorizer`, this breaks ties by term, so the result is deterministic.
        """
        stop_words = _collect_stop_words(stop_words_df)
        top_terms_df = (
            _term_frequencies(df.select(text_col), stop_words)
            .filter(col("n_documents") >= min_documents)
            .orderBy(desc("n_occurrences"), "term")
            .limit(max_terms)
        )
        terms_df = with_rank(top_terms_df, ["term"], "place").select(
            "term",
            (col("place") - 1).alias("term_index"),
            "n_occurrences",
            "n_documents",
            (log((1 + df.count()) / (1 + col("n_documents"))) + 1).alias("idf"),
        )
        return cls(terms_df.toArrow().sort_by("term_index"), stop_words)

    def __len__(self) -> int:
        return self.terms.num_rows

    def transform(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add each document's sparse TF-IDF vector, without a shuffle.

        The arrays `term_indices`, `term_counts` and `term_weights` have one entry per
        in-vocabulary term in the document. Weights are (1 + ln count) * idf, L2-normalized.
        """
        terms = self.terms["term"].to_pylist()
        stop_words = self.stop_words
        idf = self.terms["idf"].to_numpy()

        @arrow_udf(_VECTOR_SCHEMA)
        def vectorize(texts: pa.Array) -> pa.Array:
            return _build_tfidf_vectors(
                _TokenBatch.of(texts, stop_words), len(texts), terms, idf
            )

        field_names = ("term_indices", "term_counts", "term_weights")
        return (
            df.withColumn("_vector", vectorize(text_col))
            .withColumns({name: col("_vector")[name] for name in field_names})
            .drop("_vector")
        )

    def term_weights(self, df: DataFrame, key: str, text_col: str) -> DataFrame:
        """Return the key, `term`, `tf` and `weight` for each in-vocabulary term of each document.

        These are the same entries as in the `transform` vectors, computed without Python workers.
        """
        indices = col("_counted.indices")
        counts = col("_counted.values")
        idf = self._array_of("idf", "array<double>")
        weights = zip_with(
            indices, counts, lambda index, tf: (1 + log(tf)) * idf[index]
        )
        entries = inline(arrays_zip("term_indices", "term_counts", "term_weights"))
        return (
            self._counter.transform(_with_terms(df, text_col, self.stop_words))
            .withColumn("_counted", unwrap_udt("_counted"))
            .withColumns(
                {
                    "term_indices": indices,
                    "term_counts": counts,
                    "term_weights": weights,
                }
            )
            .withColumn("term_weights", _l2_normalize(col("term_weights")))
            .select(key, entries)
            .select(
                key,
                self.term_at(col("term_indices")).alias("term"),
                col("term_counts").cast("int").alias("tf"),
                col("term_weights").alias("weight"),
            )
        )

    def term_at(self, term_index: Column) -> Column:
        return self._array_of("term", "array<string>")[term_index]

    def to_dataframe(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.terms, _TERMS_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_dataframe(spark).write.parquet(f"{path}/terms")
        stop_words_df = create_local_df(spark, {"word": self.stop_words}, "word string")
        stop_words_df.write.parquet(f"{path}/stop_words")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        terms_df = spark.read.schema(_TERMS_SCHEMA).parquet(f"{path}/terms")
        stop_words_df = spark.read.schema("word string").parquet(f"{path}/stop_words")
        return cls(
            terms_df.toArrow().sort_by("term_index"), _collect_stop_words(stop_words_df)
        )

    @cached_property
    def _counter(self) -> CountVectorizerModel:
        # The model rejects an empty vocabulary, so fall back to "", which never matches a term.
        terms = self.terms["term"].to_pylist() or [""]
        return CountVectorizerModel.from_vocabulary(
            terms, inputCol="_terms", outputCol="_counted"
        )

    def _array_of(self, column: str, array_type: str) -> Column:
        # Spark constant-folds this into one array literal; `lit` would build an expression per term.
        return from_json(lit(json.dumps(self.terms[column].to_pylist())), array_type)


def _collect_stop_words(stop_words_df: DataFrame) -> tuple[str, ...]:
    words = (
        stop_words_df.select("word")
        .limit(MAX_STOP_WORDS + 1)
        .toArrow()["word"]
        .to_pylist()
    )
    if len(words) > MAX_STOP_WORDS:
        raise ValueError(f"the stop word table has more than {MAX_STOP_WORDS} rows")
    return tuple(sorted(words))


def _with_terms(df: DataFrame, text_col: str, stop_words: Sequence[str]) -> DataFrame:
    def is_token(word: Column) -> Column:
        return (length(word) >= 2) & ~word.isin(*stop_words)

    tokens = col("_tokens")
    next_tokens = F.slice(tokens, 2, size(tokens))
    bigrams = F.transform(
        next_tokens, lambda token, i: concat(tokens[i], lit(" "), token)
    )
    return (
        df.withColumn("_tokens", F.filter(split(text_col, " "), is_token))
        .withColumn("_terms", concat(tokens, bigrams))
        .drop("_tokens")
    )


def _l2_normalize(vector: Column) -> Column:
    l2_norm = sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))
    # Referencing `l2_norm` inside the lambda would recompute it for every element.
    return zip_with(
        vector, array_repeat(l2_norm, size(vector)), lambda x, norm: x / norm
    )


class _TokenBatch(NamedTuple):
    """Dictionary-encoded tokens of a batch, in order: each one's row and its index into `words`."""

    words: pa.Array
    rows: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, stop_words: Sequence[str]) -> Self:
        word_lists = pc.split_pattern(texts.cast(pa.string()), " ")
        encoded = word_lists.flatten().dictionary_encode()
        words = encoded.dictionary
        codes = encoded.indices.to_numpy().astype(np.int64)
        is_stop_word = pc.is_in(words, pa.array(stop_words, pa.string()))
        is_token = pc.and_not(pc.greater_equal(pc.utf8_length(words), 2), is_stop_word)
        token_positions = np.flatnonzero(is_token.to_numpy(zero_copy_only=False)[codes])
        return cls(
            words,
            pc.list_parent_indices(word_lists).to_numpy()[token_positions],
            codes[token_positions],
        )

    def terms(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct terms, plus each occurrence's row and index into those terms."""
        n_words = len(self.words)
        bigram_starts = np.flatnonzero(self.rows[:-1] == self.rows[1:])
        bigrams = pa.array(
            self.codes[bigram_starts] * n_words + self.codes[bigram_starts + 1]
        ).dictionary_encode()
        word_codes = np.divmod(bigrams.dictionary.to_numpy(), n_words)
        bigram_texts = pc.binary_join_element_wise(
            *map(self.words.take, word_codes), " "
        )
        return (
            pa.concat_arrays([self.words, bigram_texts]),
            np.concatenate([self.rows, self.rows[bigram_starts]]),
            np.concatenate([self.codes, bigrams.indices.to_numpy() + n_words]),
        )


def _count_row_terms(
    row_ids: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row ID, term ID and count of each distinct pair, sorted by row and then term."""
    packed_keys, counts = np.unique(row_ids << 32 | term_ids, return_counts=True)
    return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts


def _build_tfidf_vectors(
    tokens: _TokenBatch, n_rows: int, vocabulary: Sequence[str], idf: np.ndarray
) -> pa.Array:
    terms, row_ids, term_ids = tokens.terms()
    indices = (
        pc.index_in(terms, pa.array(vocabulary, pa.string()))
        .fill_null(-1)
        .to_numpy()[term_ids]
    )
    in_vocabulary = indices >= 0
    row_ids, indices, counts = _count_row_terms(
        row_ids[in_vocabulary], indices[in_vocabulary]
    )
    weights = (1 + np.log(counts)) * idf[indices]
    weights /= np.sqrt(np.bincount(row_ids, weights * weights))[row_ids]
    offsets = pa.array(np.searchsorted(row_ids, np.arange(n_rows + 1)), pa.int32())
    fields = {
        "term_indices": indices.astype(np.int32),
        "term_counts": counts.astype(float),
        "term_weights": weights,
    }
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values) for values in fields.values()
    ]
    return pa.StructArray.from_arrays(list_arrays, list(fields))


def _term_frequencies(texts_df: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Compute `n_occurrences` and `n_documents` per term, pre-aggregating within each batch."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, row_ids, term_ids = _TokenBatch.of(
                batch.column(0), stop_words
            ).terms()
            yield pa.record_batch(
                {
                    "term": terms,
                    "n_occurrences": np.bincount(term_ids, minlength=len(terms)),
                    "n_documents": np.bincount(
                        _count_row_terms(row_ids, term_ids)[1], minlength=len(terms)
                    ),
                }
            )

    return (
        texts_df.mapInArrow(
            count_terms, "term string, n_occurrences bigint, n_documents bigint"
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in ("n_occurrences", "n_documents")))
    )
