"""Language identification by rank-order profiles of character n-grams.

Based on Cavnar and Trenkle, "N-gram-based text categorization", 1994. Words are lowercased runs of
letters, padded with a space at each end. N-grams never span words and are stored as 32-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, percentile, when

from hearthmark.llm.arrays import is_run_start, letter_code_points, iter_text_slices
from hearthmark.llm.model_files import read_model, write_model
from hearthmark.operators.ranking import top_k_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_N_HASH_TIERS = 31
_SLICE_CHARS = 1 << 16
_SLICES_PER_AGGREGATION = 64
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Distinct keys and their counts. A key has a group id in its high 32 bits and an n-gram hash in
# its low 32 bits.
_NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageProfiles:
    """The `profile_size` most frequent n-grams of each language.

    The three parallel arrays hold the entries of all profiles, sorted by `grams`.
    """

    languages: list[str]
    grams: np.ndarray
    language_numbers: np.ndarray
    ranks: np.ndarray
    profile_size: int
    longest_gram: int

    @classmethod
    def fit(
        cls, docs: DataFrame, profile_size: int = 300, longest_gram: int = 4
    ) -> Self:
        """Build profiles from every `text` with a non-null `lang`, breaking count ties by hash.

        Counts are pre-aggregated before the shuffle, so a dominant language does not become a hot
        key. Duplicate rows are all counted. To bound the model size, more than 1000 languages
        raise an error.
        """
        labelled = docs.select("lang", "text").filter(col("lang").isNotNull())
        count_fn = partial(_count_by_language, longest_gram)
        counts = (
            labelled.mapInArrow(count_fn, "lang string, gram bigint, count bigint")
            .groupBy("lang", "gram")
            .agg(F.sum("count").alias("count"))
            .withColumn("heat", col("gram") % _N_HASH_TIERS)
        )
        # Take the top k per hash bucket first, so no single task ranks every task's candidates.
        for keys in (["lang", "heat"], ["lang"]):
            counts = top_k_per_group(
                counts, keys, [desc("count"), "gram"], profile_size, "place"
            )
        entries = (
            counts.limit(MAX_LANGUAGES * profile_size + 1).toArrow().sort_by("gram")
        )
        languages, language_ids = np.unique(
            entries["lang"].to_numpy(), return_inverse=True
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        grams = entries["gram"].to_numpy().astype(np.uint32)
        ranks = entries["place"].to_numpy() - 1
        return cls(
            languages.tolist(), grams, language_ids, ranks, profile_size, longest_gram
        )

    def identify(self, text: Column) -> Column:
        """Return a struct of the `lang` with the smallest out-of-place distance and its `score`.

        The distance is the sum of rank differences between the full text's profile and the
        language's; a missing n-gram costs `profile_size`. The score is 1 at zero distance and 0 at
        the maximum. Ties go to the language that sorts first. The result is `und` with score 0 if
        the text is null or has no letters, or if the model has no languages.
        """

        @arrow_udf("lang string, score double")
        def identify_languages(texts: pa.Array) -> pa.Array:
            slices = iter_text_slices(texts, _SLICE_CHARS)
            return pa.concat_arrays(
                [self.identify_texts(texts[rows]) for rows in slices]
            )

        return identify_languages(text)

    def identify_texts(self, texts: pa.Array) -> pa.StructArray:
        """Compute the result of `identify` for a small in-memory batch of texts."""
        text_ids, grams, ranks = self._profiles(texts)
        n_grams = np.bincount(text_ids, minlength=len(texts))
        n_columns = max(1, len(self.languages))

        # Similarity is the maximum distance minus the actual one, so only shared n-grams add to it.
        similarity = np.zeros(len(texts) * n_columns)
        entries = np.searchsorted(self.grams, grams)
        padded_grams = np.append(self.grams, -1)
        while (matches := np.flatnonzero(padded_grams[entries] == grams)).size:
            text_ids, grams, ranks, entries = (
                a[matches] for a in (text_ids, grams, ranks, entries)
            )
            contributions = self.profile_size - np.abs(ranks - self.ranks[entries])
            flat_indices = text_ids * n_columns + self.language_numbers[entries]
            similarity += np.bincount(flat_indices, contributions, len(similarity))
            entries += 1

        similarity = similarity.reshape(-1, n_columns)
        best = np.where(n_grams > 0, similarity.argmax(axis=1), len(self.languages))
        scores = similarity.max(axis=1) / (np.maximum(n_grams, 1) * self.profile_size)
        names = pa.array([*self.languages, UNDETERMINED]).take(best)
        return pa.StructArray.from_arrays([names, pa.array(scores)], ["lang", "score"])

    def score_cuts(
        self, docs: DataFrame, quantile: float = 0.05, margin: float = 0.4
    ) -> dict[str, float]:
        """Return per-language score thresholds below which a text is an outlier relative to `docs`.

        Each threshold is `1 - margin` times a low `quantile` of the scores of texts whose `lang`
        is predicted correctly. Using the minimum would let one junk text set the threshold.
        Thresholds are per language because languages with large alphabets score lower overall.
        Languages with no correctly predicted text are omitted.
        """
        labelled = docs.filter(col("lang").isin(self.languages))
        scored = labelled.select("lang", self.identify(col("text")).alias("found"))
        # Rounding bounds the number of distinct values that the percentile has to count.
        score = when(col("found.lang") == col("lang"), F.round("found.score", 3))
        quantiles = scored.groupBy("lang").agg(percentile(score, quantile)).collect()
        return {
            lang: (1 - margin) * value for lang, value in quantiles if value is not None
        }

    def save(self, spark: SparkSession, path: str) -> None:
        write_model(spark, path, type(self).__name__, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        fields = read_model(spark, path, cls.__name__)
        dtypes = {"grams": np.uint32, "language_numbers": np.int64, "ranks": np.int32}
        return cls(
            **fields
            | {name: np.array(fields[name], dtype) for name, dtype in dtypes.items()}
        )

    def _profiles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, n-gram hash and rank of each entry in the texts' profiles."""
        keys, counts = _count_ngrams(texts, np.arange(len(texts)), self.longest_gram)
        text_ids = (keys >> 32).astype(np.int64)
        totals = np.bincount(text_ids, counts, len(texts)).astype(np.int64)
        # Give each text a key range the size of its total n-gram count, so that a single sort
        # orders by text and then by descending frequency.
        sort_keys = (np.cumsum(totals)[text_ids] - counts).astype(np.uint64)
        grams = np.sort(sort_keys << 32 | keys & 0xFFFFFFFF).astype(np.uint32)
        ranks = (
            np.arange(len(text_ids))
            - np.searchsorted(text_ids, np.arange(len(texts)))[text_ids]
        )
        in_profile = ranks < self.profile_size
        return text_ids[in_profile], grams[in_profile], ranks[in_profile]


def _count_by_language(
    longest_gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_text_slices(
            batch["text"], _SLICE_CHARS * _SLICES_PER_AGGREGATION
        ):
            languages = batch["lang"][rows].dictionary_encode()
            language_ids = languages.indices.to_numpy()
            keys, counts = _count_ngrams(
                batch["text"][rows], language_ids, longest_gram
            )
            yield pa.record_batch(
                {
                    "lang": languages.dictionary.take(keys >> 32),
                    "gram": (keys & 0xFFFFFFFF).astype(np.int64),
                    "count": counts,
                }
            )


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray, longest_gram: int
) -> _NgramCounts:
    """Count n-grams per group of texts, processing one slice of characters at a time."""
    texts = pc.utf8_lower(texts.fill_null("")).to_pylist()
    joined = " " + " ".join(texts) + " " * longest_gram
    ends = np.cumsum([len(text) + 1 for text in texts])
    group_keys = group_ids.astype(np.uint64) << 32
    partial_counts = []
    for start in range(0, ends[-1], _SLICE_CHARS):
        lengths = np.diff(np.clip(ends, start, start + _SLICE_CHARS), prepend=start)
        letters = letter_code_points(
            joined[start : start + lengths.sum() + longest_gram - 1]
        )
        keys = np.sort(
            _ngram_keys(letters, np.repeat(group_keys, lengths), longest_gram)
        )
        run_starts = np.flatnonzero(is_run_start(keys))
        partial_counts.append((keys[run_starts], np.diff(run_starts, append=len(keys))))
        if len(partial_counts) > _SLICES_PER_AGGREGATION:
            partial_counts = [_merge_counts(partial_counts)]
    return _merge_counts(partial_counts)


def _ngram_keys(
    letters: np.ndarray, group_keys: np.ndarray, longest_gram: int
) -> np.ndarray:
    n_positions = len(group_keys)
    is_letter = letters != 0
    hashes = np.ones(n_positions, np.uint32)
    keys = []
    for offset in range(longest_gram):
        hashes = (
            hashes ^ (hashes >> 15) ^ letters[offset : offset + n_positions]
        ) * _HASH_MULTIPLIER
        if offset == 0:
            in_word = is_letter[:n_positions]
        elif offset == 1:
            in_word = in_word | is_letter[1 : 1 + n_positions]
        elif offset == 2:
            in_word = is_letter[1 : 1 + n_positions]
        else:
            in_word = in_word & is_letter[offset - 1 : offset - 1 + n_positions]
        keys.append((group_keys | hashes)[in_word])
    return np.concatenate(keys)


def _merge_counts(partial_counts: list[_NgramCounts]) -> _NgramCounts:
    if len(partial_counts) == 1:
        return partial_counts[0]
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    run_starts = np.flatnonzero(is_run_start(keys[order]))
    return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)
