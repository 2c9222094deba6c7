"""I-Match document fingerprints with randomized lexicons, using only native DataFrame operations.

Based on Chowdhury et al., "Collection statistics for fast duplicate document detection", 2002, and
Kolcz et al., "Improved robustness of signature-based near-replica detection via lexicon
randomization", 2004. Terms are lowercased runs of letters and digits, identified by 64-bit hashes.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    get,
    isnotnull,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from hearthmark.functions.numeric import sum_columns
from hearthmark.operators.lookups import salted_lookup
from hearthmark.sources.storage import materialize_to_storage

# The full lexicon, followed by random subsets that sample from 1/2 down to 1/700 of it. Large
# subsets detect small edits; small subsets are robust to large edits in long documents.
SUBSET_FRACTIONS = (1.0, *(0.5 * 0.822**step for step in range(31)))

# Each lexicon row holds two 64-bit values, so this limit is 32 MB of data.
MAX_BROADCAST_TERMS = 2_000_000
MAX_BROADCAST_HASHES = 2_000_000

_MAX_SUBSETS = 32
_HASH_BUCKETS = 1 << 30


@dataclass(frozen=True)
class Lexicon:
    """The `terms` within an IDF band, and the `common_terms` that are too frequent for it.

    A term's `code` packs the upper 32 bits of its hash with a subset-membership bitmask in the
    lower 32 bits. Using one integer per term keeps a document's sorted terms in a primitive array.
    """

    terms: DataFrame
    n_terms: int
    common_terms: DataFrame
    n_common_terms: int
    subset_shares: tuple[float, ...]
    seed: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        idf_band: tuple[float, float] = (math.log(10), math.log(10_000)),
        min_documents: int = 2,
        subset_shares: Sequence[float] = SUBSET_FRACTIONS,
        seed: int = 42,
    ) -> Self:
        """Build a lexicon from document frequencies, with IDF = ln(N / count) for N distinct texts.

        The default band keeps terms that occur in between 1/10,000 and 1/10 of the texts. This
        bounds the lexicon at 10,000 times the mean number of terms per document, regardless of
        corpus size. Duplicate texts are counted once, and null texts are treated as empty.
        """
        if not 1 <= len(subset_shares) <= _MAX_SUBSETS:
            raise ValueError(f"there must be between 1 and {_MAX_SUBSETS} subsets")
        texts = _deduplicate_texts(docs)
        n_docs = texts.count()
        doc_freqs = (
            texts.select(explode(_distinct_terms(col("text"))).alias("word"))
            .groupBy(xxhash64("word").alias("term"))
            .agg(count("*").alias("n_docs"))
        )
        idf = log(n_docs / col("n_docs"))
        min_idf, max_idf = idf_band
        code = when(idf >= min_idf, _code(col("term"), subset_shares, seed))
        frequent_terms = doc_freqs.filter(
            (idf <= max_idf) & (col("n_docs") >= min_documents)
        )
        encoded_terms = materialize_to_storage(frequent_terms.withColumn("code", code))
        in_band = col("code").isNotNull()
        terms = encoded_terms.filter(in_band)
        common_terms = encoded_terms.filter(~in_band)
        return cls(
            terms,
            terms.count(),
            common_terms,
            common_terms.count(),
            tuple(subset_shares),
            seed,
        )

    def fingerprints(
        self,
        docs: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        min_terms: int = 5,
        min_fraction: float = 0.25,
    ) -> DataFrame:
        """Return the `keys` and the `fingerprint` of each row's full `text`.

        A fingerprint is a colon-separated list with one signature per subset. Each signature is the
        hash of the text's sorted distinct terms in that subset, or empty if there are none.

        In-band terms are insufficient to identify a text if there are fewer than `min_terms`, or
        they make up less than `min_fraction` of its in-band and common terms combined. For example,
        in a large near-duplicate cluster the shared terms are all common and only the edits are in
        band. Such texts also use a secondary lexicon of all out-of-band terms, sampled into subsets
        in the same way. Only texts with no terms at all fall back to a hash of the raw text.

        Null text is treated as empty. Rows with the same keys and text are deduplicated, and keys
        may be null. Other columns are ignored. Input already partitioned by a key is not shuffled.
        """
        text = coalesce("text", lit(""))
        texts = docs.select(
            *keys, xxhash64(text).alias("_text_hash"), text.alias("text")
        )
        # Append a null sentinel so that explode still emits a row for texts with no terms.
        words = explode(array_append(_distinct_terms(col("text")), None)).alias("_word")
        terms = texts.select(*keys, "_text_hash", words).withColumn(
            "_term", xxhash64("_word")
        )
        lexicon = self.terms.union(self.common_terms)
        lexicon = lexicon.toDF(*(f"_{name}" for name in lexicon.columns))
        if self.n_terms + self.n_common_terms <= MAX_BROADCAST_TERMS:
            terms = terms.join(broadcast(lexicon), "_term", "left")
        else:
            terms = salted_lookup(terms, lexicon, ["_term"], "_n_docs", struct(*keys))

        is_common = col("_n_docs").isNotNull() & col("_code").isNull()
        is_rare = col("_n_docs").isNull() & col("_word").isNotNull()
        terms_by_text = terms.groupBy(*keys, "_text_hash").agg(
            array_distinct(collect_list("_code")).alias("_band"),
            array_distinct(collect_list(when(is_common, col("_term")))).alias(
                "_common"
            ),
            array_distinct(collect_list(when(is_rare, col("_term")))).alias("_rare"),
        )
        n_band = size("_band")
        has_enough_terms = (n_band >= min_terms) & (
            n_band >= min_fraction * (n_band + size("_common"))
        )
        secondary_codes = transform(
            concat("_common", "_rare"),
            lambda term: _code(term, self.subset_shares, self.seed),
        )
        selected_codes = when(has_enough_terms, col("_band")).otherwise(
            concat("_band", secondary_codes)
        )

        codes = col("_codes")
        signatures = [
            _signature(codes, subset) for subset in range(len(self.subset_shares))
        ]
        signatures[0] = when(size(codes) > 0, signatures[0]).otherwise(
            F.hex("_text_hash")
        )
        return terms_by_text.withColumn("_codes", sort_array(selected_codes)).select(
            *keys, lower(concat_ws(":", *signatures)).alias("fingerprint")
        )


def fingerprint_similarity(
    fingerprint: Column,
    other: Column,
    subset_shares: Sequence[float] = SUBSET_FRACTIONS,
) -> Column:
    """Return the weighted fraction of matching signatures, ignoring subsets empty in both texts.

    Each subset is weighted by the inverse of its sampling fraction. Sparse subsets contain only one
    or two of the texts' terms, so their match rate approximates the fraction of terms the texts
    share. Only identical fingerprints score 1.
    """
    matches = zip_with(
        split(fingerprint, ":"),
        split(other, ":"),
        lambda left, right: when((left != "") | (right != ""), left == right),
    )

    def sum_weights(predicate: Callable[[Column], Column]) -> Column:
        weights = zip_with(
            matches,
            lit([1 / fraction for fraction in subset_shares]),
            lambda is_match, weight: when(predicate(is_match), weight).otherwise(0.0),
        )
        return aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)

    return try_divide(sum_weights(lambda is_match: is_match), sum_weights(isnotnull))


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return distinct texts, shuffling only the duplicated ones if their hashes fit a broadcast."""
    texts = docs.select(coalesce("text", lit("")).alias("text"))
    hashed = texts.withColumn("hash", xxhash64("text"))
    duplicate_hashes = materialize_to_storage(
        hashed.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    if duplicate_hashes.count() > MAX_BROADCAST_HASHES:
        return texts.distinct()
    unique_texts = hashed.join(broadcast(duplicate_hashes), "hash", "anti").select(
        "text"
    )
    duplicate_texts = hashed.join(broadcast(duplicate_hashes), "hash", "semi").select(
        "text"
    )
    return unique_texts.union(duplicate_texts.distinct())


def _distinct_terms(text: Column) -> Column:
    words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)
    return array_distinct(words)


def _code(term: Column, subset_shares: Sequence[float], seed: int) -> Column:
    subset_mask = sum_columns(
        when(_hash_uniform(term, seed, subset) < fraction, 1 << subset)
        .otherwise(0)
        .cast("bigint")
        for subset, fraction in enumerate(subset_shares)
    )
    return term.bitwiseAND(-1 << _MAX_SUBSETS) + subset_mask


def _hash_uniform(term: Column, seed: int, subset: int) -> Column:
    return (
        pmod(xxhash64(term, lit(seed), lit(subset)), lit(_HASH_BUCKETS)) / _HASH_BUCKETS
    )


def _signature(codes: Column, subset: int) -> Column:
    subset_codes = F.filter(codes, lambda code: code.bitwiseAND(1 << subset) != 0)
    empty_hash = xxhash64(array().cast("array<bigint>"))
    # Use array_remove to turn the empty-array hash into null while evaluating the hash only once.
    signature = get(array_remove(array(xxhash64(subset_codes)), empty_hash), 0)
    return coalesce(F.hex(signature), lit(""))
