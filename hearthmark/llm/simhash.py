"""Near-duplicate detection using 64-bit SimHash fingerprints of word shingles."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from hearthmark.llm.arrays import iter_utf8_texts
from hearthmark.llm.components import connected_components
from hearthmark.llm.pigeonring import PigeonringLayout, find_hamming_edges
from hearthmark.operators.lookups import salted_lookup
from hearthmark.sources.storage import materialize_to_storage

_HASH_SEED = 42
# The largest chunk that cannot overflow a uint16 counter.
_SHINGLES_PER_CHUNK = 65_535


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half the shingles. Words are split on
    ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words is a single
    shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), np.uint64)):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(chunk)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def simhash_column(text: Column, shingle_words: int = 4) -> Column:
    """Return the SimHash fingerprint of a text column as a bigint; null is treated as empty."""

    @arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in iter_utf8_texts(texts)],
            pa.int64(),
        )

    return fingerprints(text)


def simhash_components(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the minimum id in the connected component.

    Documents are connected if their fingerprints differ in at most `max_distance` bits.
    Fingerprints are deduplicated before the similarity join.

    Null, empty and blank texts have fingerprint zero and are matched like any other text. Rows
    with the same id are treated as one document with their minimum fingerprint. Rows with a null
    id are never matched and have a null `component_id`. Other columns are ignored.
    """
    ring = PigeonringLayout(max_distance)
    fingerprint = simhash_column(col("text"), shingle_words).alias("fingerprint")
    fingerprinted = materialize_to_storage(
        docs.select(col("doc_id").cast("bigint"), fingerprint)
    )
    doc_fingerprints = (
        fingerprinted.filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("fingerprint").alias("fingerprint"))
    )
    distinct_fingerprints = materialize_to_storage(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), count("*").alias("size")
        )
    )
    roots = connected_components(find_hamming_edges(distinct_fingerprints, ring))
    component_lookup = materialize_to_storage(
        distinct_fingerprints.join(roots, "node", "left").select(
            "fingerprint", "size", coalesce("root", "node").alias("component_id")
        )
    )
    return (
        salted_lookup(
            doc_fingerprints, component_lookup, ["fingerprint"], "size", col("doc_id")
        )
        .select("doc_id", "fingerprint", "component_id")
        .unionByName(
            fingerprinted.filter(col("doc_id").isNull()), allowMissingColumns=True
        )
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each `simhash_components` component.

    All columns are returned unchanged. Among rows with the same id, the one whose text sorts first
    is kept. Rows with a null id are deduplicated by exact text.
    """
    components = simhash_components(docs, shingle_words, max_distance)
    duplicates = components.filter(col("doc_id") != col("component_id"))
    null_id_key = (
        when(col("doc_id").isNull(), xxhash64("text")).otherwise(0).alias("nameless")
    )
    keys = ["doc_id", "nameless"]
    return (
        docs.select("doc_id", null_id_key, struct("*").alias("row"))
        .join(
            duplicates.select("doc_id", lit(0).cast("bigint").alias("nameless")),
            keys,
            "left_anti",
        )
        .withColumn(
            "place", row_number().over(Window.partitionBy(*keys).orderBy("row.text"))
        )
        .filter(col("place") == 1)
        .select("row.*")
    )
