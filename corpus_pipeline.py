"""Pipeline that turns raw documents into packed training sequences.

Every stage takes a SparkSession, the previous stage's output, and the data directory. Both
classifiers are trained on that directory's `documents` and `labels` tables, regardless of upstream
filtering. All stages except the last preserve the input columns, including any extra ones. An
empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    greatest,
    length,
    lit,
    map_from_arrays,
    try_element_at,
)

from hearthmark.llm import jobs
from hearthmark.llm.packing import pack_documents
from hearthmark.llm.simhash import drop_near_duplicates
from hearthmark.llm.suffixes.dedup import drop_repeated_passages
from hearthmark.llm.tables import read_documents
from hearthmark.sources.storage import materialize_to_storage

# Minimum threshold, so texts with no letters or in other scripts (score 0) are always dropped.
MIN_LANGUAGE_SCORE = 0.02


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that match no known language, including null, empty and letter-free texts.

    A text must meet the score threshold of its closest language, derived from the training
    documents. Gibberish and unknown languages score below it, though very short texts can pass by
    chance.

    Rows are evaluated independently. If the data directory has no language labels, all texts that
    contain a letter are kept.
    """
    profiles = jobs.train_language_profiles(spark, sf_dir)
    if not profiles.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    thresholds = profiles.score_cuts(jobs.language_training_documents(spark, sf_dir))
    threshold_map = map_from_arrays(
        lit(profiles.languages),
        lit([thresholds.get(lang, 0.0) for lang in profiles.languages]),
    )
    detected = profiles.identify(col("text"))
    threshold = greatest(
        try_element_at(threshold_map, detected["lang"]), lit(MIN_LANGUAGE_SCORE)
    )
    return docs.filter(detected["score"] >= threshold)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with a quality score below 0.3.

    Rows are scored independently, and null text is treated as empty. If there are no labels, all
    rows are kept.
    """
    classifier = jobs.train_quality_classifier(spark, sf_dir)
    return docs.filter(classifier.score(col("text")) >= jobs.MIN_QUALITY)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the smallest id per cluster.

    Texts with no words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of passages of at least 100 bytes, and recompute `n_chars`.

    Documents that become empty are dropped. Texts that were already null or empty are kept, and
    identical rows get the same result.
    """
    deduped_df = drop_repeated_passages(docs, min_bytes=100)
    n_chars = coalesce(length("text").cast("bigint"), "n_chars")
    return (
        deduped_df.withColumn("n_chars", n_chars)
        if "n_chars" in docs.columns
        else deduped_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1024-token sequences; null text contributes only the separator token.

    Returns the segments from `pack_documents`, each with a checksum of its token ids.
    """
    return pack_documents(docs, jobs.load_packing_tokenizer()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet in shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_to_storage(stage(spark, docs, sf_dir))
    return docs
