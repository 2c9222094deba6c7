"""Jobs that compute TF-IDF weights and LSA topics for listing descriptions.

The vocabulary and topics are always fitted on the full listings table, including duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from hearthmark.operators.tfidf import Vocabulary
from hearthmark.operators.topics import Topics, topic_columns
from hearthmark.plans.descriptions.wording import with_clean_text
from hearthmark.sources.tables import read_table_repartitioned, read_table
from hearthmark.sources.versions import job_output


def description_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the unigram and bigram vocabulary of listing descriptions, with IDF weights."""
    _, vocabulary = _fit_vocabulary(spark, data_dir)
    with job_output(spark, output_dir, "description_vocabulary") as job_dir:
        vocabulary.save(spark, f"{job_dir}/vocabulary")
    return vocabulary.to_dataframe(spark)


def description_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalised TF-IDF weights for each distinct listing's description."""
    return _term_weights(spark, data_dir, "listings", "listing_id")


def new_listing_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for each distinct request, using the vocabulary fitted on listings."""
    return _term_weights(spark, data_dir, "new_listings", "request_id")


def description_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the LSA topics of descriptions, and return each term's loading per topic."""
    listings, vocabulary = _fit_vocabulary(spark, data_dir)
    topics = Topics.fit(vocabulary.transform(listings, "clean_text"), len(vocabulary))
    with job_output(spark, output_dir, "description_topics") as job_dir:
        vocabulary.save(spark, f"{job_dir}/vocabulary")
        topics.save(spark, f"{job_dir}/topics")
    return (
        topics.to_dataframe(spark)
        .filter(col("singular_value") > 0)
        .select(
            "topic",
            "singular_value",
            posexplode("loadings").alias("term_index", "loading"),
        )
        .withColumn("term", vocabulary.term_at(col("term_index")))
        .select("topic", "term", "loading", "singular_value")
    )


def description_topic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the LSA topic scores of each listing's description."""
    listings, vocabulary = _fit_vocabulary(spark, data_dir)
    tfidf_df = vocabulary.transform(listings, "clean_text")
    topics = Topics.fit(tfidf_df, len(vocabulary))
    return topics.transform(tfidf_df).select("listing_id", *topic_columns())


def _fit_vocabulary(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Vocabulary]:
    listings = with_clean_text(read_table_repartitioned(spark, data_dir, "listings"))
    stop_words = read_table(spark, data_dir, "stop_words")
    return listings, Vocabulary.fit(listings, "clean_text", stop_words)


def _term_weights(
    spark: SparkSession, data_dir: str, table: str, key: str
) -> DataFrame:
    _, vocabulary = _fit_vocabulary(spark, data_dir)
    # Rows sharing a key are exact duplicates, so distinct() can drop them map-side, pre-shuffle.
    descriptions = (
        read_table(spark, data_dir, table).select(key, "description").distinct()
    )
    return vocabulary.term_weights(with_clean_text(descriptions), key, "clean_text")
