"""Jobs that run each corpus operator on its full table, given a SparkSession and a data directory.

When an operator returns text or token ids, its job reports their digests for auditing the run.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
)

from hearthmark.llm.bpe import TOKEN_ID, ByteBpe, encode_documents, vocabulary_path
from hearthmark.llm.chat_format import format_reply_trees
from hearthmark.llm.embedding_dedup import embedding_components
from hearthmark.llm.imatch import Lexicon
from hearthmark.llm.language_id import LanguageProfiles
from hearthmark.llm.packing import pack_documents
from hearthmark.llm.quality import QualityClassifier
from hearthmark.llm.reply_trees import conversations_to_trees
from hearthmark.llm.simhash import simhash_components
from hearthmark.llm.suffixes.dedup import remove_repeats
from hearthmark.llm.tables import in_fold, read_corpus_table, read_documents
from hearthmark.llm.tokenizing import BulkTokenizer
from hearthmark.llm.toxicity import ToxicityClassifier

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5

# Holdout splits excluded from training, as (fold, number of folds).
_LABEL_HOLDOUT = (0, 5)
_LANGUAGE_HOLDOUT = (1, 3)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    bpe = ByteBpe(vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    return encode_documents(
        read_documents(spark, data_dir), bpe, with_decoded=True
    ).select(
        "doc_id",
        (length("ids") / TOKEN_ID.itemsize).cast("bigint").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate cluster."""
    components = simhash_components(read_documents(spark, data_dir))
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality; a fifth of the labels are held out of training."""
    score = train_quality_classifier(spark, data_dir).score(col("text"))
    return _score_documents(read_documents(spark, data_dir), score, MIN_QUALITY)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language; a third of the documents are held out of training."""
    prediction = (
        train_language_profiles(spark, data_dir).identify(col("text")).alias("found")
    )
    return (
        read_documents(spark, data_dir)
        .select("doc_id", in_fold(*_LANGUAGE_HOLDOUT).alias("held_out"), prediction)
        .select(
            "doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score"
        )
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation for training, with the byte spans of the assistant messages."""
    formatted = format_reply_trees(
        conversations_to_trees(read_corpus_table(spark, data_dir, "conversations"))
    )
    return formatted.select(col("tree_id").alias("conv_id"), "formatted", "loss_spans")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint using a lexicon fitted on the full corpus."""
    docs = read_documents(spark, data_dir)
    return Lexicon.fit(docs).fingerprints(docs)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 100 bytes or more, keeping the first occurrence.

    Returns each document's byte and span counts, and a digest of its remaining text.
    """
    n_removed = aggregate(
        "removed",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "row.doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1024-token sequences and return each piece's sequence and offset."""
    pieces = pack_documents(
        read_documents(spark, data_dir), load_packing_tokenizer(tokenizer_dir)
    )
    ids_crc32 = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", ids_crc32, "doc_tokens", "sequence_id", "offset"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by cosine similarity >= 0.95 and flag one per cluster to keep."""
    return embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the documents are held out of training."""
    score = train_toxicity_classifier(spark, data_dir).score(col("text"))
    return _score_documents(read_documents(spark, data_dir), score, MIN_TOXICITY)


JOBS = {
    job.__name__: job
    for job in (
        bpe_round_trip,
        simhash_groups,
        quality_scores,
        document_languages,
        formatted_conversations,
        document_fingerprints,
        repeated_passages,
        packed_pieces,
        embedding_groups,
        toxicity_scores,
    )
}


def language_training_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).filter(~in_fold(*_LANGUAGE_HOLDOUT))


def train_language_profiles(spark: SparkSession, data_dir: str) -> LanguageProfiles:
    return LanguageProfiles.fit(language_training_documents(spark, data_dir))


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(*_LABEL_HOLDOUT)
    )
    return QualityClassifier.fit(read_documents(spark, data_dir), labels)


def train_toxicity_classifier(spark: SparkSession, data_dir: str) -> ToxicityClassifier:
    """Train the toxicity classifier. Non-toxic labels are only counted, for the class prior."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(*_LABEL_HOLDOUT)
    )
    is_toxic = col("toxic") == 1
    n_toxic, n_labeled = labels.agg(count_if(is_toxic), count("toxic")).first()
    docs = read_documents(spark, data_dir).filter(~in_fold(*_LABEL_HOLDOUT))
    return ToxicityClassifier.fit(
        docs, labels.filter(is_toxic), (n_toxic + 0.5) / (n_labeled + 2)
    )


def load_packing_tokenizer(tokenizer_dir: str | None = None) -> BulkTokenizer:
    path = Path(vocabulary_path("byte_bpe_50k.json", tokenizer_dir))
    return BulkTokenizer(path.read_text(encoding="utf-8"))


def _score_documents(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", in_fold(*_LABEL_HOLDOUT).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
