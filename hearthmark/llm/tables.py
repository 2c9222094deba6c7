"""Corpus table schemas and readers, and fold assignment for train/evaluation splits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32
from pyspark.sql.types import StructType

from hearthmark.sources.tables import scan, scan_repartitioned, table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return scan(
        spark, table_path(data_dir, table), StructType.fromDDL(CORPUS_SCHEMAS[table])
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    schema = StructType.fromDDL(CORPUS_SCHEMAS["documents"])
    return scan_repartitioned(spark, table_path(data_dir, "documents"), schema)


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether `crc32(doc_id as string) % n_folds` equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
