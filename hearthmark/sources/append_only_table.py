"""An append-only Parquet table, deduplicated by key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from hearthmark.sources.storage import ManagedFolder, StoragePath
from hearthmark.sources.tables import scan

_BATCH_PREFIX = "batch="


class AppendOnlyTable:
    """Stores the first row for each `key` in `batch=N` partitions that any Parquet reader can read.

    Existing data is never rewritten. Each batch is written to a staging directory that readers
    ignore and then renamed, so a failed append adds nothing. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: str
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._key = key

    def read(self) -> DataFrame:
        if not self._batch_numbers():
            return self._spark.read.schema(self._schema).parquet()
        return scan(self._spark, self._path, self._schema)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return one row of `df` per new key. Only stored keys in its key range are read."""
        key = col(self._key)
        min_key, max_key = df.agg(F.min(key), F.max(key)).first()
        existing_keys = self.read().select(key).filter(key.between(min_key, max_key))
        return df.dropDuplicates([self._key]).join(
            existing_keys, self._key, "left_anti"
        )

    def append(self, df: DataFrame) -> None:
        """Append the rows whose keys are not in the table yet. This operation is idempotent."""
        batch_number = 1 + max(self._batch_numbers(), default=0)
        df = df.select(self._schema.names).persist()
        try:
            new_rows = self.unseen(df).select(self._schema.names)
            staging = ManagedFolder(self._spark, self._path, "_staging")
            new_rows.write.mode("append").parquet(staging.path)
            staging.publish_as(f"{self._path}/{_BATCH_PREFIX}{batch_number}")
        finally:
            df.unpersist()

    def _batch_numbers(self) -> list[int]:
        names = StoragePath(self._spark, self._path).child_names()
        return [
            int(name.removeprefix(_BATCH_PREFIX))
            for name in names
            if name.startswith(_BATCH_PREFIX)
        ]
