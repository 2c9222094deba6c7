"""A merge-on-read Parquet table that supports upserts."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit
from pyspark.sql.types import StructType

from hearthmark.operators.ranking import latest_per_key
from hearthmark.sources.storage import StoragePath
from hearthmark.sources.versions import VersionedFolder

IDS_PER_RANGE = 1 << 22

# Maps each key-range partition to its layers: the versions that contain its rows, oldest first.
_Manifest = dict[str, list[str]]


def id_range(column: str) -> Column:
    """Return a range-partitioning expression for monotonically increasing IDs."""
    return floor(col(column) / IDS_PER_RANGE)


class KeyedTable:
    """Stores the latest row for each key, as ordered by the `order_by` columns.

    The table is partitioned by `key_range`, an expression over the keys. A merge adds a delta layer
    to each affected partition. Only partitions with more than `max_layers` layers are compacted, so
    merge cost scales with the affected partitions rather than the table size. Because `order_by`
    alone resolves conflicts, merges are idempotent and batches may arrive out of order. An
    interrupted merge commits nothing. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        order_by: Sequence[str],
        key_range: Column | None = None,
        max_layers: int = 16,
    ) -> None:
        self._spark = spark
        self._path = path
        self._versions = VersionedFolder(spark, path)
        self._schema = schema
        self._keys = keys
        self._recency = order_by
        self._key_range = lit(0) if key_range is None else key_range
        self._max_layers = max_layers

    def read(self) -> DataFrame:
        """Return the latest row per key. Only partitions with multiple layers are shuffled."""
        manifest = self._manifest()
        uncompacted = [name for name, layers in manifest.items() if len(layers) > 1]
        df = self._scan(manifest, manifest.keys() - uncompacted)
        return (
            df.union(self._latest(self._scan(manifest, uncompacted)))
            if uncompacted
            else df
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert the batch: insert new keys, and update existing keys if its row is more recent."""
        self._add_layer(
            self._latest(batch.select(self._schema.names)), self._manifest(), "changes"
        )
        self.compact(self._max_layers)

    def compact(self, max_layers: int = 1) -> None:
        """Compact each partition that has more than `max_layers` layers into a single layer."""
        manifest = self._manifest()
        retained = {
            name: layers
            for name, layers in manifest.items()
            if len(layers) <= max_layers
        }
        if to_compact := manifest.keys() - retained:
            self._add_layer(
                self._latest(self._scan(manifest, to_compact)), retained, "folded"
            )
            # Retain the replaced layers for one more cycle so that in-flight reads can finish.
            self._versions.discard_own_versions(keep=1, needed=self._folders(manifest))

    def superseded_folders(self) -> list[str]:
        """Return unreferenced version directories. A writer deletes only those it wrote itself."""
        referenced = self._folders(self._manifest())
        older_paths = [version.path for version in self._versions.newest_first()][1:]
        return [path for path in older_paths if path not in referenced]

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._keys, self._recency)

    def _add_layer(self, df: DataFrame, base_manifest: _Manifest, kind: str) -> None:
        with self._versions.publishing(kind) as version_dir:
            layer_df = df.withColumn("key_range", self._key_range).hint(
                "rebalance", "key_range"
            )
            layer_df.write.parquet(f"{version_dir}/rows", partitionBy="key_range")
            updated_entries = {
                name: [*base_manifest.get(name, []), version_dir.rpartition("/")[2]]
                for name in StoragePath(
                    self._spark, f"{version_dir}/rows"
                ).child_names()
                if name.startswith("key_range=")
            }
            manifest_path = StoragePath(self._spark, f"{version_dir}/manifest.json")
            manifest_path.write_bytes(
                json.dumps(base_manifest | updated_entries).encode()
            )

    def _manifest(self) -> _Manifest:
        for latest in self._versions.newest_first():
            return json.loads(
                StoragePath(self._spark, f"{latest.path}/manifest.json").read_bytes()
            )
        return {}

    def _folders(self, manifest: _Manifest) -> set[str]:
        return {
            f"{self._path}/{layer}" for layers in manifest.values() for layer in layers
        }

    def _scan(self, manifest: _Manifest, ranges: Iterable[str]) -> DataFrame:
        paths = [
            f"{self._path}/{layer}/rows/{name}"
            for name in ranges
            for layer in manifest[name]
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)
