"""Save and load a fitted model as one readable JSON file on any file system Spark supports."""

import json
from operator import methodcaller

from pyspark.sql import SparkSession

from hearthmark.sources.storage import StoragePath


def write_model(spark: SparkSession, path: str, kind: str, fields: dict) -> None:
    """Write the model as JSON, serialising NumPy arrays as lists. Fails if the file exists."""
    content = json.dumps({"kind": kind, **fields}, default=methodcaller("tolist"))
    StoragePath(spark, path).write_bytes(content.encode())


def read_model(spark: SparkSession, path: str, kind: str) -> dict:
    """Return the fields saved by `write_model`, raising an error if `kind` does not match."""
    fields = json.loads(StoragePath(spark, path).read_bytes())
    if (actual_kind := fields.pop("kind", None)) != kind:
        raise ValueError(f"{path} holds {actual_kind}, not {kind}")
    return fields
