"""Conversion helpers for Spark ML vectors and numeric arrays."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql.functions import unwrap_udt, when


def vector_values(vector: Column) -> Column:
    """Convert a vector to an array like `vector_to_array`, but without copying dense vectors."""
    unwrapped = unwrap_udt(vector)
    is_dense = unwrapped["type"] == 1
    return when(is_dense, unwrapped["values"]).otherwise(vector_to_array(vector))


def array_literal(values: Iterable[float]) -> str:
    """Format doubles as a SQL array literal without losing precision."""
    return f"array({', '.join(f'{value:.17e}' for value in values)})"


def as_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert an Arrow batch of equal-length arrays to a NumPy matrix with one row per array."""
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)
