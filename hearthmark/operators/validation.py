"""Column validation and range clamping."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from hearthmark.functions.numeric import clamp, to_indicator, sum_columns


def count_validity(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return `n_null`, `n_invalid` and `n_valid` for each column in `rules`, in a single scan."""
    column_counts = []
    for name, rule in rules.items():
        n_non_null = count(name)
        n_valid = count_if(col(name).isNotNull() & rule)
        column_counts.append(
            struct(
                lit(name).alias("column_name"),
                (count("*") - n_non_null).alias("n_null"),
                (n_non_null - n_valid).alias("n_invalid"),
                n_valid.alias("n_valid"),
            )
        )
    return df.agg(array(*column_counts).alias("tallies")).select(inline("tallies"))


def clamp_columns(
    df: DataFrame, bounds: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Clamp columns to their bounds and add per-row `n_clamped` and `n_missing` counts."""
    schema = df.schema
    clamped = {
        name: clamp(col(name), low, high).cast(schema[name].dataType)
        for name, (low, high) in bounds.items()
    }
    return df.withColumns(
        {
            **clamped,
            "n_clamped": sum_columns(
                to_indicator(~col(name).between(*bounds[name])) for name in bounds
            ),
            "n_missing": sum_columns(
                to_indicator(col(name).isNull()) for name in bounds
            ),
        }
    )
