"""Split the pairwise comparisons within a large group into tiles of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftleft,
    signum,
)


def replicate_to_tiles(
    df: DataFrame, block: Column, n_partner_blocks: Column
) -> DataFrame:
    """Replicate each row to the tiles that pair its block with blocks `0 .. n_partner_blocks - 1`.

    Adds `tile` and `side`. Compare two rows in a tile only if their sides sum to zero, so that no
    pair is compared twice. `side` is 0 when a block is paired with itself, and -1 or 1 otherwise.
    """
    own_block = col("_block").cast("bigint")
    partner_block = col("_partner").cast("bigint")
    return df.select(
        "*",
        block.alias("_block"),
        explode(sequence(lit(0), n_partner_blocks - 1)).alias("_partner"),
    ).select(
        *df.columns,
        (
            shiftleft(least(own_block, partner_block), 32)
            + greatest(own_block, partner_block)
        ).alias("tile"),
        signum(own_block - partner_block).cast("tinyint").alias("side"),
    )
