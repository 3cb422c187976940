"""Salted many-to-many join for keys that may be skewed on both sides."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ordermill.sources.scratch import materialize


def join_in_tiles(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = 256
) -> DataFrame:
    """Inner-join on ``key``, salting skewed keys into tiles of about ``tile_rows`` squared output rows.

    Adaptive query execution cannot handle this skew because it measures input size, not output size.
    Each row is replicated once per tile on the other side, so replication stays small relative to the
    output. ``key`` must be the only column the two sides share.
    """

    def count_tiles(condition: Column) -> Column:
        return greatest(ceil(count_if(condition) / tile_rows), lit(1))

    is_left = col("is_left")
    skewed_keys = materialize(
        left.select(key, lit(True).alias("is_left"))
        .union(right.select(key, lit(False)))
        .groupBy(key)
        .agg(
            count_tiles(is_left).alias("_left_tiles"),
            count_tiles(~is_left).alias("_right_tiles"),
        )
        .filter(greatest("_left_tiles", "_right_tiles") > 1)
    )

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        num_tiles, num_other_tiles = (
            coalesce(f"_{name}_tiles", lit(1)) for name in (side, other_side)
        )
        return df.join(skewed_keys, key, "left").select(
            *df.columns,
            pmod(xxhash64(*df.columns), num_tiles).alias(f"_{side}_tile"),
            explode(sequence(lit(0), num_other_tiles - 1)).alias(f"_{other_side}_tile"),
        )

    salt_cols = ["_left_tile", "_right_tile"]
    # Force a sort-merge join: a broadcast join would not redistribute the matches across tasks.
    return (
        add_salt(left, "left", "right")
        .join(add_salt(right, "right", "left").hint("merge"), [key, *salt_cols])
        .drop(*salt_cols)
    )
