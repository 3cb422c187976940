"""Deduplication and join helpers for potentially skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, lit, pmod, struct, xxhash64


def deduplicate_by_key(df: DataFrame, key: str, **aggs: Column) -> DataFrame:
    """Return one row per ``key``. Rows that share a key must be exact duplicates.

    Partial aggregation merges duplicates before the shuffle, and unused columns are pruned.
    ``aggs`` are additional aggregates over the duplicates and replace columns of the same name.
    """
    first_values = [
        first(name).alias(name)
        for name in df.columns
        if name != key and name not in aggs
    ]
    return df.groupBy(key).agg(
        *first_values, *(agg.alias(name) for name, agg in aggs.items())
    )


def distinct_with_counts(df: DataFrame, count_col: str) -> DataFrame:
    """Return the distinct rows with their occurrence counts in ``count_col``.

    Unlike ``deduplicate_by_key``, this never requires a sort, but it prevents column pruning.
    """
    return df.groupBy(*df.columns).agg(count("*").alias(count_col))


def max_key_count_bound(df: DataFrame, key: str) -> int:
    """Return an upper bound on the row count of the most frequent ``key``. Only key hashes are shuffled."""
    return df.groupBy(xxhash64(key)).count().agg(F.max("count")).first()[0] or 0


def repartition_unless_skewed(
    df: DataFrame, key: str, num_buckets: int = 1024, skew_margin: int = 1000
) -> DataFrame:
    """Repartition a materialized DataFrame by ``key`` so downstream aggregations and joins share one shuffle.

    Rows are first counted in ``num_buckets`` hash buckets. If any exceeds twice the average plus ``skew_margin``
    rows, the DataFrame is returned unchanged, because a hot key must be pre-aggregated before the shuffle.
    """
    bucket_counts = df.groupBy(pmod(xxhash64(key), lit(num_buckets))).count()
    is_skewed = bucket_counts.agg(
        F.max("count") > 2 * F.sum("count") / num_buckets + skew_margin
    ).first()[0]
    return df if is_skewed else df.repartition(key)


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, using aggregation instead of a window."""
    value_cols = [name for name in df.columns if name != key and name not in order_by]
    latest = df.groupBy(key).agg(F.max(struct(*order_by, *value_cols)).alias("winner"))
    return latest.select(key, "winner.*").select(*df.columns)


def lookup(
    facts: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``facts``, whose join keys may be skewed or null, to a table with few rows per key.

    Adaptive query execution (AQE) broadcasts ``table`` if its runtime size is small, and otherwise splits
    the skewed partitions of ``facts``. Skew handling only applies when both sides are read directly from a
    shuffle and nothing else relies on the join's partitioning, which an adjacent aggregation on the same
    key prevents. Adding the key's hash to the join keys forces dedicated shuffles for the join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(*keys).alias("_key_hash")
    joined = facts.select("*", key_hash).join(
        table.select("*", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def filter_to_referenced_keys(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``table`` whose ``key`` appears in ``df``. If ``df`` is small, the rest are not shuffled."""
    return lookup(table, df.select(key).distinct(), key, "left_semi")


def filter_to_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once."""
    return lookup(
        df, df.groupBy(key).count().filter(col("count") > 1), key, "left_semi"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        and_,
        (col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()),
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
