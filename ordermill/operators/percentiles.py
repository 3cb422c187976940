"""Exact percentiles from histograms. Spark's built-in ``percentile`` collects all of a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exists, floor, lit, when

from ordermill.operators.keys import null_safe_join


def percentile_from_histogram(
    value_col: str, cumulative_col: str, total_col: str, percent: int
) -> Column:
    """Return a nearest-rank percentile aggregate: the smallest value whose cumulative share reaches ``percent``.

    Expects one row per distinct value, with the running count in ``cumulative_col`` and group size in ``total_col``.
    """
    return F.min(
        when(col(cumulative_col) * 100 >= col(total_col) * percent, col(value_col))
    )


def exact_distribution(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    bucket_width: int = 1024,
) -> DataFrame:
    """Return the ``count``, ``mean`` and percentiles ``p<percent>`` of an integer column for a few large groups.

    Bucket counts identify which bucket contains each percentile, and only those buckets are sorted.
    Their summaries are broadcast, one row per group and percentile, so the number of groups must be bounded.
    """
    count, offset, size, total = map(col, ("count", "below", "size", "total"))
    histogram = df.dropna(subset=value_col).groupBy(*keys, value_col).count()
    histogram = histogram.withColumn("bucket", floor(col(value_col) / bucket_width))

    group_window = Window.partitionBy(*keys)
    buckets = (
        histogram.groupBy(*keys, "bucket")
        .agg(
            F.sum(count).alias("size"),
            F.sum(col(value_col).cast("double") * count).alias("amount"),
        )
        .withColumn("below", F.sum(size).over(group_window.orderBy("bucket")) - size)
        .withColumn("total", F.sum(size).over(group_window))
        .withColumn("mean", F.sum("amount").over(group_window) / total)
    )
    has_percentile = exists(
        lit(list(percentiles)),
        lambda p: (total * p).between(offset * 100 + 1, (offset + size) * 100),
    )
    candidates = null_safe_join(
        histogram, broadcast(buckets.filter(has_percentile)), [*keys, "bucket"], "inner"
    )
    return (
        candidates.withColumn(
            "reached",
            offset
            + F.sum(count).over(Window.partitionBy(*keys, "bucket").orderBy(value_col)),
        )
        .groupBy(*keys)
        .agg(
            F.max(total).alias("count"),
            F.max("mean").alias("mean"),
            *(
                percentile_from_histogram(value_col, "reached", "total", p).alias(
                    f"p{p}"
                )
                for p in percentiles
            ),
        )
    )
