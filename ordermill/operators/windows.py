"""Window functions for groups that are too large for one task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from ordermill.operators.keys import null_safe_join
from ordermill.sources.scratch import materialize

BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class SplitWindow:
    """A window partitioned by ``keys``, sorted ascending by ``order`` and evaluated in blocks of consecutive rows.

    Each block uses a regular window. Values are carried across block boundaries by one summary row per
    key and block. Only keys that span a boundary need one, so there are at most two per block
    regardless of row count or key cardinality, and they can be broadcast.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def split(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows into blocks of similar size. ``order`` should be unique within each key.

        Range boundaries are sampled, so the result is materialized to keep them consistent across reads.
        """
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return materialize(partitioned.withColumn(BLOCK_COLUMN, spark_partition_id()))

    def scan(
        self,
        blocks: DataFrame,
        running: Mapping[str, Column] | None = None,
        total: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add window columns to rows that already have a block ID.

        ``running`` sums include the current row and ``total`` sums cover all rows for the key; their inputs
        must not be null. ``previous`` and ``following`` are the equivalents of ``lag`` and ``lead``.
        """
        block_window = Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(*self.order)
        summary_window = Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)
        start = Window.unboundedPreceding
        end = Window.unboundedFollowing
        sort_key = struct(*self.order)

        summary_exprs = {}
        carry_exprs = {}
        output_exprs = {}
        for name, expr in (running or {}).items():
            summary_exprs[name] = F.sum(expr)
            carry_exprs[name] = F.sum(name).over(summary_window.rowsBetween(start, -1))
            output_exprs[name] = F.sum(expr).over(
                block_window.rowsBetween(start, 0)
            ) + coalesce(_carry_column_name(name), lit(0))
        for name, expr in (total or {}).items():
            summary_exprs[name] = F.sum(expr)
            carry_exprs[name] = F.sum(name).over(summary_window.rowsBetween(start, end))
            output_exprs[name] = coalesce(
                _carry_column_name(name),
                F.sum(expr).over(block_window.rowsBetween(start, end)),
            )
        for offset_exprs, boundary_agg, offset_fn in (
            (previous, max_by, lag),
            (following, min_by, lead),
        ):
            for name, expr in (offset_exprs or {}).items():
                value_struct = struct(expr.alias("value"))
                summary_exprs[name] = boundary_agg(value_struct, sort_key)
                carry_exprs[name] = offset_fn(name).over(summary_window)
                output_exprs[name] = coalesce(
                    offset_fn(value_struct).over(block_window), _carry_column_name(name)
                )["value"]

        boundary_summaries = (
            blocks.groupBy(*self.keys, BLOCK_COLUMN)
            .agg(*(column.alias(name) for name, column in summary_exprs.items()))
            .withColumn(
                "_blocks", F.count("*").over(summary_window.rowsBetween(start, end))
            )
            .withColumns(
                {
                    _carry_column_name(name): column
                    for name, column in carry_exprs.items()
                }
            )
            .filter(col("_blocks") > 1)
            .select(*self.keys, BLOCK_COLUMN, *map(_carry_column_name, carry_exprs))
        )
        joined = null_safe_join(
            blocks, broadcast(boundary_summaries), [*self.keys, BLOCK_COLUMN], "left"
        )
        return joined.withColumns(output_exprs).drop(
            *map(_carry_column_name, carry_exprs)
        )


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def number_rows_in_partition(
    df: DataFrame, id_col: str, counted: Column, count: str
) -> DataFrame:
    """Add a unique, increasing ``id_col`` and a per-partition running ``count`` of rows matching ``counted``.

    Requires no shuffle or sort. IDs are assigned twice, the second time with each matching row duplicated,
    so their difference is the running count, including the current row. Materialize the result before reuse.
    """
    keep_flags = when(counted, lit([False, True])).otherwise(lit([True]))
    return (
        df.withColumn(id_col, monotonically_increasing_id())
        .withColumn("_kept", explode(keep_flags))
        .withColumn(count, monotonically_increasing_id() - col(id_col))
        .filter("_kept")
        .drop("_kept")
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked from 1 in ``rank_col``.

    Each task shuffles at most ``k`` rows of a skewed group. Spark only applies this optimization for small
    ``k``, so for larger values the rows are first ranked within each partition.
    """

    def take_top_k(input_df: DataFrame, *group_cols: str) -> DataFrame:
        ranked = input_df.withColumn(
            rank_col,
            row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
        return ranked.filter(col(rank_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_k(
            df.withColumn(BLOCK_COLUMN, spark_partition_id()), *keys, BLOCK_COLUMN
        ).drop(BLOCK_COLUMN)
    return take_top_k(df, *keys)
