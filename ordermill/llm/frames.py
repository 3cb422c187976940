"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from ordermill.operators.keys import lookup
from ordermill.session import session_settings
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import table_path

KEY_TYPE = "struct<no_id: boolean, doc_id: bigint, text_hash: bigint>"


def read_corpus_table(
    spark: SparkSession, corpus_dir: str | PathLike, table_name: str
) -> DataFrame:
    """Read all columns of a Parquet table from a corpus directory."""
    return spark.read.parquet(table_path(corpus_dir, table_name))


def document_key() -> Column:
    """Build a document key that handles null and duplicate ids. It sorts by id (nulls last), then by text hash."""
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document as a ``key`` and a ``row`` struct, so input column names can't collide with internal ones."""
    return docs.select(document_key().alias("key"), struct("*").alias("row"))


def join_findings(docs: DataFrame, findings: DataFrame, array_col: str) -> DataFrame:
    """Left join ``array_col`` from ``findings``, which has one row per ``key``. Unmatched documents get an empty array."""
    joined = lookup(to_keyed_rows(docs.drop(array_col)), findings, "key")
    return joined.select("row.*", coalesce(array_col, array()).alias(array_col))


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch space and clean up the shuffle files used to compute it."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)


def materialize_in_blocks(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame with ``block`` (the writing task's partition id) and ``arrival`` (row order in the block)."""
    return materialize_and_clean_shuffle(
        df.withColumns(
            {"block": spark_partition_id(), "arrival": monotonically_increasing_id()}
        )
    )


def add_group_row_number(
    blocks: DataFrame, group_col: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers per group, ordered by block and then by ``order_by``.

    ``blocks`` must derive from ``materialize_in_blocks``. Each sort covers one block of a group, never the whole group.
    The stored ``arrival`` column breaks ties, so row numbers are deterministic across task retries.
    """
    running_window = (
        Window.partitionBy(group_col)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sizes = blocks.groupBy(group_col, "block").count()
    offsets = sizes.select(
        group_col,
        "block",
        (F.sum("count").over(running_window) - col("count")).alias(output_col),
    )
    local_index = (
        row_number().over(
            Window.partitionBy(group_col, "block").orderBy(*order_by, "arrival")
        )
        - 1
    )
    return (
        blocks.join(offsets, [group_col, "block"])
        .withColumn(output_col, col(output_col) + local_index)
        .drop("block", "arrival")
    )
