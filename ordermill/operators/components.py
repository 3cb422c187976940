"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count never grows,
long paths shrink geometrically, and a high-degree node's neighbours are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    when,
)

from ordermill.operators.keys import lookup
from ordermill.sources.scratch import materialize_with_metrics, release


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes are omitted."""
    endpoint_cols = (src_col, dst_col)
    links = edges.filter(col(src_col) != col(dst_col))
    links = links.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    ).distinct()
    links, metrics = materialize_with_metrics(links, moved=count("*"))
    while metrics["moved"]:
        previous_links = links
        links, metrics = materialize_with_metrics(
            _small_star(_large_star(previous_links)), moved=count_if("moved")
        )
        release(previous_links)
    return links.select("node", "root")


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return (
        edges.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", node_alias)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = lookup(edges, _min_neighbours(edges, "root"), "root")
    return joined.select(
        "node",
        coalesce("lowest", "root").alias("root"),
        isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    is_rewired = col("root") != col("lowest")
    updated_edges = lookup(
        edges, _min_neighbours(edges, "node"), "node", "inner"
    ).select(
        when(is_rewired, col("root")).otherwise(col("node")).alias("node"),
        col("lowest").alias("root"),
        (col("moved") | is_rewired).alias("moved"),
    )
    return updated_edges.groupBy("node", "root").agg(F.max("moved").alias("moved"))
