"""Community detection by merging every cluster with its nearest neighbour in parallel.

Uses affinity clustering (Bateni et al., NIPS 2017) with modularity gain (Newman, 2004) as the similarity measure.
Each iteration contracts the graph and at least halves the number of clusters that gain from merging.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct

from ordermill.operators.components import connected_components
from ordermill.operators.keys import lookup
from ordermill.sources.scratch import materialize, materialize_with_metrics, release


def detect_communities(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``community``, identified by the community's smallest node.

    That node itself is omitted from the result. Duplicate edges add to the edge weight.
    """
    endpoints = edges.select(src_col, dst_col).dropna().toDF("one", "other")
    symmetric_edges = (
        endpoints.union(endpoints.select("other", "one"))
        .groupBy("one", "other")
        .agg(count("*").alias("weight"))
    )
    links, edge_metrics = materialize_with_metrics(
        symmetric_edges, total=F.sum("weight")
    )
    members = links.select(
        col("one").alias("node"), col("one").alias("community")
    ).limit(0)
    while True:
        merge_pairs, merge_metrics = materialize_with_metrics(
            _best_modularity_neighbours(links, edge_metrics["total"] or 1),
            count=count("*"),
        )
        if not merge_metrics["count"]:
            return members
        components = connected_components(merge_pairs, "one", "other")
        previous_dfs = links, members, merge_pairs
        members = materialize(
            _relabel_merged_nodes(members, "community", components).union(components)
        )
        contracted = _relabel_merged_nodes(
            _relabel_merged_nodes(links, "one", components), "other", components
        )
        links = materialize(
            contracted.groupBy("one", "other").agg(F.sum("weight").alias("weight"))
        )
        release(*previous_dfs)


def _best_modularity_neighbours(edges: DataFrame, total_weight: int) -> DataFrame:
    """Return each cluster's neighbour (``other``) with the highest positive modularity gain."""
    degrees = edges.groupBy("one").agg(F.sum("weight"))
    with_degrees = lookup(
        lookup(edges, degrees.toDF("one", "own"), "one"),
        degrees.toDF("other", "theirs"),
        "other",
    )
    gain = col("weight") - col("own") / total_weight * col("theirs")
    candidates = with_degrees.filter((col("one") != col("other")) & (gain > 0))
    return candidates.groupBy("one").agg(
        min_by("other", struct(-gain, "other")).alias("other")
    )


def _relabel_merged_nodes(
    df: DataFrame, node_col: str, components: DataFrame
) -> DataFrame:
    joined = lookup(df, components.toDF(node_col, "root"), node_col)
    return joined.withColumn(node_col, coalesce("root", node_col)).select(*df.columns)
