"""Market basket analysis of products that are bought together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least

from ordermill.models.staging import stg_order_items
from ordermill.operators.baskets import BasketNetwork, Baskets, frequent_pairs
from ordermill.operators.keys import lookup
from ordermill.sources.tables import Source


def _order_baskets(spark: SparkSession, source: Source) -> Baskets:
    return Baskets.of(stg_order_items(spark, source), "order_id", "product_id")


def products_bought_together(
    spark: SparkSession, source: Source, min_orders: int = 2
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift.

    An order counts once per product, regardless of quantity. A lift above 1 means the products co-occur
    more often than expected if they were independent, which makes them candidates for a bundle.
    """
    baskets = _order_baskets(spark, source)
    pairs = frequent_pairs(baskets, min_orders).select(
        least("item", "other").alias("product_a"),
        greatest("item", "other").alias("product_b"),
        col("baskets").alias("pair_orders"),
    )
    order_counts = (
        baskets.contents.groupBy("item").count().filter(col("count") >= min_orders)
    )
    for side in "ab":
        pairs = lookup(
            pairs,
            order_counts.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
            "inner",
        )
    marginal_product = col("orders_a").cast("double") * col("orders_b")
    lift = col("pair_orders") * float(baskets.count) / marginal_product
    return pairs.select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )


def product_basket_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, scaled to a mean of 1.

    Edges connect products that share an order and are weighted by the number of shared orders. High-scoring
    products drive purchases of other products. Products that were only ever bought alone are
    omitted.
    """
    network = BasketNetwork.of(_order_baskets(spark, source))
    scores = network.neighbour_counts().join(network.page_rank(), "item_no")
    return scores.select(
        col("item").alias("product_id"), "neighbour_count", "total_weight", "score"
    )
