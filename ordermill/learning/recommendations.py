"""Product recommendations based on each customer's purchase history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    flatten,
    lit,
    sequence,
    when,
)

from ordermill.functions.times import timestamp_literal
from ordermill.learning import DEFAULT_CUTOFF
from ordermill.models import facts
from ordermill.models.facts import PERSON_KEY
from ordermill.models.staging import stg_order_items, stg_products
from ordermill.operators.keys import lookup
from ordermill.operators.windows import SplitWindow, top_per_group
from ordermill.sources.scratch import materialize, materialize_with_metrics
from ordermill.sources.tables import Source

_GLOBAL_SCOPE = ""

# Target number of candidates ranked per task, regardless of the number of customers.
OFFERS_PER_TASK = 400_000


def product_recommendations(
    spark: SparkSession,
    source: Source,
    cutoff: datetime = DEFAULT_CUTOFF,
    top: int = 10,
    prior_purchases: float = 4.0,
) -> DataFrame:
    """Return the ``top`` products each customer is most likely to buy next, based on purchases before ``cutoff``.

    Categories are weighted by the customer's purchase distribution, smoothed toward the global distribution with
    a pseudo-count of ``prior_purchases``. Products within a category are weighted by buyer count. The best products
    are therefore among the most popular unpurchased ones, either in one of the customer's categories or
    globally. Only those candidates are scored, and the result is still exact.
    """
    past_orders = facts.person_orders(spark, source).filter(
        col("order_purchase_at") < timestamp_literal(cutoff)
    )
    past_items = lookup(
        stg_order_items(spark, source), past_orders, "order_id", "inner"
    ).select(PERSON_KEY, "product_id")
    categories = (
        stg_products(spark, source)
        .select("product_id", "product_category_name")
        .distinct()
    )
    purchases, purchase_metrics = materialize_with_metrics(
        lookup(past_items.dropna().distinct(), categories, "product_id"),
        purchases=count("*"),
    )
    scoped_purchases = purchases.select(
        PERSON_KEY, explode(_ranking_scopes()).alias("shelf")
    )
    scope_counts, scope_metrics = materialize_with_metrics(
        scoped_purchases.groupBy(PERSON_KEY, "shelf").agg(count("*").alias("owned")),
        shelves=count("*"),
    )
    candidates = _generate_candidates(
        purchases, scope_counts, _rank_by_popularity(purchases), top
    )

    affinity = when(
        col("shelf") != _GLOBAL_SCOPE, col("owned") / col("shelf_buyers")
    ).otherwise(0)
    score = col("buyers") * (
        affinity + prior_purchases / max(purchase_metrics["purchases"], 1)
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        scope_metrics["shelves"] * top // OFFERS_PER_TASK + 1,
    )
    scored = (
        candidates.select(PERSON_KEY, "product_id", score.alias("chance"))
        .repartition(num_partitions, PERSON_KEY)
        .groupBy(PERSON_KEY, "product_id")
        .agg(F.max("chance").alias("chance"))
    )
    ranked = top_per_group(
        scored, [PERSON_KEY], [desc("chance"), "product_id"], top, "list_rank"
    )
    return ranked.select(PERSON_KEY, "list_rank", "product_id")


def _ranking_scopes() -> Column:
    return array_compact(
        array(lit(_GLOBAL_SCOPE), concat(lit("category "), "product_category_name"))
    )


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Rank products by buyer count, per category and globally. ``shelf`` is the ranking scope and ``place`` the rank."""
    products = purchases.groupBy("product_id", "product_category_name").agg(
        count("*").alias("buyers")
    )
    scoped_products = products.select(
        explode(_ranking_scopes()).alias("shelf"),
        "product_id",
        "buyers",
        (-col("buyers")).alias("most_first"),
    )
    window = SplitWindow(["shelf"], ["most_first", "product_id"])
    ranked = window.scan(
        window.split(scoped_products),
        running={"place": lit(1)},
        total={"shelf_buyers": col("buyers")},
    )
    return materialize(
        ranked.select("shelf", "place", "product_id", "buyers", "shelf_buyers")
    )


def _generate_candidates(
    purchases: DataFrame, scope_counts: DataFrame, shelves: DataFrame, top: int
) -> DataFrame:
    """Return the ``top`` highest-ranked unpurchased products for each customer and scope in ``scope_counts``."""
    last_skipped = coalesce("last_passed", lit(0))
    available_ranks = concat(
        coalesce("gaps", array()), sequence(last_skipped + 1, last_skipped + top)
    )
    scope_ranks = scope_counts.join(
        _find_skipped_ranks(purchases, scope_counts, shelves, top),
        [PERSON_KEY, "shelf"],
        "left",
    )
    scope_ranks = materialize(
        scope_ranks.select(
            *scope_counts.columns, F.slice(available_ranks, 1, top).alias("places")
        )
    )
    candidate_ranks = scope_ranks.select(
        *scope_counts.columns, explode("places").alias("place")
    )
    candidate_products = materialize(
        shelves.join(
            candidate_ranks.select("shelf", "place").distinct(), ["shelf", "place"]
        )
    )
    return lookup(candidate_ranks, candidate_products, ["shelf", "place"], "inner")


def _find_skipped_ranks(
    purchases: DataFrame, scope_counts: DataFrame, shelves: DataFrame, top: int
) -> DataFrame:
    """Find the purchased products to skip, per customer and scope, to reach ``top`` unpurchased ones.

    ``last_passed`` is the last skipped rank, and ``gaps`` lists the unpurchased ranks before it (fewer than ``top``).
    """
    rank = col("place")
    ranked_purchases = lookup(
        purchases.select(PERSON_KEY, "product_id"), shelves, "product_id", "inner"
    )
    in_range = lookup(
        ranked_purchases, scope_counts, [PERSON_KEY, "shelf"], "inner"
    ).filter(rank < col("owned") + top)
    window = SplitWindow([PERSON_KEY, "shelf"], ["place"])
    blocks = window.split(in_range.select(PERSON_KEY, "shelf", "place"))
    numbered = window.scan(
        blocks, running={"owned_so_far": lit(1)}, previous={"owned_before": rank}
    )
    gap_start = coalesce("owned_before", lit(0)) + 1
    gap = when(gap_start < rank, sequence(gap_start, rank - 1))
    return (
        numbered.filter(rank - col("owned_so_far") < top)
        .groupBy(PERSON_KEY, "shelf")
        .agg(F.max(rank).alias("last_passed"), flatten(collect_list(gap)).alias("gaps"))
    )
