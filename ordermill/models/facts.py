"""Inputs to the marts and reports, with one row per order, customer, product and seller.

Source rows that share an id are duplicates. Joining them directly causes fan-out, which is unbounded
if a hot key is also heavily duplicated. These tables are deduplicated before joining, keeping the row
count in a ``*_copies`` column. The marts use that count as a weight so that they reconcile with the
intermediate views; reports that count distinct entities ignore it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from ordermill.functions.delivery import delivery_measures
from ordermill.functions.exact import to_cents
from ordermill.functions.times import month_start
from ordermill.models.intermediate import REVIEW_SCORES_SQL, query_staging
from ordermill.models.staging import (
    stg_customers,
    stg_order_items,
    stg_orders,
    stg_product_categories,
    stg_products,
    stg_sellers,
)
from ordermill.operators.keys import distinct_with_counts, lookup, deduplicate_by_key
from ordermill.sources.tables import Source, model

PERSON_KEY = "customer_unique_id"

# Reviews at or below this score count as poor.
LOW_SCORE = 2


def join_weight(count_col: str) -> Column:
    """Return a joined row's weight: its duplicate count, or 1 if the lookup found no match."""
    return coalesce(count_col, lit(1))


def order_measures() -> dict[str, Column]:
    """Return a staged order's purchase month and delivery measures, for ``withColumns``."""
    return {"order_month": month_start("order_purchase_at"), **delivery_measures()}


def customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per customer id, with ``customer_copies``."""
    return deduplicate_by_key(
        stg_customers(spark, source), "customer_id", customer_copies=count("*")
    )


def sellers(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per seller, with ``seller_copies``."""
    return deduplicate_by_key(
        stg_sellers(spark, source), "seller_id", seller_copies=count("*")
    )


def products(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per product, with ``product_copies``."""
    return deduplicate_by_key(
        stg_products(spark, source), "product_id", product_copies=count("*")
    )


def with_category(rows: DataFrame, source: Source) -> DataFrame:
    """Add ``category`` to rows with product columns: in English where translated, null if unknown.

    ``product_copies`` is multiplied by the translation's duplicate count.
    """
    name_col = "product_category_name"
    english_col = "product_category_name_english"
    translations = distinct_with_counts(
        stg_product_categories(rows.sparkSession, source), "translations"
    )
    enriched = lookup(rows, translations, name_col).withColumns(
        {
            "category": coalesce(english_col, name_col),
            "product_copies": join_weight("product_copies")
            * join_weight("translations"),
        }
    )
    return enriched.drop(english_col, "translations")


def review_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per reviewed order, with ``avg_review_score`` rounded to two decimals."""
    return query_staging(spark, source, REVIEW_SCORES_SQL)


def orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per order, with its month and delivery measures."""
    return deduplicate_by_key(stg_orders(spark, source), "order_id").withColumns(
        order_measures()
    )


def customer_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``orders`` joined to customers. ``order_copies`` counts an order's rows in ``int_orders_enriched``."""
    joined = lookup(stg_orders(spark, source), customers(spark, source), "customer_id")
    deduped = deduplicate_by_key(
        joined, "order_id", order_copies=F.sum(join_weight("customer_copies"))
    )
    return deduped.withColumns(order_measures())


def person_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per order with a non-null purchase time and ``customer_unique_id``."""
    return customer_orders(spark, source).dropna(
        subset=["order_purchase_at", PERSON_KEY]
    )


def items(spark: SparkSession, source: Source) -> DataFrame:
    """Return every staged item row, with ``price_cents`` and ``freight_cents``."""
    amounts = {
        "price_cents": to_cents("price"),
        "freight_cents": to_cents("freight_value"),
    }
    return stg_order_items(spark, source).withColumns(amounts)


def categorised_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return every staged item row once, with its product's ``category`` and ``product_copies``.

    Translations are joined last. Spark overestimates join output size, so joining them to the products
    first would make it shuffle the items even for a small catalogue.
    """
    product_categories = distinct_with_counts(
        stg_products(spark, source).select("product_id", "product_category_name"),
        "product_copies",
    )
    return with_category(
        lookup(items(spark, source), product_categories, "product_id"), source
    )


@model
def weighted_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return the item columns used by the marts. ``item_copies`` counts an item's rows in ``int_order_financials``.

    Only the few duplicated sellers need to be joined to compute that count.
    """
    duplicate_sellers = (
        sellers(spark, source)
        .filter(col("seller_copies") > 1)
        .select("seller_id", "seller_copies")
    )
    return lookup(
        categorised_items(spark, source), duplicate_sellers, "seller_id"
    ).select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "category",
        "price_cents",
        "freight_cents",
        "product_copies",
        (col("product_copies") * join_weight("seller_copies")).alias("item_copies"),
    )


def shipments(spark: SparkSession, source: Source, orders_df: DataFrame) -> DataFrame:
    """Return one row per seller and order in ``orders_df``, with the earliest shipping ``deadline`` of its items."""
    seller_items = stg_order_items(spark, source).filter(isnotnull("seller_id"))
    deadlines = seller_items.groupBy("seller_id", "order_id").agg(
        F.min("shipping_limit_at").alias("deadline")
    )
    return lookup(deadlines, orders_df, "order_id", "inner")
