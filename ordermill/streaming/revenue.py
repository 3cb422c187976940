"""Streaming revenue tables: revenue per month and category, and the payment mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ordermill.functions.exact import from_cents, sum_or_zero, to_cents
from ordermill.models import facts
from ordermill.models.marts import PAYMENT_PLAN_COLUMNS, payment_value_aggregates
from ordermill.models.staging import STAGING_RULES
from ordermill.operators.keys import lookup, filter_to_referenced_keys, union_all
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import Source
from ordermill.streaming.arrivals import without_copies
from ordermill.streaming.live_table import (
    LiveTable,
    start_merge_stream,
    start_upsert_stream,
)

_CATEGORY_REVENUE_SCHEMA = "order_month timestamp_ntz, category string, item_count bigint, revenue double, freight double"


def category_revenue(raw_items: DataFrame, source: Source, location: str) -> LiveTable:
    """Incrementally aggregate units, revenue and freight per purchase month and category.

    Orders and products are a snapshot of ``source`` taken at call time. The joins run as a batch job inside
    each micro-batch, where adaptive query execution can split skewed product or order keys. Only the orders
    and products referenced by the batch are joined.
    """
    spark = raw_items.sparkSession
    order_months = materialize(
        facts.orders(spark, source).select("order_id", "order_month").dropna()
    )
    products = facts.with_category(facts.products(spark, source), source)
    categories = materialize(products.select("product_id", "category"))

    def merge_totals(totals: DataFrame, items: DataFrame) -> DataFrame:
        with_month = lookup(
            items,
            filter_to_referenced_keys(items, order_months, "order_id"),
            "order_id",
            "inner",
        )
        deltas = lookup(
            with_month,
            filter_to_referenced_keys(items, categories, "product_id"),
            "product_id",
        ).selectExpr(
            "order_month",
            "category",
            "1L AS item_count",
            "price AS revenue",
            "freight_value AS freight",
        )
        amount_sums = (
            from_cents(sum_or_zero(to_cents(name))).alias(name)
            for name in ("revenue", "freight")
        )
        grouped = deltas.unionByName(totals).groupBy("order_month", "category")
        return grouped.agg(F.sum("item_count").alias("item_count"), *amount_sums)

    items = (
        STAGING_RULES["stg_order_items"]
        .apply(raw_items)
        .select("order_id", "product_id", "price", "freight_value")
    )
    return start_merge_stream(items, _CATEGORY_REVENUE_SCHEMA, merge_totals, location)


def payment_analysis(raw_payments: DataFrame, location: str) -> LiveTable:
    """Incrementally maintain the payment mart from a stream of payments.

    Structured Streaming does not support distinct counts, so an order's first payment in a plan emits a
    marker row, and the markers are counted instead.
    """
    payments = STAGING_RULES["stg_order_payments"].apply(raw_payments)
    markers = without_copies(payments.select(*PAYMENT_PLAN_COLUMNS, "order_id"))
    by_plan = union_all(
        [payments.select(*PAYMENT_PLAN_COLUMNS, "payment_value"), markers]
    ).groupBy(*PAYMENT_PLAN_COLUMNS)
    return start_upsert_stream(
        by_plan.agg(
            count("order_id").alias("order_count"), *payment_value_aggregates()
        ),
        PAYMENT_PLAN_COLUMNS,
        location,
    )
