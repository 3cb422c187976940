"""Revenue and payment reconciliation queries that identify and explain discrepancies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from ordermill.functions.exact import from_cents, sum_or_zero, to_cents
from ordermill.models import facts
from ordermill.models.marts import is_trading_month
from ordermill.models.staging import stg_order_payments
from ordermill.operators.keys import union_all
from ordermill.sources.tables import Source, has_model


def _revenue_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Sum staged and mart-weighted revenue in cents per purchase month. Unmatched orders have a null month."""
    price = col("price_cents")
    has_category = isnotnull("category")
    weighted_price = price * col("item_copies")
    return (
        facts.weighted_items(spark, source)
        .groupBy("order_id")
        .agg(
            F.sum(price).alias("staged"),
            F.sum(when(~has_category, price)).alias("uncategorised"),
            F.sum(when(has_category, weighted_price)).alias("categorised"),
            F.sum(weighted_price).alias("weighted"),
        )
        .join(facts.customer_orders(spark, source), "order_id", "left")
        .groupBy("order_month")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("staged", "uncategorised", "categorised")
            ),
            F.sum(col("weighted") * facts.join_weight("order_copies")).alias(
                "revenue_sum"
            ),
        )
    )


def revenue_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each mart's revenue with staged prices, reporting excluded items and fan-out from duplicate keys.

    If a mart is stored, its total is read as is. Otherwise the total is computed in the same pass
    over the items, which avoids building the mart.
    """

    def reconcile_mart(
        relation: str, excluded_cents: Column, included_cents: Column
    ) -> Column:
        staged = sum_or_zero("staged")
        excluded = sum_or_zero(excluded_cents)
        mart_total = sum_or_zero(included_cents)
        if has_model(source, relation):
            mart_total = (
                source[relation].agg(sum_or_zero(to_cents("total_revenue"))).scalar()
            )
        return struct(
            lit(relation).alias("relation"),
            from_cents(staged).alias("staged_revenue"),
            from_cents(excluded).alias("excluded_revenue"),
            from_cents(mart_total + excluded - staged).alias("inflated_revenue"),
            from_cents(mart_total).alias("mart_revenue"),
        )

    is_trading = is_trading_month().eqNullSafe(True)
    revenue = col("revenue_sum")
    result_rows = array(
        reconcile_mart(
            "mart_monthly_revenue",
            when(~is_trading, col("staged")),
            when(is_trading, revenue),
        ),
        reconcile_mart("mart_seller_performance", lit(0), revenue),
        reconcile_mart(
            "mart_product_performance", col("uncategorised"), col("categorised")
        ),
    )
    return (
        _revenue_by_month(spark, source)
        .agg(result_rows.alias("rows"))
        .select(inline("rows"))
    )


def payment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each order's billed amount (price plus freight) with its payments. Null amounts count as 0.

    Returns one row per order id with items or payments, including orphaned ids. The verdict is matched,
    overpaid or underpaid, compared to the cent, or no_items or no_payment if one side is missing.
    """
    item_cents = zeroifnull("price_cents") + zeroifnull("freight_cents")
    charges = facts.items(spark, source).select("order_id", item_cents.alias("billed"))
    payment_cents = zeroifnull(to_cents("payment_value"))
    payments = stg_order_payments(spark, source).select(
        "order_id", payment_cents.alias("paid")
    )
    billed, paid = F.sum("billed"), F.sum("paid")
    match_status = (
        when(billed.isNull(), "no_items")
        .when(paid.isNull(), "no_payment")
        .when(paid > billed, "overpaid")
        .when(paid < billed, "underpaid")
        .otherwise("matched")
    )
    return (
        union_all([charges, payments])
        .groupBy("order_id")
        .agg(
            from_cents(billed).alias("billed"),
            from_cents(paid).alias("paid"),
            from_cents(paid - billed).alias("difference"),
            match_status.alias("verdict"),
        )
    )
