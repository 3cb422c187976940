"""The five marts and the order-level transformations they are built from.

Each mart is equivalent to aggregating the intermediate views, duplicates included, but is computed from
the weighted rows of ``models.facts`` to avoid join fan-out.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnotnull, when

from ordermill.functions.delivery import DELIVERY_MEASURES_SQL, delivery_status
from ordermill.functions.exact import (
    from_cents,
    mean_of_cents,
    rounded_mean,
    rounded_percent,
    to_cents,
)
from ordermill.functions.times import month_start
from ordermill.models import facts
from ordermill.models.intermediate import int_orders_enriched
from ordermill.models.staging import stg_order_payments, stg_sellers
from ordermill.operators.keys import distinct_with_counts, lookup, deduplicate_by_key
from ordermill.sources.tables import Source, has_model, model

PAYMENT_PLAN_COLUMNS = ("payment_type", "payment_installments")


def _weighted_count(column: Column | str, weight: Column) -> Column:
    return F.sum(when(isnotnull(column), weight).otherwise(0))


def _item_totals(weight: Column) -> list[Column]:
    return [
        F.sum(col("price_cents") * weight).alias("revenue_cents"),
        F.sum(col("freight_cents") * weight).alias("freight_cents"),
        _weighted_count("order_item_id", weight).alias("units"),
    ]


def _scaled_totals(weight_col: str) -> dict[str, Column]:
    return {
        name: col(name) * facts.join_weight(weight_col)
        for name in ("revenue_cents", "freight_cents", "units")
    }


def order_revenue_cents(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``revenue_cents`` for each order that has items."""
    revenue = F.sum(col("price_cents") * col("item_copies"))
    return (
        facts.weighted_items(spark, source)
        .groupBy("order_id")
        .agg(revenue.alias("revenue_cents"))
    )


def revenue_per_order(spark: SparkSession, source: Source) -> DataFrame:
    """Each order's merchandise revenue, without freight. Orders without items have no row."""
    return order_revenue_cents(spark, source).select(
        "order_id", from_cents("revenue_cents").alias("order_revenue")
    )


@model
def rated_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per order with its customer, review score and ``order_copies``.

    Reuses the materialized order mart, if available, to avoid the joins.
    """
    if has_model(source, "mart_order_performance"):
        return deduplicate_by_key(
            mart_order_performance(spark, source), "order_id", order_copies=count("*")
        )
    return facts.customer_orders(spark, source).join(
        facts.review_scores(spark, source), "order_id", "left"
    )


def order_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per order with the measures needed for the monthly totals."""
    return rated_orders(spark, source).join(
        order_revenue_cents(spark, source), "order_id", "left"
    )


def ledger_sums(weight: Column) -> dict[str, Column]:
    """Return order ledger aggregates. They are linear in ``weight``, so an order's contribution can be retracted."""
    measures = {
        "revenue": col("revenue_cents"),
        "days": col("actual_delivery_days"),
        "score": to_cents("avg_review_score"),
        "on_time": col("is_on_time").cast("int"),
    }
    return {
        "order_rows": F.sum(weight),
        **{f"{name}_sum": F.sum(value * weight) for name, value in measures.items()},
        **{
            f"{name}_count": _weighted_count(value, weight)
            for name, value in measures.items()
        },
    }


def aggregate_ledger_by_month(ledger: DataFrame) -> DataFrame:
    """Aggregate an order ledger into exact monthly sums and counts. Null months form their own group."""
    return ledger.groupBy("order_month").agg(
        count("*").alias("total_orders"),
        count_distinct("customer_unique_id").alias("unique_customers"),
        *(
            total.alias(name)
            for name, total in ledger_sums(col("order_copies")).items()
        ),
    )


@model
def monthly_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact totals for the monthly mart and executive KPI tiles. The warehouse stores this small table."""
    return aggregate_ledger_by_month(order_ledger(spark, source))


def monthly_metrics() -> dict[str, Column]:
    """Return the monthly mart's columns as expressions over ``monthly_totals``."""
    return {
        "order_month": col("order_month"),
        "total_orders": col("total_orders"),
        "unique_customers": col("unique_customers"),
        "total_revenue": from_cents("revenue_sum"),
        "avg_order_value": mean_of_cents("revenue_sum", "revenue_count"),
        "avg_delivery_days": rounded_mean("days_sum", "days_count", 1),
        "avg_review_score": mean_of_cents("score_sum", "score_count"),
        "on_time_pct": rounded_percent("on_time_sum", "on_time_count"),
    }


def is_trading_month() -> Column:
    """Return the mart's filter on ``monthly_totals``. Months without revenue are export artefacts."""
    return isnotnull("order_month") & (col("revenue_sum") > 0)


def build_monthly_mart(totals: DataFrame) -> DataFrame:
    """Build the monthly mart from the given ``monthly_totals``."""
    return totals.filter(is_trading_month()).select(
        *(metric.alias(name) for name, metric in monthly_metrics().items())
    )


@model
def mart_monthly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return order, customer, revenue, delivery and review metrics per purchase month.

    All order statuses are included. Orders without items are counted but excluded from average order value.
    Months without positive revenue are dropped so that the export's incomplete final days don't distort the trend.
    """
    return build_monthly_mart(monthly_totals(spark, source))


@model
def mart_order_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return every order row with its month, delivery measures and delivery status label.

    Operations teams use this table to drill down into an underperforming month. Duplicates are preserved.
    """
    order_cols = (
        "order_id",
        "customer_unique_id",
        "customer_state",
        "order_status",
        "order_purchase_at",
    )
    return int_orders_enriched(spark, source).select(
        *order_cols,
        month_start("order_purchase_at").alias("order_month"),
        *DELIVERY_MEASURES_SQL,
        "avg_review_score",
        delivery_status().alias("delivery_status"),
    )


def _seller_order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return totals per seller and order, before weighting for duplicate seller rows.

    An order has at most one row per seller, so the join can reuse the orders' existing partitioning.
    """
    items = facts.weighted_items(spark, source)
    totals = items.groupBy("seller_id", "order_id").agg(
        *_item_totals(col("product_copies"))
    )
    return totals.join(rated_orders(spark, source), "order_id", "left").withColumns(
        _scaled_totals("order_copies")
    )


def _with_seller(totals: DataFrame, spark: SparkSession, source: Source) -> DataFrame:
    seller_locations = stg_sellers(spark, source).select(
        "seller_id", "seller_state", "seller_city"
    )
    sellers = distinct_with_counts(seller_locations, "seller_copies")
    return lookup(totals, sellers, "seller_id").withColumns(
        _scaled_totals("seller_copies")
    )


def seller_order_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up items to one row per seller and order, so each order counts once regardless of its item count.

    In a multi-seller order, each seller gets the revenue and freight of its own items, and all share the
    order's review score and on-time flag.
    """
    return _with_seller(_seller_order_totals(spark, source), spark, source).select(
        "seller_id",
        "seller_state",
        "seller_city",
        "order_id",
        from_cents("revenue_cents").alias("order_revenue"),
        from_cents("freight_cents").alias("order_freight"),
        col("units").alias("items_in_order"),
        "avg_review_score",
        "is_on_time",
    )


@model
def mart_seller_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders, revenue, freight, review score and on-time rate per seller.

    Review score and on-time rate are weighted by order, not by item: a customer rates an order once, so a
    five-item order must not count five times. Every seller with a sale has a row, even if it is missing
    from the sellers table. Items with a null seller are grouped into one row.
    """
    seller_totals = (
        _seller_order_totals(spark, source)
        .groupBy("seller_id")
        .agg(
            count("*").alias("total_orders"),
            count("revenue_cents").alias("priced_orders"),
            *(
                F.sum(name).alias(name)
                for name in ("revenue_cents", "freight_cents", "units")
            ),
            mean_of_cents(
                F.sum(to_cents("avg_review_score")), count("avg_review_score")
            ).alias("avg_review_score"),
            rounded_percent(count_if("is_on_time"), count("is_on_time")).alias(
                "on_time_delivery_pct"
            ),
        )
    )
    return _with_seller(seller_totals, spark, source).select(
        "seller_id",
        "seller_state",
        "seller_city",
        "total_orders",
        col("units").alias("total_items_sold"),
        from_cents("revenue_cents").alias("total_revenue"),
        mean_of_cents("revenue_cents", "priced_orders").alias("avg_order_revenue"),
        from_cents("freight_cents").alias("total_freight"),
        "avg_review_score",
        "on_time_delivery_pct",
    )


@model
def mart_product_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders, products, units, revenue and freight per category, excluding uncategorised items.

    ``freight_to_revenue_pct`` measures shipping cost relative to sales and is null for a category with no
    revenue.
    """
    items = facts.weighted_items(spark, source).filter(isnotnull("category"))
    weight = col("item_copies")
    totals = items.groupBy("category").agg(
        count_distinct("order_id").alias("total_orders"),
        count_distinct("product_id").alias("unique_products"),
        _weighted_count("price_cents", weight).alias("prices"),
        _weighted_count("freight_cents", weight).alias("freights"),
        *_item_totals(weight),
    )
    return totals.select(
        "category",
        "total_orders",
        "unique_products",
        col("units").alias("total_items_sold"),
        from_cents("revenue_cents").alias("total_revenue"),
        mean_of_cents("revenue_cents", "prices").alias("avg_item_price"),
        from_cents("freight_cents").alias("total_freight"),
        mean_of_cents("freight_cents", "freights").alias("avg_freight"),
        rounded_percent("freight_cents", "revenue_cents").alias(
            "freight_to_revenue_pct"
        ),
    )


def payment_value_aggregates() -> list[Column]:
    """Return aggregate expressions for the total and mean ``payment_value``, rounded to the cent."""
    cents = F.sum(to_cents("payment_value"))
    return [
        from_cents(cents).alias("total_value"),
        mean_of_cents(cents, count("payment_value")).alias("avg_value"),
    ]


@model
def mart_payment_analysis(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders and value per payment type and installment count. An order may count in several groups."""
    payments_by_plan = stg_order_payments(spark, source).groupBy(*PAYMENT_PLAN_COLUMNS)
    return payments_by_plan.agg(
        count_distinct("order_id").alias("order_count"), *payment_value_aggregates()
    )


MART_MODELS = (
    mart_monthly_revenue,
    mart_order_performance,
    mart_seller_performance,
    mart_product_performance,
    mart_payment_analysis,
)

# These marts share the same order and item joins, which a full build materializes once up front.
SHARED_JOIN_MARTS = (
    "mart_monthly_revenue",
    "mart_seller_performance",
    "mart_product_performance",
)
