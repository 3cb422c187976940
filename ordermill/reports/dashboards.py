"""Queries for the thirteen dashboard charts and the post-refresh run summary.

The unpartitioned windows here have small inputs: one row per category or payment type, or a top-k result.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    count,
    desc_nulls_last,
    lit,
    row_number,
    when,
)

from ordermill.functions.exact import (
    from_cents,
    mean_of_cents,
    percent,
    rounded_percent,
    sum_or_zero,
    to_cents,
)
from ordermill.models import marts
from ordermill.models.layers import build_all_marts
from ordermill.operators.keys import union_all
from ordermill.sources.tables import Source


def run_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with the marts' order count, gross merchandise value, seller count and category count."""
    mart_dfs = build_all_marts(spark, source)
    metrics = {
        "total_orders": ("mart_order_performance", count("*")),
        "total_gmv": (
            "mart_monthly_revenue",
            from_cents(F.sum(to_cents("total_revenue"))),
        ),
        "total_sellers": ("mart_seller_performance", count("*")),
        "total_categories": ("mart_product_performance", count("*")),
    }
    totals = union_all(
        mart_dfs[mart].agg(agg_expr.alias(name))
        for name, (mart, agg_expr) in metrics.items()
    )
    return totals.agg(*(coalesce(F.max(name), lit(0)).alias(name) for name in metrics))


def dash_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the five executive KPIs. The three averages are reported both across months and across orders.

    All KPIs are derived from the exact monthly totals, so no order rows are scanned on a warehouse source.
    """
    metrics = marts.monthly_metrics()

    def get_mart_metric(name: str) -> Column:
        return when(marts.is_trading_month(), to_cents(metrics[name]))

    def average_over_months(name: str) -> Column:
        return mean_of_cents(F.sum(get_mart_metric(name)), count(get_mart_metric(name)))

    return marts.monthly_totals(spark, source).agg(
        from_cents(sum_or_zero(get_mart_metric("total_revenue"))).alias("total_gmv"),
        sum_or_zero("order_rows").alias("total_orders"),
        average_over_months("avg_order_value").alias("order_value_by_month"),
        average_over_months("on_time_pct").alias("on_time_pct_by_month"),
        average_over_months("avg_review_score").alias("review_score_by_month"),
        mean_of_cents(F.sum("revenue_sum"), F.sum("revenue_count")).alias(
            "order_value_by_order"
        ),
        rounded_percent(F.sum("on_time_sum"), F.sum("on_time_count")).alias(
            "on_time_pct_by_order"
        ),
        mean_of_cents(F.sum("score_sum"), F.sum("score_count")).alias(
            "review_score_by_order"
        ),
    )


def _get_monthly_trend(spark: SparkSession, source: Source, metric: str) -> DataFrame:
    return (
        marts.mart_monthly_revenue(spark, source)
        .select("order_month", metric)
        .orderBy("order_month")
    )


def dash_monthly_revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue by month. Months missing from the mart are not gap-filled."""
    return _get_monthly_trend(spark, source, "total_revenue")


def dash_on_time_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return the on-time delivery percentage by month."""
    return _get_monthly_trend(spark, source, "on_time_pct")


def dash_delivery_days_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean number of calendar days from purchase to delivery, by month."""
    return _get_monthly_trend(spark, source, "avg_delivery_days")


def dash_order_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct order count by month."""
    return _get_monthly_trend(spark, source, "total_orders")


def dash_delivery_status(spark: SparkSession, source: Source) -> DataFrame:
    """Count order rows by delivery status: on time, late, cancelled, in progress or unknown."""
    orders = marts.mart_order_performance(spark, source)
    return orders.groupBy("delivery_status").agg(count("*").alias("order_count"))


def _revenue_sort_order(key: str) -> list[Column]:
    return [desc_nulls_last("total_revenue"), asc_nulls_last(key)]


def _rank_by_revenue(df: DataFrame, key: str) -> DataFrame:
    rank = row_number().over(Window.orderBy(*_revenue_sort_order(key)))
    return df.select(rank.alias("revenue_rank"), key, "total_revenue").orderBy(
        "revenue_rank"
    )


def dash_category_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all categories by revenue."""
    return _rank_by_revenue(marts.mart_product_performance(spark, source), "category")


def dash_top_sellers(spark: SparkSession, source: Source, top: int = 20) -> DataFrame:
    """Return the top sellers, ranked by revenue."""
    top_sellers = (
        marts.mart_seller_performance(spark, source)
        .orderBy(*_revenue_sort_order("seller_id"))
        .limit(top)
    )
    return _rank_by_revenue(top_sellers, "seller_id")


def dash_payment_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return order count, value and value share per payment type. An order with two payment plans counts twice."""
    totals_by_type = (
        marts.mart_payment_analysis(spark, source)
        .groupBy("payment_type")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum(to_cents("total_value")).alias("cents"),
        )
    )
    return totals_by_type.select(
        "payment_type",
        "order_count",
        from_cents("cents").alias("total_value"),
        percent("cents", F.sum("cents").over(Window.partitionBy())).alias(
            "value_share_pct"
        ),
    )
