"""Revenue breakdown and growth reports.

The unpartitioned windows in this module only process one row per month or week.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    first,
    grouping,
    isnotnull,
    lit,
    struct,
    unix_date,
    when,
)

from ordermill.functions.exact import (
    from_cents,
    percent,
    percent_true,
    sum_or_zero,
    to_cents,
)
from ordermill.functions.times import month_index, week_start
from ordermill.models import facts
from ordermill.models.marts import mart_monthly_revenue
from ordermill.operators.keys import lookup
from ordermill.operators.windows import top_per_group
from ordermill.sources.tables import Source


def _change_pct(value: Column, period: Column, offset: int) -> Column:
    """Return the percentage change from exactly ``offset`` periods earlier, or null if that value is missing or 0."""
    prior_value = F.max(value).over(
        Window.orderBy(period).rangeBetween(-offset, -offset)
    )
    return percent(value - prior_value, prior_value)


def revenue_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue with month-over-month change, year-over-year change and a running total.

    A change is null if the comparison month is missing from the monthly mart; there is no fallback to older months.
    """
    cents = to_cents("total_revenue")
    month = month_index("order_month")
    return mart_monthly_revenue(spark, source).select(
        "order_month",
        "total_revenue",
        _change_pct(cents, month, 1).alias("month_change_pct"),
        _change_pct(cents, month, 12).alias("year_change_pct"),
        from_cents(F.sum(cents).over(Window.orderBy(month))).alias("running_revenue"),
    )


def weekly_operations_review(spark: SparkSession, source: Source) -> DataFrame:
    """Return weekly order count, GMV and its growth, on-time rate, top category and top seller.

    Orders are counted once and grouped by purchase time into weeks starting on Monday. The top category and
    seller have the week's highest total item price, with ties broken by name in ascending order.
    """
    orders_df = facts.orders(spark, source).dropna(subset="order_purchase_at")
    orders_df = orders_df.withColumn("week_start", week_start("order_purchase_at"))
    order_metrics_df = orders_df.groupBy("week_start").agg(
        count("*").alias("total_orders"),
        percent_true("is_on_time").alias("on_time_pct"),
    )

    def get_top_by_revenue(dimension: str) -> Column:
        return F.min(when(isnotnull(dimension), struct(-col("cents"), dimension)))[
            dimension
        ]

    priced_items_df = facts.categorised_items(spark, source).dropna(subset="price")
    grouping_sets = [["week_start", "category"], ["week_start", "seller_id"]]
    sales_df = (
        lookup(priced_items_df, orders_df, "order_id", "inner")
        .groupingSets(grouping_sets, "week_start", "category", "seller_id")
        .agg(
            F.sum("price_cents").alias("cents"),
            (grouping("category") == 0).alias("by_category"),
        )
        .groupBy("week_start")
        .agg(
            F.sum(when(col("by_category"), col("cents"))).alias("gmv_cents"),
            get_top_by_revenue("category").alias("top_category"),
            get_top_by_revenue("seller_id").alias("top_seller_id"),
        )
    )
    cents = coalesce("gmv_cents", lit(0))
    return order_metrics_df.join(sales_df, "week_start", "left").select(
        "week_start",
        "total_orders",
        from_cents(cents).alias("gmv"),
        _change_pct(cents, unix_date("week_start"), 7).alias("gmv_change_pct"),
        "on_time_pct",
        "top_category",
        "top_seller_id",
    )


def revenue_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of revenue and exact distinct order counts by month, customer state and category.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for state and 1 for category. An order
    has one month and one state, so order counts are additive across those dimensions. Only the category
    rollup needs an extra row per order, which avoids expanding every item into eight rows.
    """
    order_totals_df = (
        facts.categorised_items(spark, source)
        .groupingSets([["order_id", "category"], ["order_id"]], "order_id", "category")
        .agg(
            grouping("category").alias("any_category"),
            count("*").alias("items"),
            F.sum("price_cents").alias("cents"),
        )
    )
    orders_df = facts.customer_orders(spark, source).dropna(subset="order_purchase_at")
    category_cols = ["category", "any_category"]
    base_agg_df = (
        order_totals_df.join(orders_df, "order_id")
        .groupBy("order_month", "customer_state", *category_cols)
        .agg(
            count("*").alias("orders"),
            F.sum("items").alias("items"),
            F.sum("cents").alias("cents"),
        )
    )
    grouping_sets = (
        ["order_month", "customer_state"],
        ["order_month"],
        ["customer_state"],
        [],
    )
    level = (
        grouping("order_month") * 4
        + grouping("customer_state") * 2
        + col("any_category")
    )
    return (
        base_agg_df.groupingSets(
            [cols + category_cols for cols in grouping_sets],
            *grouping_sets[0],
            *category_cols
        )
        .agg(
            level.cast("int").alias("level"),
            F.sum("orders").alias("total_orders"),
            F.sum("items").alias("item_count"),
            from_cents(sum_or_zero("cents")).alias("revenue"),
        )
        .select(
            "level",
            "order_month",
            "customer_state",
            "category",
            "total_orders",
            "item_count",
            "revenue",
        )
    )


def category_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return average order value, average review score and on-time rate per category, weighting orders equally.

    Unlike the category mart, which counts items and has no review or delivery data, this identifies categories
    with low customer satisfaction. Order value includes only the order's items in that category.
    """
    order_outcomes_df = facts.orders(spark, source).join(
        facts.review_scores(spark, source), "order_id", "left"
    )
    return (
        facts.categorised_items(spark, source)
        .dropna(subset="category")
        .groupBy("category", "order_id")
        .agg(F.sum("price_cents").alias("cents"))
        .join(order_outcomes_df, "order_id", "left")
        .groupBy("category")
        .agg(
            count("*").alias("total_orders"),
            from_cents(avg("cents")).alias("avg_order_value"),
            from_cents(avg(to_cents("avg_review_score"))).alias("avg_review_score"),
            percent_true("is_on_time").alias("on_time_pct"),
        )
    )


def top_products_per_category(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Return the top products by revenue in each category, with their share of category revenue.

    Items without a price are excluded. Ranks are consecutive from 1, with ties broken by ascending product ID.

    The category subtotal row is ranked first, ahead of its products, to avoid a second pass.
    """
    sales_df = (
        facts.items(spark, source)
        .dropna(subset="price")
        .groupBy("product_id")
        .agg(F.sum("price_cents").alias("cents"), count("*").alias("items_sold"))
        .join(facts.products(spark, source), "product_id")
        .transform(facts.with_category, source)
        .dropna(subset="category")
        .groupingSets(
            [["category", "product_id"], ["category"]], "category", "product_id"
        )
        .agg(F.sum("cents").alias("cents"), F.sum("items_sold").alias("items_sold"))
    )
    order_by = [isnotnull("product_id"), desc("cents"), "product_id"]
    category_cents = first("cents").over(
        Window.partitionBy("category").orderBy("place")
    )
    ranked_df = top_per_group(
        sales_df, ["category"], order_by, top + 1, "place"
    ).select(
        "category",
        (col("place") - 1).alias("revenue_rank"),
        "product_id",
        from_cents("cents").alias("revenue"),
        "items_sold",
        percent("cents", category_cents).alias("category_share_pct"),
    )
    return ranked_df.filter(col("revenue_rank") > 0)
