"""Seller reliability and revenue concentration reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    make_dt_interval,
    struct,
    when,
)

from ordermill.functions.exact import percent, percent_true, to_cents
from ordermill.functions.times import seconds_between
from ordermill.models import facts
from ordermill.models.marts import mart_seller_performance
from ordermill.operators.windows import SplitWindow
from ordermill.sources.tables import Source


def seller_shipping_compliance(spark: SparkSession, source: Source) -> DataFrame:
    """Report how often each seller misses the carrier handoff deadline, and how many of those orders arrive late.

    This separates seller delays from carrier delays. A shipment is one seller's part of an order, and is
    included only if it has both a deadline and a handoff timestamp.
    """
    is_missed = col("delivered_carrier_at") > col("deadline")
    return (
        facts.shipments(spark, source, facts.orders(spark, source))
        .filter(is_missed.isNotNull())
        .groupBy("seller_id")
        .agg(
            count("*").alias("shipments"),
            count_if(is_missed).alias("missed_shipments"),
            percent_true(is_missed).alias("missed_pct"),
            (
                avg(
                    when(is_missed, seconds_between("deadline", "delivered_carrier_at"))
                )
                / 3600
            ).alias("avg_hours_over"),
            count_if(is_missed & ~col("is_on_time")).alias("missed_and_late"),
        )
    )


def seller_trailing_on_time(
    spark: SparkSession, source: Source, days: int = 90
) -> DataFrame:
    """Return the seller's on-time rate over the ``days`` before each order's purchase time.

    The result is point-in-time correct: it includes only the seller's other orders delivered before checkout,
    so it is safe to use for model training or for auditing decisions.

    To avoid a self-join, each delivery emits a +1 event when it happens and a -1 event ``days`` later. Each
    purchase then reads the running totals from just before its own timestamp.
    """
    bought_at = col("order_purchase_at")
    delivered_at = when(isnotnull("is_on_time"), col("delivered_customer_at"))
    expires_at = delivered_at + make_dt_interval(lit(days))
    on_time = coalesce(col("is_on_time").cast("int"), lit(0))
    in_own_window = coalesce(
        ((delivered_at < bought_at) & (bought_at <= expires_at)).cast("int"), lit(0)
    )

    def build_event(timestamp: Column, delta: int) -> Column:
        return struct(
            timestamp.alias("moment"),
            lit(delta != 0).alias("is_change"),
            lit(delta).alias("step"),
        )

    events_df = facts.shipments(spark, source, facts.orders(spark, source)).select(
        "seller_id",
        "order_id",
        on_time.alias("on_time"),
        in_own_window.alias("own"),
        inline(
            array(
                build_event(bought_at, 0),
                build_event(delivered_at, 1),
                build_event(expires_at, -1),
            )
        ),
    )
    window = SplitWindow(["seller_id"], ["moment", "is_change", "order_id"])
    running_totals_df = window.scan(
        window.split(events_df.dropna(subset="moment")),
        running={"delivered": col("step"), "punctual": col("step") * col("on_time")},
    )
    prior_orders = col("delivered") - col("own")
    return running_totals_df.filter(~col("is_change")).select(
        "seller_id",
        "order_id",
        col("moment").alias("order_purchase_at"),
        prior_orders.alias("prior_orders"),
        percent(col("punctual") - col("own") * col("on_time"), prior_orders).alias(
            "prior_on_time_pct"
        ),
    )


def seller_revenue_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank sellers with positive revenue and compute their individual and cumulative revenue shares.

    Plotting ``cumulative_pct`` of revenue against ``seller_pct`` gives the Pareto curve. Ties are broken by
    ascending seller ID.
    """
    seller_revenue_df = (
        mart_seller_performance(spark, source)
        .filter(isnotnull("seller_id") & (col("total_revenue") > 0))
        .select(
            "seller_id", "total_revenue", (-col("total_revenue")).alias("largest_first")
        )
    )
    one, cents = lit(1), to_cents("total_revenue")
    window = SplitWindow([], ["largest_first", "seller_id"])
    ranked_df = window.scan(
        window.split(seller_revenue_df),
        running={"revenue_rank": one, "cents_so_far": cents},
        total={"all_sellers": one, "all_cents": cents},
    )
    return ranked_df.select(
        "seller_id",
        "revenue_rank",
        "total_revenue",
        percent(cents, "all_cents").alias("share_pct"),
        percent("cents_so_far", "all_cents").alias("cumulative_pct"),
        percent("revenue_rank", "all_sellers").alias("seller_pct"),
    )
