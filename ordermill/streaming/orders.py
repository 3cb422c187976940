"""Streaming order tables: daily counts, current status, and customer support alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    struct,
    to_date,
    when,
)

from ordermill.functions.delivery import (
    CANCELLED_STATUSES,
    LATE,
    delivery_measures,
    delivery_status,
)
from ordermill.functions.exact import percent_true
from ordermill.models.facts import LOW_SCORE
from ordermill.models.staging import STAGING_RULES, stage_order_versions
from ordermill.operators.keys import lookup, filter_to_referenced_keys, union_all
from ordermill.sources.stored_table import StoredTable
from ordermill.streaming.arrivals import without_copies
from ordermill.streaming.live_table import (
    LiveTable,
    start_append_stream,
    start_upsert_stream,
)

_ALERT_SCHEMA = """
    order_id string, review_id string, review_answered_at timestamp_ntz, estimated_delivery_at timestamp_ntz,
    delivered_customer_at timestamp_ntz, kind string
"""


def daily_orders(raw_orders: DataFrame, location: str) -> LiveTable:
    """Aggregate order counts, cancellations and the on-time rate per purchase date, deduplicating on order ID."""
    orders = (
        STAGING_RULES["stg_orders"].apply(raw_orders).dropna(subset="order_purchase_at")
    )
    daily_metrics = (
        orders.select(
            "order_id",
            to_date("order_purchase_at").alias("order_date"),
            col("order_status").isin(*CANCELLED_STATUSES).alias("cancelled"),
            delivery_measures()["is_on_time"].alias("is_on_time"),
        )
        .transform(without_copies, ["order_id"])
        .groupBy("order_date")
        .agg(
            count("*").alias("total_orders"),
            count_if("cancelled").alias("cancelled_orders"),
            percent_true("is_on_time").alias("on_time_pct"),
        )
    )
    return start_upsert_stream(daily_metrics, ["order_date"], location)


def order_status(raw_updates: DataFrame, location: str) -> LiveTable:
    """Track each order's latest order and delivery status, its version count, and when it was first seen late."""
    latest = F.max(
        struct("exported_at", "update_id", "order_status", "delivery_status")
    )
    current_status = (
        stage_order_versions(raw_updates)
        .withColumns(delivery_measures())
        .select(
            "update_id",
            "exported_at",
            "order_id",
            "order_status",
            delivery_status().alias("delivery_status"),
        )
        .transform(without_copies, ["update_id"])
        .groupBy("order_id")
        .agg(
            latest["order_status"].alias("order_status"),
            latest["delivery_status"].alias("delivery_status"),
            latest["exported_at"].alias("last_exported_at"),
            count("*").alias("version_count"),
            F.min(when(col("delivery_status") == LATE, col("exported_at"))).alias(
                "first_late_at"
            ),
        )
    )
    return start_upsert_stream(current_status, ["order_id"], location)


def late_order_reviews(
    raw_orders: DataFrame, raw_reviews: DataFrame, location: str, within_days: int = 30
) -> LiveTable:
    """Emit one alert per low-score review answered within ``within_days`` after a missed delivery estimate.

    The order and review may arrive in either order. Late or undelivered orders, low-score reviews and alerts are
    partitions of one table, so a micro-batch appends to all three atomically. Each micro-batch joins only the stored
    rows for its own orders. This is a batch join, so adaptive query execution can split a skewed order's reviews.
    """
    estimated_at = col("estimated_delivery_at")
    delivered_at = col("delivered_customer_at")
    kind = col("kind")
    late_orders = (
        STAGING_RULES["stg_orders"]
        .apply(raw_orders)
        .filter(
            estimated_at.isNotNull()
            & (delivered_at.isNull() | (delivered_at > estimated_at))
        )
        .select("order_id", estimated_at, delivered_at, lit("order").alias("kind"))
    )
    low_score_reviews = (
        STAGING_RULES["stg_order_reviews"]
        .apply(raw_reviews)
        .filter(
            col("review_score").between(1, LOW_SCORE) & isnotnull("review_answered_at")
        )
        .select(
            "order_id", "review_id", "review_answered_at", lit("review").alias("kind")
        )
    )

    def get_new_rows(stored: DataFrame, batch: DataFrame) -> DataFrame:
        existing = filter_to_referenced_keys(batch, stored, "order_id")
        events = existing.unionByName(batch)
        matches = reviews_of_missed_orders(
            events.filter(kind == "review"), events.filter(kind == "order"), within_days
        )
        alerts = matches.withColumn("kind", lit("alert"))
        grouped = union_all(
            [batch, alerts, existing.withColumn("is_stored", lit(True))]
        ).groupBy(*stored.columns)
        return grouped.agg(F.max("is_stored").alias("is_stored")).filter(
            isnull("is_stored")
        )

    def select_alerts(stored: DataFrame) -> DataFrame:
        return stored.filter(kind == "alert").select(
            "order_id", "review_id", estimated_at, delivered_at
        )

    table = StoredTable(
        raw_orders.sparkSession,
        f"{location}/table",
        _ALERT_SCHEMA,
        partition_by=["kind"],
    )
    return start_append_stream(
        union_all([late_orders, low_score_reviews]),
        table,
        get_new_rows,
        select_alerts,
        location,
    )


def reviews_of_missed_orders(
    reviews: DataFrame, late_orders: DataFrame, within_days: int
) -> DataFrame:
    """Return reviews answered within ``within_days`` after the delivery estimate, with both delivery timestamps."""
    estimated_at = col("estimated_delivery_at")
    orders = late_orders.select(
        "order_id", estimated_at, "delivered_customer_at"
    ).distinct()
    return (
        lookup(
            reviews.select("order_id", "review_id", "review_answered_at"),
            orders,
            "order_id",
            "inner",
        )
        .filter(
            col("review_answered_at").between(
                estimated_at, estimated_at + make_dt_interval(lit(within_days))
            )
        )
        .drop("review_answered_at")
    )
