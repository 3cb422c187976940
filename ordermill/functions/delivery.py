"""Delivery measures and the delivery status label, shared by batch and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

# Raw order statuses from the marketplace export, and the labels used in reports.
OPEN_STATUSES = ("created", "approved", "invoiced", "processing", "shipped")
DELIVERED_STATUS = "delivered"
CANCELLED_STATUSES = ("unavailable", "canceled")
ORDER_STATUSES = (*OPEN_STATUSES, DELIVERED_STATUS, *CANCELLED_STATUSES)
DELIVERY_LABELS = ("On Time", "Late", "Cancelled", "In Progress", "Unknown")
ON_TIME, LATE, CANCELLED, IN_PROGRESS, UNKNOWN = DELIVERY_LABELS


def _days_between_sql(start_col: str, end_col: str) -> str:
    return f"bigint(datediff(date({end_col}), date({start_col})))"


# Defined as SQL strings because the published views need them in that form. Durations use calendar days,
# while is_on_time compares full timestamps, so an order can be late with days_late = 0.
DELIVERY_MEASURES_SQL = {
    "actual_delivery_days": _days_between_sql(
        "order_purchase_at", "delivered_customer_at"
    ),
    "estimated_delivery_days": _days_between_sql(
        "order_purchase_at", "estimated_delivery_at"
    ),
    "is_on_time": "delivered_customer_at <= estimated_delivery_at",
    "days_late": _days_between_sql("estimated_delivery_at", "delivered_customer_at"),
}


def delivery_measures() -> dict[str, Column]:
    """Return the four measures for ``withColumns`` on staged orders. Each is null if either timestamp is null."""
    return {name: expr(sql) for name, sql in DELIVERY_MEASURES_SQL.items()}


def delivery_status() -> Column:
    """Derive the delivery label from ``order_status`` and ``is_on_time``. Statuses must match exactly."""
    status = col("order_status")
    delivered_label = when(col("is_on_time"), ON_TIME).when(~col("is_on_time"), LATE)
    label = (
        when(status.isin(*OPEN_STATUSES), IN_PROGRESS)
        .when(status == DELIVERED_STATUS, delivered_label)
        .when(status.isin(*CANCELLED_STATUSES), CANCELLED)
    )
    return coalesce(label, lit(UNKNOWN))
