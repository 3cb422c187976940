"""Reports on delivery times, fulfilment stage durations and the impact of late deliveries.

The standard Spark windows here run over one row per date or day count, so the date range bounds partition size.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    explode,
    floor,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
)

from ordermill.functions.delivery import CANCELLED_STATUSES, LATE, delivery_status
from ordermill.functions.exact import (
    from_cents,
    percent,
    percent_true,
    sum_or_zero,
    to_cents,
)
from ordermill.functions.times import seconds_between
from ordermill.models import facts
from ordermill.models.staging import stg_orders
from ordermill.operators.keys import lookup
from ordermill.operators.percentiles import (
    exact_distribution,
    percentile_from_histogram,
)
from ordermill.sources.tables import Source

FULFILMENT_STAGES = {
    "approval": ("order_purchase_at", "order_approved_at"),
    "handling": ("order_approved_at", "delivered_carrier_at"),
    "transit": ("delivered_carrier_at", "delivered_customer_at"),
}


def days_late_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return a histogram of days between estimated and actual delivery. Day 0 includes on-time and late orders.

    There is one row per day count, covering all orders with both timestamps. The cumulative percentage
    shows how much buffer the estimates need to reach a given on-time rate.
    """
    histogram = (
        facts.orders(spark, source)
        .dropna(subset="days_late")
        .groupBy("days_late")
        .agg(
            count("*").alias("order_count"),
            count_if(~col("is_on_time")).alias("late_orders"),
        )
    )
    total_orders = F.sum("order_count").over(Window.partitionBy())
    cumulative_orders = F.sum("order_count").over(Window.orderBy("days_late"))
    return histogram.withColumns(
        {
            "share_pct": percent("order_count", total_orders),
            "cumulative_pct": percent(cumulative_orders, total_orders),
        }
    )


def delivery_by_route(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate delivery time, on-time rate and freight by route (seller state to customer state).

    Identifies slow or costly routes. An order counts once for each distinct route among its items,
    and unknown states are null. The 90th percentile is exact.
    """
    route_cols = ("seller_state", "customer_state")
    histogram = (
        lookup(facts.items(spark, source), facts.sellers(spark, source), "seller_id")
        .groupBy("order_id", "seller_state")
        .agg(F.sum("freight_cents").alias("freight"))
        .join(facts.customer_orders(spark, source), "order_id")
        .groupBy(*route_cols, col("actual_delivery_days").alias("days"))
        .agg(
            count("*").alias("orders"),
            count("actual_delivery_days").alias("timed"),
            F.sum("freight").alias("freight"),
            count_if("is_on_time").alias("on_time"),
            count("is_on_time").alias("with_promise"),
        )
        .withColumn(
            "reached",
            F.sum("timed").over(Window.partitionBy(*route_cols).orderBy("days")),
        )
        .withColumn("all_timed", F.sum("timed").over(Window.partitionBy(*route_cols)))
    )
    return histogram.groupBy(*route_cols).agg(
        F.sum("orders").alias("total_orders"),
        from_cents(sum_or_zero("freight")).alias("total_freight"),
        try_divide(F.sum(col("days") * col("timed")), F.sum("timed")).alias(
            "avg_delivery_days"
        ),
        percentile_from_histogram("days", "reached", "all_timed", 90).alias(
            "p90_delivery_days"
        ),
        percent(F.sum("on_time"), F.sum("with_promise")).alias("on_time_pct"),
    )


def fulfilment_stage_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise approval, handling and transit durations in seconds per purchase month, with exact percentiles.

    Shows whether payments, sellers or carriers caused a month's delays. Stages with missing or reversed
    timestamps are excluded; ``dq_order_timeline`` lists the reversed ones.
    """
    stages = (
        struct(
            lit(stage).alias("stage"), seconds_between(*timestamp_cols).alias("seconds")
        )
        for stage, timestamp_cols in FULFILMENT_STAGES.items()
    )
    dated_orders = facts.orders(spark, source).dropna(subset="order_month")
    durations = dated_orders.select("order_month", inline(array(*stages))).filter(
        col("seconds") >= 0
    )
    percentiles = (50, 90, 99)
    return exact_distribution(
        durations, ["order_month", "stage"], "seconds", percentiles
    ).withColumnsRenamed(
        {
            "count": "order_count",
            "mean": "avg_seconds",
            **{f"p{p}": f"p{p}_seconds" for p in percentiles},
        }
    )


def open_order_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Return end-of-day counts of open and overdue orders per customer state.

    An order is open from its purchase date until its delivery date, and overdue after its estimated delivery
    date. Cancelled orders and days with no open orders are excluded. The series ends on the last purchase date.

    To avoid exploding each order into one row per open day, each order emits up to three deltas to its
    state's counts. The running totals of those deltas are then forward-filled to daily rows.
    """
    is_eligible = isnotnull("order_purchase_at") & ~col("order_status").isin(
        *CANCELLED_STATUSES
    ).eqNullSafe(True)
    open_date = to_date("order_purchase_at")
    close_date = to_date("delivered_customer_at")
    day_after_estimate = date_add(to_date("estimated_delivery_at"), 1)
    overdue_date = when(day_after_estimate < open_date, open_date).otherwise(
        day_after_estimate
    )
    overdue_flag = coalesce(overdue_date < close_date, overdue_date.isNotNull()).cast(
        "int"
    )

    def make_delta(day: Column, open_delta: int, overdue_delta: Column) -> Column:
        return struct(
            day.alias("day"),
            lit(open_delta).alias("opened"),
            overdue_delta.alias("overdue"),
        )

    deltas = array(
        make_delta(open_date, 1, lit(0)),
        make_delta(overdue_date, 0, overdue_flag),
        make_delta(close_date, -1, -overdue_flag),
    )
    last_purchase_date = (
        stg_orders(spark, source).filter(is_eligible).agg(F.max(open_date)).scalar()
    )
    state_window = Window.partitionBy("customer_state").orderBy("day")
    backlog_intervals = (
        facts.customer_orders(spark, source)
        .filter(is_eligible & (close_date.isNull() | (close_date > open_date)))
        .select("customer_state", inline(deltas))
        .groupBy("customer_state", "day")
        .agg(F.sum("opened").alias("opened"), F.sum("overdue").alias("overdue"))
        .dropna(subset="day")
        .withColumn("open_orders", F.sum("opened").over(state_window))
        .withColumn("overdue_orders", F.sum("overdue").over(state_window))
        .withColumn("next_change", lead("day").over(state_window))
        .withColumn("until", least(date_sub("next_change", 1), last_purchase_date))
        .filter((col("open_orders") > 0) & (col("day") <= col("until")))
    )
    exploded_days = explode(sequence(unix_date("day"), unix_date("until")))
    return backlog_intervals.withColumn("day_no", exploded_days).select(
        date_from_unix_date("day_no").alias("backlog_date"),
        "customer_state",
        "open_orders",
        "overdue_orders",
    )


def review_score_by_delivery(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate review scores by delivery status and, for late orders, by full weeks late. Each order counts once.

    Measures the impact of delays on the mean score and on the percentage of reviewed orders scoring 2 or less.
    """
    score = col("avg_review_score")
    weeks_late = when(col("delivery_status") == LATE, floor(col("days_late") / 7))
    return (
        facts.orders(spark, source)
        .join(facts.review_scores(spark, source), "order_id", "left")
        .withColumn("delivery_status", delivery_status())
        .groupBy("delivery_status", weeks_late.alias("weeks_late"))
        .agg(
            count("*").alias("order_count"),
            count(score).alias("reviewed_orders"),
            from_cents(avg(to_cents(score))).alias("mean_score"),
            percent_true(score <= facts.LOW_SCORE).alias("low_score_pct"),
        )
    )
