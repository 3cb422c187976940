"""Approximate aggregations using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
)

from ordermill.functions.times import seconds_between
from ordermill.models import facts
from ordermill.models.staging import stg_order_items
from ordermill.sources.scratch import scratch_folder
from ordermill.sources.stored_table import StoredTable
from ordermill.sources.tables import Source

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000
# Per-task sketches are first merged into this many buckets, so that no single task receives them all.
_MERGE_BUCKETS = 256


def customer_sketches(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of unique customers per month and customer state."""
    return (
        facts.person_orders(spark, source)
        .groupBy("order_month", "customer_state")
        .agg(
            count("*").alias("total_orders"),
            hll_sketch_agg(xxhash64("customer_unique_id"), _REGISTER_BITS).alias(
                "persons"
            ),
        )
    )


def roll_up_customer_sketches(sketches_df: DataFrame) -> DataFrame:
    """Estimate unique customers per month and state (level 0), month (1), state (2) and overall (3).

    Filter the sketches first to count any other combination of months and states.
    """
    cube_df = sketches_df.cube("order_month", "customer_state").agg(
        grouping_id().cast("int").alias("level"),
        F.sum("total_orders").alias("total_orders"),
        hll_sketch_estimate(hll_union_agg("persons")).alias("unique_customers"),
    )
    return cube_df.select(
        "level", "order_month", "customer_state", "total_orders", "unique_customers"
    )


def approx_unique_customers(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Store a customer sketch per month and state, then roll them up to estimate unique customers at every level.

    Distinct counts are not additive, but sketches can be merged, so a dashboard filter never has to rescan
    the orders. Order counts are exact.
    """
    sketch_table = StoredTable(spark, location or scratch_folder(spark, "sketches"))
    sketch_table.replace(customer_sketches(spark, source))
    return roll_up_customer_sketches(sketch_table.read())


def approx_delivery_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each seller's p50, p90 and p99 time from purchase to delivery, in seconds.

    Tail percentiles reveal delays that the mean hides. Each order is counted once per seller, and each
    seller's sketch has a bounded size regardless of order volume.
    """
    percentiles = (50, 90, 99)
    delivery_seconds = seconds_between("order_purchase_at", "delivered_customer_at")
    durations_df = (
        facts.orders(spark, source)
        .select("order_id", delivery_seconds.alias("seconds"))
        .dropna()
    )
    estimates = percentile_approx(
        "seconds", [p / 100 for p in percentiles], _RANK_ACCURACY
    )
    columns = (estimates[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles))
    return (
        facts.shipments(spark, source, durations_df)
        .groupBy("seller_id")
        .agg(count("*").alias("order_count"), *columns)
    )


def approx_best_selling_products(
    spark: SparkSession, source: Source, share_denominator: int = 1000
) -> DataFrame:
    """Find products with more than ``1 / share_denominator`` of units sold, using a single-pass Misra-Gries sketch.

    Estimates never undercount, and overcount by less than half the threshold. There are therefore no false
    negatives, and no product below half the threshold is reported.
    """
    max_items_tracked = lit(10 * share_denominator)
    merge_bucket = pmod(spark_partition_id(), lit(_MERGE_BUCKETS))
    sketch_df = (
        stg_order_items(spark, source)
        .dropna(subset="product_id")
        .select("product_id", merge_bucket.alias("lane"))
        .groupBy("lane")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("product_id"), max_items_tracked
            ).alias("summary"),
            count("*").alias("units"),
        )
        # Group by a constant key, because a global aggregation fails in a task that receives no sketches.
        .groupBy(lit("all").alias("lanes"))
        .agg(
            call_function(
                "approx_top_k_combine", col("summary"), max_items_tracked
            ).alias("summary"),
            F.sum("units").alias("total_units"),
        )
    )
    top_products = call_function(
        "approx_top_k_estimate", col("summary"), lit(2 * share_denominator)
    )
    return sketch_df.select(
        inline(top_products).alias("product_id", "estimated_units"), "total_units"
    ).filter(col("estimated_units") * share_denominator > col("total_units"))
