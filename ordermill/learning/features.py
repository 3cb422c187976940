"""Numeric order features available at purchase time, for use in linear models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log1p, when, zeroifnull

from ordermill.models import facts
from ordermill.models.staging import stg_order_items
from ordermill.operators.keys import lookup
from ordermill.sources.scratch import materialize, materialize_with_metrics
from ordermill.sources.tables import Source

# Grouping keys for each target encoding. Each encoding is fitted to the residuals of the previous ones.
TARGET_ENCODING_KEYS = {
    "route_record": ["seller_state", "customer_state"],
    "seller_record": ["seller_id"],
}
# Smoothing strength: a group's mean gets 50% weight once it has this many past orders.
PRIOR_ORDERS = 10

AMOUNT_COLUMNS = ("price", "freight_value", "product_weight_g")
PURCHASE_FEATURES = (
    *TARGET_ENCODING_KEYS,
    "promised",
    "parcels",
    "units",
    *AMOUNT_COLUMNS,
)


def clipped_log1p(value: Column | str) -> Column:
    """Return ln(1 + value), clipping negative inputs to 0 and preserving nulls."""
    value = col(value) if isinstance(value, str) else value
    return log1p(when(value < 0, 0).otherwise(value))


def order_features(
    spark: SparkSession, source: Source, orders: DataFrame, target: Column
) -> DataFrame:
    """Add the ``PURCHASE_FEATURES`` to ``orders``. A feature is null where its input is missing.

    ``orders`` must have one row per order, including ``customer_state`` and ``estimated_delivery_days``.
    ``target`` is used for the target encodings, and must be null for orders excluded from training.
    """
    orders, metrics = materialize_with_metrics(
        orders.withColumn("outcome", target), mean=avg("outcome")
    )
    residual = (col("outcome") - lit(metrics["mean"])).alias("left_over")
    destinations = orders.select("order_id", "customer_state", residual)
    parcels = materialize(
        lookup(_aggregate_parcels(spark, source), destinations, "order_id", "inner")
    )
    for name, keys in TARGET_ENCODING_KEYS.items():
        parcels = _with_target_encoding(parcels, name, keys)

    features_df = parcels.groupBy("order_id").agg(
        *(avg(name).alias(name) for name in TARGET_ENCODING_KEYS),
        clipped_log1p(count("*")).alias("parcels"),
        *(
            clipped_log1p(F.sum(name)).alias(name)
            for name in ("units", *AMOUNT_COLUMNS)
        ),
    )
    return orders.join(features_df, "order_id", "left").withColumn(
        "promised", clipped_log1p("estimated_delivery_days")
    )


def _aggregate_parcels(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per order and seller, with the seller's state, unit count and summed ``AMOUNT_COLUMNS``."""
    totals = (
        lookup(
            stg_order_items(spark, source), facts.products(spark, source), "product_id"
        )
        .groupBy("order_id", "seller_id")
        .agg(
            count("*").alias("units"),
            *(F.sum(name).alias(name) for name in AMOUNT_COLUMNS),
        )
    )
    return lookup(
        totals,
        facts.sellers(spark, source).select("seller_id", "seller_state"),
        "seller_id",
    )


def _with_target_encoding(
    parcels: DataFrame, output_col: str, keys: list[str]
) -> DataFrame:
    """Add the smoothed leave-one-out mean residual of each parcel's group, and subtract it from the residual."""
    residual = col("left_over")
    stats_df = materialize(
        parcels.groupBy(*keys).agg(
            F.sum(residual).alias("past_sum"), count(residual).alias("past_count")
        )
    )
    loo_count = col("past_count") - residual.isNotNull().cast("int")
    encoding = zeroifnull(
        (col("past_sum") - zeroifnull(residual)) / (loo_count + PRIOR_ORDERS)
    )
    encoded_df = (
        lookup(parcels, stats_df, keys)
        .withColumn(output_col, encoding)
        .drop("past_sum", "past_count")
    )
    return encoded_df.withColumn("left_over", residual - col(output_col))
