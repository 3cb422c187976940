"""Jobs that rebuild a single mart. Each replaces the stored table, then reads it back and returns it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from ordermill.models import marts
from ordermill.models.layers import LAYERS
from ordermill.plans.layers import replace_mart
from ordermill.plans.warehouse import MONTHLY_TOTALS, Warehouse
from ordermill.sources.tables import Query, Source


def _rebuild(
    mart_query: Query, spark: SparkSession, source: Source, location: str | None
) -> DataFrame:
    mart_name = mart_query.__name__
    warehouse = (
        source
        if isinstance(source, Warehouse) and location is None
        else Warehouse(spark, location)
    )
    if isinstance(source, Mapping):
        # Exclude all stored marts from the source, since the others may be stale too.
        source = {
            name: source[name]
            for name in source
            if name not in (*LAYERS["marts"], MONTHLY_TOTALS)
        }
    replace_mart(warehouse, mart_name, source)
    return warehouse[mart_name]


def rebuild_monthly_revenue(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Rebuild the monthly revenue mart and return it sorted by ascending month."""
    return _rebuild(marts.mart_monthly_revenue, spark, source, location).orderBy(
        "order_month"
    )


def rebuild_order_performance(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Rebuild and return the order performance mart."""
    return _rebuild(marts.mart_order_performance, spark, source, location)


def rebuild_seller_performance(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Rebuild and return the seller performance mart."""
    return _rebuild(marts.mart_seller_performance, spark, source, location)


def rebuild_product_performance(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Rebuild the product category mart and return it sorted by descending revenue."""
    mart_df = _rebuild(marts.mart_product_performance, spark, source, location)
    return mart_df.orderBy(desc("total_revenue"), "category")


def rebuild_payment_analysis(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Rebuild the payment analysis mart and return it sorted by payment type and number of installments."""
    mart_df = _rebuild(marts.mart_payment_analysis, spark, source, location)
    return mart_df.orderBy(*map(asc_nulls_last, marts.PAYMENT_PLAN_COLUMNS))
