"""Staging models: cast types, rename columns and drop rows with null keys.

No cleaning or deduplication happens here, so that data quality checks can detect defects in the source.
Fractional values in integer columns are rounded to the nearest integer using half-even rounding.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.times import parse_time_sql
from ordermill.sources.schemas import RAW_SCHEMAS
from ordermill.sources.tables import Source, model, read_table


@dataclass(frozen=True)
class StagingRule:
    """Staging configuration for one raw table. ``times`` and ``renamed`` map raw column names to staged names."""

    table: str
    required: tuple[str, ...]
    times: Mapping[str, str] = field(default_factory=dict)
    renamed: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)

    def apply(self, raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Apply the rule to a batch or streaming DataFrame, passing the ``keep`` columns through."""
        return raw.filter(self._condition()).selectExpr(*self._columns(), *keep)

    def sql(self, raw: str) -> str:
        """Return the equivalent SELECT statement for a view over the table ``raw``."""
        return (
            f"SELECT {', '.join(self._columns())} FROM {raw} WHERE {self._condition()}"
        )

    def _condition(self) -> str:
        return " AND ".join(f"{name} IS NOT NULL" for name in self.required)

    def _columns(self) -> list[str]:
        def build_cast_expr(name: str, dtype: str) -> str:
            if name in self.times:
                return f"{parse_time_sql(name)} AS {self.times[name]}"
            value = f"bround({name})" if dtype == "int" else name
            return f"cast({value} AS {dtype}) AS {self.renamed.get(name, name)}"

        derived = [f"{sql} AS {name}" for name, sql in self.derived.items()]
        return [
            build_cast_expr(name, dtype)
            for name, dtype in RAW_SCHEMAS[self.table].items()
        ] + derived


STAGING_RULES = {
    "stg_orders": StagingRule(
        "raw_orders",
        required=("order_id",),
        times={
            "order_purchase_timestamp": "order_purchase_at",
            "order_approved_at": "order_approved_at",
            "order_delivered_carrier_date": "delivered_carrier_at",
            "order_delivered_customer_date": "delivered_customer_at",
            "order_estimated_delivery_date": "estimated_delivery_at",
        },
    ),
    "stg_order_items": StagingRule(
        "raw_order_items",
        required=("order_id",),
        times={"shipping_limit_date": "shipping_limit_at"},
        derived={"total_item_value": "double(price) + double(freight_value)"},
    ),
    "stg_order_payments": StagingRule("raw_order_payments", required=("order_id",)),
    "stg_order_reviews": StagingRule(
        "raw_order_reviews",
        required=("review_id", "order_id"),
        times={
            "review_creation_date": "review_created_at",
            "review_answer_timestamp": "review_answered_at",
        },
    ),
    "stg_customers": StagingRule("raw_customers", required=("customer_id",)),
    "stg_sellers": StagingRule("raw_sellers", required=("seller_id",)),
    "stg_products": StagingRule(
        "raw_products",
        required=("product_id",),
        renamed={
            "product_name_lenght": "product_name_length",
            "product_description_lenght": "product_description_length",
        },
    ),
    "stg_product_categories": StagingRule(
        "raw_product_category_translation",
        required=("product_category_name", "product_category_name_english"),
    ),
}


def _build_staging_model(spark: SparkSession, source: Source, name: str) -> DataFrame:
    rule = STAGING_RULES[name]
    return rule.apply(read_table(spark, source, rule.table))


@model
def stg_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Stage orders with a non-null ID, parsing the five lifecycle timestamps as timezone-naive."""
    return _build_staging_model(spark, source, "stg_orders")


@model
def stg_order_items(spark: SparkSession, source: Source) -> DataFrame:
    """Stage items with a non-null order ID, parsing the shipping deadline and deriving price plus freight."""
    return _build_staging_model(spark, source, "stg_order_items")


@model
def stg_order_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Stage payments with a non-null order ID, including orphaned payments. Payment types are not normalized."""
    return _build_staging_model(spark, source, "stg_order_payments")


@model
def stg_order_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Stage reviews with non-null review and order IDs, parsing timestamps. Review IDs may be duplicated."""
    return _build_staging_model(spark, source, "stg_order_reviews")


@model
def stg_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Stage customers. ``customer_id`` is generated per order; ``customer_unique_id`` is stable across orders."""
    return _build_staging_model(spark, source, "stg_customers")


@model
def stg_sellers(spark: SparkSession, source: Source) -> DataFrame:
    """Stage sellers with a non-null ID, including those with no sales."""
    return _build_staging_model(spark, source, "stg_sellers")


@model
def stg_products(spark: SparkSession, source: Source) -> DataFrame:
    """Stage products with a non-null ID, correcting the export's two misspelt column names."""
    return _build_staging_model(spark, source, "stg_products")


@model
def stg_product_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Stage category translations that have both a source-language and an English name."""
    return _build_staging_model(spark, source, "stg_product_categories")


STAGING_MODELS = (
    stg_orders,
    stg_order_items,
    stg_order_payments,
    stg_order_reviews,
    stg_customers,
    stg_sellers,
    stg_products,
    stg_product_categories,
)


def stage_order_versions(updates: DataFrame) -> DataFrame:
    """Apply the orders staging rule to order updates, passing ``update_id`` and ``exported_at`` through."""
    return STAGING_RULES["stg_orders"].apply(updates, keep=("update_id", "exported_at"))
