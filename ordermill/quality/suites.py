"""Data quality suites that validate a raw load and the marts built from it."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from ordermill.functions.delivery import DELIVERY_LABELS
from ordermill.models.layers import build_all_marts
from ordermill.operators.keys import union_all
from ordermill.quality.declared import PAYMENT_METHODS
from ordermill.sources.schemas import RAW_SCHEMAS
from ordermill.sources.tables import Source, missing_tables, read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RowCountThreshold:
    """A lower bound on a relation's row count, exclusive unless ``inclusive`` is set."""

    rows: int
    inclusive: bool = False


# Row counts below which a daily export, or a mart built from it, is considered truncated.
RAW_ROW_THRESHOLDS = {
    "raw_orders": RowCountThreshold(90_000),
    "raw_order_items": RowCountThreshold(100_000),
    "raw_order_payments": RowCountThreshold(95_000),
    "raw_order_reviews": RowCountThreshold(90_000),
    "raw_customers": RowCountThreshold(90_000),
    "raw_sellers": RowCountThreshold(2_500),
    "raw_products": RowCountThreshold(30_000),
    "raw_product_category_translation": RowCountThreshold(60, inclusive=True),
}
MART_ROW_THRESHOLDS = {
    "mart_order_performance": RowCountThreshold(90_000),
    "mart_seller_performance": RowCountThreshold(2_500),
    "mart_product_performance": RowCountThreshold(60, inclusive=True),
    "mart_monthly_revenue": RowCountThreshold(20, inclusive=True),
}


@dataclass(frozen=True, eq=False)
class Expectation:
    """A check that an aggregate over a relation satisfies the ``floor`` threshold, or equals 0 if none is set."""

    name: str
    relation: str
    observed: Column
    floor: RowCountThreshold | None = None

    def verdict(self, observed: Column) -> Column:
        """Return the expectation's result row as a struct. A null observed value fails the check."""
        if self.floor is None:
            passed = observed == 0
        else:
            passed = (
                observed >= self.floor.rows
                if self.floor.inclusive
                else observed > self.floor.rows
            )
        return struct(
            lit(self.name).alias("check_name"),
            lit(self.relation).alias("relation"),
            observed.cast("long").alias("observed"),
            coalesce(passed, lit(False)).alias("passed"),
        )


def run_suite(
    spark: SparkSession,
    relations: Mapping[str, DataFrame],
    suite: Sequence[Expectation],
) -> DataFrame:
    """Return one result row per expectation, scanning each relation once. Checks on a missing relation fail."""

    def validate_relation(name: str) -> DataFrame:
        checks = [expectation for expectation in suite if expectation.relation == name]
        if name not in relations:
            return spark.range(1).select(
                array(*(check.verdict(lit(None)) for check in checks)).alias("verdicts")
            )
        return relations[name].agg(
            array(*(check.verdict(check.observed) for check in checks)).alias(
                "verdicts"
            )
        )

    relation_names = dict.fromkeys(expectation.relation for expectation in suite)
    return union_all(map(validate_relation, relation_names)).select(inline("verdicts"))


def _build_row_count_expectations(
    floors: Mapping[str, RowCountThreshold],
) -> list[Expectation]:
    return [
        Expectation("min_rows", name, count("*"), threshold)
        for name, threshold in floors.items()
    ]


def dq_ingestion_suite(
    spark: SparkSession,
    source: Source,
    floors: Mapping[str, RowCountThreshold] = RAW_ROW_THRESHOLDS,
) -> DataFrame:
    """Validate a raw load: table existence, minimum row counts, non-null order ids and positive prices."""
    missing = missing_tables(spark, source, RAW_SCHEMAS)
    if missing:
        log.warning("Raw tables are missing: %s", ", ".join(missing))
    raw_tables = {
        name: read_table(spark, source, name)
        for name in RAW_SCHEMAS
        if name not in missing
    }
    suite = [
        Expectation(
            "tables_exist",
            "raw",
            lit(len(raw_tables)),
            RowCountThreshold(len(RAW_SCHEMAS), inclusive=True),
        ),
        *_build_row_count_expectations(floors),
        Expectation("order_id_not_null", "raw_orders", count_if(isnull("order_id"))),
        Expectation("price_positive", "raw_order_items", count_if(col("price") <= 0)),
    ]
    return run_suite(spark, raw_tables | {"raw": spark.range(1)}, suite)


def dq_mart_suite(
    spark: SparkSession,
    source: Source,
    floors: Mapping[str, RowCountThreshold] = MART_ROW_THRESHOLDS,
) -> DataFrame:
    """Validate the marts: row counts, labels, positive revenue, unique categories and months, payment methods.

    Sorted months are strictly increasing unless there are duplicates, so the chronological check counts
    duplicates and avoids a sort.
    """

    def count_duplicates(column: str) -> Column:
        return count("*") - count_distinct(column)

    invalid_label_count = count_if(~col("delivery_status").isin(*DELIVERY_LABELS))
    non_positive_revenue_count = count_if(col("total_revenue") <= 0)
    payment_method_count = count_distinct(
        when(col("payment_type").isin(*PAYMENT_METHODS), col("payment_type"))
    )
    suite = [
        *_build_row_count_expectations(floors),
        Expectation(
            "delivery_status_accepted", "mart_order_performance", invalid_label_count
        ),
        Expectation(
            "revenue_not_null",
            "mart_seller_performance",
            count_if(isnull("total_revenue")),
        ),
        Expectation(
            "revenue_positive", "mart_seller_performance", non_positive_revenue_count
        ),
        Expectation(
            "category_unique", "mart_product_performance", count_duplicates("category")
        ),
        Expectation(
            "revenue_positive", "mart_monthly_revenue", non_positive_revenue_count
        ),
        Expectation(
            "months_chronological",
            "mart_monthly_revenue",
            count_duplicates("order_month"),
        ),
        Expectation(
            "payment_types_present",
            "mart_payment_analysis",
            len(PAYMENT_METHODS) - payment_method_count,
        ),
    ]
    return run_suite(spark, build_all_marts(spark, source), suite)
