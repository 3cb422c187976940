"""Not-null, unique and accepted-value checks, declared per relation and column.

Each relation is scanned once regardless of the number of checks, and all checks share one aggregation.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull, lit, stack, when

from ordermill.functions.delivery import DELIVERY_LABELS, ORDER_STATUSES
from ordermill.models.layers import build_all_models
from ordermill.operators.keys import union_all
from ordermill.sources.tables import Source

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
# A metric rather than a constraint: it matches every row, so its "failures" value is the relation's row count.
ALL_ROWS = "all_rows"
CHECK_KEY = ("relation", "column_name", "check_name")

# The payment types and review scores that the marketplace uses.
PAYMENT_METHODS = ("credit_card", "boleto", "voucher", "debit_card")
PAYMENT_TYPES = (*PAYMENT_METHODS, "not_defined")
REVIEW_SCORES = (1, 2, 3, 4, 5)


@dataclass(frozen=True)
class Check:
    """A data quality check on a single column. Only ``not_null`` treats nulls as violations."""

    relation: str
    column: str
    name: str
    accepted: tuple = ()

    def suspects(self) -> Column:
        """Return a predicate for rows that may fail. ``unique`` failures are only confirmed by counting the values."""
        value = col(self.column)
        if self.name == NOT_NULL:
            return value.isNull()
        if self.name == UNIQUE:
            return value.isNotNull()
        if self.name == ACCEPTED_VALUES:
            return ~value.isin(*self.accepted)
        if self.name == ALL_ROWS:
            return lit(True)
        raise ValueError(f"Unknown check: {self.name}")


def build_checks(
    relation: str,
    key: str | None = None,
    filled: Sequence[str] = (),
    **accepted_values: Sequence,
) -> list[Check]:
    """Build a relation's checks: unique for ``key``, accepted values per keyword, and not-null for all named columns."""
    keys = [key] if key else []
    return [
        *(
            Check(relation, column, NOT_NULL)
            for column in (*keys, *filled, *accepted_values)
        ),
        *(Check(relation, column, UNIQUE) for column in keys),
        *(
            Check(relation, column, ACCEPTED_VALUES, tuple(values))
            for column, values in accepted_values.items()
        ),
    ]


# Review ids have known duplicates, so they are not a unique key; dq_repeated_review_ids reports on them.
DECLARED_CHECKS = (
    *build_checks(
        "stg_orders",
        key="order_id",
        filled=["customer_id", "order_purchase_at"],
        order_status=ORDER_STATUSES,
    ),
    *build_checks(
        "stg_order_items", filled=["order_id", "product_id", "seller_id", "price"]
    ),
    *build_checks(
        "stg_order_payments",
        filled=["order_id", "payment_value"],
        payment_type=PAYMENT_TYPES,
    ),
    *build_checks(
        "stg_order_reviews",
        filled=["review_id", "order_id"],
        review_score=REVIEW_SCORES,
    ),
    *build_checks(
        "stg_customers",
        key="customer_id",
        filled=["customer_unique_id", "customer_state"],
    ),
    *build_checks("stg_sellers", key="seller_id", filled=["seller_state"]),
    *build_checks("stg_products", key="product_id"),
    *build_checks(
        "stg_product_categories",
        key="product_category_name",
        filled=["product_category_name_english"],
    ),
    *build_checks(
        "int_orders_enriched",
        key="order_id",
        filled=["customer_unique_id", "order_status"],
    ),
    *build_checks(
        "int_order_financials",
        filled=["order_id", "order_item_id", "seller_id", "price"],
    ),
    *build_checks(
        "mart_order_performance",
        key="order_id",
        filled=["order_status"],
        delivery_status=DELIVERY_LABELS,
    ),
    *build_checks(
        "mart_seller_performance",
        key="seller_id",
        filled=["total_revenue", "total_orders"],
    ),
    *build_checks("mart_product_performance", key="category", filled=["total_revenue"]),
    *build_checks("mart_payment_analysis", filled=["payment_type"]),
    *build_checks("mart_monthly_revenue", key="order_month", filled=["total_revenue"]),
)


def _checks_to_df(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    rows = [
        {
            "check_no": check_no,
            "relation": check.relation,
            "column_name": check.column,
            "check_name": check.name,
        }
        for check_no, check in enumerate(checks)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _select_candidate_values(
    relation: str, df: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    stack_args = []
    for check_no, check in enumerate(checks):
        if check.relation == relation:
            is_candidate = check.suspects()
            value = lit(None) if check.name == ALL_ROWS else col(check.column)
            stack_args += [
                when(is_candidate, check_no),
                when(is_candidate, value.cast("string")),
            ]
    stacked = df.select(
        stack(lit(len(stack_args) // 2), *stack_args).alias("check_no", "failing_value")
    )
    return stacked.filter(isnotnull("check_no"))


def find_failing_values(
    relations: Mapping[str, DataFrame], checks: Sequence[Check] = DECLARED_CHECKS
) -> DataFrame:
    """Return one row per check and failing value, with the number of rows that contain it."""
    relation_names = dict.fromkeys(check.relation for check in checks)
    candidates = union_all(
        _select_candidate_values(name, relations[name], checks)
        for name in relation_names
    )
    is_unique_check = col("check_no").isin(
        [check_no for check_no, check in enumerate(checks) if check.name == UNIQUE]
    )
    return (
        candidates.groupBy("check_no", "failing_value")
        .agg(count("*").alias("row_count"))
        .filter(~is_unique_check | (col("row_count") > 1))
        .join(broadcast(_checks_to_df(candidates.sparkSession, checks)), "check_no")
        .select(*CHECK_KEY, "failing_value", "row_count")
    )


def run_checks(
    relations: Mapping[str, DataFrame], checks: Sequence[Check] = DECLARED_CHECKS
) -> DataFrame:
    """Return one row per check. ``failures`` counts rows for ``not_null`` and ``all_rows``, else distinct failing values."""
    failing_values = find_failing_values(relations, checks)
    counts_rows = col("check_name").isin(NOT_NULL, ALL_ROWS)
    failure_counts = failing_values.withColumn(
        "failures", when(counts_rows, col("row_count")).otherwise(1)
    )
    return (
        union_all(
            [
                failure_counts,
                _checks_to_df(failing_values.sparkSession, checks).withColumn(
                    "failures", lit(0)
                ),
            ]
        )
        .groupBy(*CHECK_KEY)
        .agg(F.sum("failures").alias("failures"))
        .withColumn("passed", col("failures") == 0)
    )


def all_passed(report: DataFrame) -> bool:
    """Return true if no check in the report or suite failed."""
    return report.filter(~col("passed")).isEmpty()


def dq_report(
    spark: SparkSession, source: Source, checks: Sequence[Check] = DECLARED_CHECKS
) -> DataFrame:
    """Run the declared checks on the staging, intermediate and mart layers; see ``all_passed`` for the overall result."""
    return run_checks(build_all_models(spark, source), checks)


def dq_failing_values(
    spark: SparkSession, source: Source, checks: Sequence[Check] = DECLARED_CHECKS
) -> DataFrame:
    """List every value that fails a declared check, so that the source data can be corrected."""
    return find_failing_values(build_all_models(spark, source), checks)
