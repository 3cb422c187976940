"""Diagnostic queries for data quality issues that the declared checks don't cover or don't explain."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from ordermill.functions.delivery import DELIVERED_STATUS, ORDER_STATUSES
from ordermill.functions.exact import from_cents
from ordermill.functions.times import seconds_between
from ordermill.models import facts
from ordermill.models.layers import MODELS
from ordermill.models.staging import stg_order_reviews, stg_orders
from ordermill.operators.keys import lookup, union_all, filter_to_duplicate_keys
from ordermill.operators.percentiles import percentile_from_histogram
from ordermill.operators.windows import SplitWindow
from ordermill.sources.schemas import RAW_SCHEMAS
from ordermill.sources.tables import Source, read_table

# (child relation, key column, parent relation). The key column has the same name in both relations.
FOREIGN_KEYS = (
    ("stg_orders", "customer_id", "stg_customers"),
    ("stg_order_items", "order_id", "stg_orders"),
    ("stg_order_payments", "order_id", "stg_orders"),
    ("stg_order_reviews", "order_id", "stg_orders"),
    ("stg_order_items", "product_id", "stg_products"),
    ("stg_order_items", "seller_id", "stg_sellers"),
    ("stg_products", "product_category_name", "stg_product_categories"),
)

# The column that holds each row's sequence number within its order, by relation.
SEQUENCE_COLUMNS = {
    "stg_order_items": "order_item_id",
    "stg_order_payments": "payment_sequential",
}

MILESTONE_COLUMNS = (
    "order_purchase_at",
    "order_approved_at",
    "delivered_carrier_at",
    "delivered_customer_at",
)


def dq_orphan_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign key values with no parent row, for which the models' outer joins silently produce nulls.

    Returns one row per foreign key and missing value, with the number of affected rows. Null keys are
    ignored.
    """

    def find_orphans(relation: str, column: str, parent: str) -> DataFrame:
        value = col(column).alias("missing_value")
        keys = (
            MODELS[relation](spark, source)
            .dropna(subset=column)
            .groupBy(value)
            .agg(count("*").alias("row_count"))
        )
        parent_keys = MODELS[parent](spark, source).select(value).distinct()
        orphans = keys.join(parent_keys, "missing_value", "left_anti")
        return orphans.select(
            lit(relation).alias("relation"), lit(column).alias("column_name"), "*"
        )

    return union_all(find_orphans(*foreign_key) for foreign_key in FOREIGN_KEYS)


def dq_repeated_review_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Classify duplicate review ids as exact copies, reviews shared across orders, or conflicting reviews.

    Filters to duplicate ids first, so review text is only compared for those rows.
    """
    reviews = stg_order_reviews(spark, source)
    content = struct(
        *(name for name in reviews.columns if name not in ("review_id", "order_id"))
    )
    kind = (
        when(col("content_count") > 1, "conflicting")
        .when(col("order_count") > 1, "shared")
        .otherwise("copy")
    )
    return (
        filter_to_duplicate_keys(reviews, "review_id")
        .groupBy("review_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("order_id").alias("order_count"),
            count_distinct(content).alias("content_count"),
        )
        .withColumn("kind", kind)
    )


def dq_repeated_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate item and payment sequence numbers within an order, classified as exact copies or conflicts.

    No declared check covers these keys, and every duplicate inflates the marts' revenue or payment value.
    """

    def find_duplicates(relation: str, sequence_col: str) -> DataFrame:
        df = (
            MODELS[relation](spark, source)
            .dropna(subset=sequence_col)
            .withColumnRenamed(sequence_col, "position")
        )
        return (
            df.groupBy("order_id", "position")
            .agg(
                count("*").alias("row_count"),
                count_distinct(struct(*df.columns)).alias("content_count"),
            )
            .filter(col("row_count") > 1)
            .select(lit(relation).alias("relation"), "*")
        )

    kind = when(col("content_count") > 1, "conflicting").otherwise("copy")
    return union_all(
        find_duplicates(*pair) for pair in SEQUENCE_COLUMNS.items()
    ).withColumn("kind", kind)


def dq_price_outliers(
    spark: SparkSession, source: Source, factor: int = 10
) -> DataFrame:
    """Find items priced at least ``factor`` times their product's median price, such as amounts sent in cents.

    ``usual_price`` is the lower median of the product's positive prices, so outliers don't mask each other
    unless they are the majority.
    """
    priced_items = facts.items(spark, source).filter(
        isnotnull("product_id") & (col("price") > 0)
    )
    price_window = SplitWindow(["product_id"], ["price_cents"])
    histogram = price_window.split(
        priced_items.groupBy("product_id", "price_cents").count()
    )
    price_stats = (
        price_window.scan(
            histogram, running={"reached": col("count")}, total={"units": col("count")}
        )
        .groupBy("product_id")
        .agg(
            percentile_from_histogram("price_cents", "reached", "units", 50).alias(
                "usual_cents"
            ),
            F.max("price_cents").alias("top_cents"),
            (F.max("units") - 1).alias("other_units"),
        )
    )

    def is_outlier(cents_col: str) -> Column:
        return col(cents_col) / factor >= col("usual_cents")

    affected_products = price_stats.filter(is_outlier("top_cents"))
    outliers = lookup(priced_items, affected_products, "product_id", "inner").filter(
        is_outlier("price_cents")
    )
    median_price = from_cents("usual_cents").alias("usual_price")
    return outliers.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "other_units",
        median_price,
    )


def dq_status_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders whose status is inconsistent with their delivery timestamps, and label the conflict.

    These orders explain why the status chart shows Unknown and why its counts don't match the marts' on-time rate.
    """
    status = col("order_status")
    has_delivery_time = isnotnull("delivered_customer_at")
    conflict = (
        when(status.isNull(), "no_status")
        .when(~status.isin(*ORDER_STATUSES), "unlisted_status")
        .when(
            status != DELIVERED_STATUS,
            when(has_delivery_time, "arrived_but_not_delivered"),
        )
        .when(~has_delivery_time, "no_delivery_time")
        .when(isnull("estimated_delivery_at"), "no_estimate")
    )
    labelled_orders = stg_orders(spark, source).select(
        "order_id", status, conflict.alias("conflict")
    )
    return labelled_orders.dropna(subset="conflict").distinct()


def dq_order_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Find out-of-sequence milestone timestamps, which would distort the delivery metrics.

    Returns one row per order and reversed milestone pair, adjacent or not, with the number of seconds by
    which the second milestone precedes the first.
    """
    milestone_gaps = (
        struct(
            lit(first).alias("first_step"),
            lit(second).alias("second_step"),
            seconds_between(second, first).alias("seconds_reversed"),
        )
        for first, second in combinations(MILESTONE_COLUMNS, 2)
    )
    milestone_pairs = stg_orders(spark, source).select(
        "order_id", inline(array(*milestone_gaps))
    )
    return milestone_pairs.filter(col("seconds_reversed") > 0).distinct()


def profile_raw_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact null count, distinct count, top value frequency and max string length of each raw column.

    Each table is read once and unpivoted, and the values from all tables are counted in one aggregation.
    """
    columns = [
        (table, name) for table, schema in RAW_SCHEMAS.items() for name in schema
    ]

    def unpivot_table(table: str) -> DataFrame:
        stack_rows = [
            f"{columns.index((table, name))}, "
            + (
                f"{name}, double(NULL)"
                if data_type == "string"
                else f"string(NULL), double({name})"
            )
            for name, data_type in RAW_SCHEMAS[table].items()
        ]
        stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_no, text, number)"
        return read_table(spark, source, table).selectExpr(stack_expr)

    value_counts = (
        union_all(map(unpivot_table, RAW_SCHEMAS))
        .groupBy("column_no", "text", "number")
        .count()
    )
    placeholder_rows = spark.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS column_no", "0L AS count"
    )
    non_null_count = when(
        isnotnull("text") | isnotnull("number"), col("count")
    ).otherwise(0)
    table_names, column_names = zip(*columns)
    return (
        union_all([value_counts, placeholder_rows])
        .groupBy("column_no")
        .agg(
            get(lit(list(table_names)), "column_no").alias("table_name"),
            get(lit(list(column_names)), "column_no").alias("column_name"),
            F.sum("count").alias("row_count"),
            F.sum(col("count") - non_null_count).alias("null_count"),
            count_if(non_null_count > 0).alias("distinct_count"),
            F.max(non_null_count).alias("top_value_count"),
            F.max(length("text")).alias("max_length"),
        )
        .drop("column_no")
    )
