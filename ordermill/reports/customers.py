"""Lifetime value, cohort retention and account linkage, keyed by person rather than per-order customer id."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    first,
    lit,
    struct,
    to_date,
)

from ordermill.functions.exact import from_cents, percent, sum_or_zero
from ordermill.functions.times import month_index
from ordermill.models import facts
from ordermill.models.facts import PERSON_KEY
from ordermill.models.staging import stg_customers, stg_order_reviews, stg_orders
from ordermill.operators.components import connected_components
from ordermill.operators.keys import (
    lookup,
    filter_to_referenced_keys,
    union_all,
    filter_to_duplicate_keys,
)
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import Source


def customer_lifetime_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's first and last purchase, order count, revenue, latest state and recency in days.

    The export assigns a new customer id to every order, so identifying repeat buyers requires grouping by
    person. Recency is relative to the latest purchase in the data, not today, so reruns are deterministic.
    """
    order_revenue = (
        facts.items(spark, source)
        .groupBy("order_id")
        .agg(F.sum("price_cents").alias("cents"))
    )
    latest_order = F.max(struct("order_purchase_at", "order_id", "customer_state"))
    person_metrics = materialize(
        facts.person_orders(spark, source)
        .join(order_revenue, "order_id", "left")
        .groupBy(PERSON_KEY)
        .agg(
            F.min("order_purchase_at").alias("first_purchase_at"),
            latest_order["order_purchase_at"].alias("last_purchase_at"),
            count("*").alias("total_orders"),
            from_cents(sum_or_zero("cents")).alias("total_revenue"),
            latest_order["customer_state"].alias("last_state"),
        )
    )
    last_purchase_date = to_date("last_purchase_at")
    recency = datediff(
        person_metrics.agg(F.max(last_purchase_date)).scalar(), last_purchase_date
    ).cast("long")
    return person_metrics.select(
        *person_metrics.columns[:-1], recency.alias("recency_days"), "last_state"
    )


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for cohorts defined by each person's first purchase month.

    Returns one row per cohort and calendar month offset. Months with no active customers are omitted.

    Partitions of both windows hold at most one row per calendar month, regardless of a person's order count.
    """
    months_since = month_index("order_month") - month_index("cohort_month")
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        facts.person_orders(spark, source)
        .select(PERSON_KEY, "order_month")
        .distinct()
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy(PERSON_KEY))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", first("active_customers").over(cohort_window))
        .withColumn("retention_pct", percent("active_customers", "cohort_size"))
    )


def _find_duplicate_review_authors(spark: SparkSession, source: Source) -> DataFrame:
    """Return the person keys for each duplicate review id. Only the few affected orders are looked up."""
    reviews = stg_order_reviews(spark, source).select("review_id", "order_id")
    duplicates = materialize(filter_to_duplicate_keys(reviews, "review_id").distinct())
    inputs = {
        "stg_orders": filter_to_referenced_keys(
            duplicates, stg_orders(spark, source), "order_id"
        ),
        "stg_customers": stg_customers(spark, source),
    }
    return (
        lookup(duplicates, facts.customer_orders(spark, inputs), "order_id")
        .select("review_id", PERSON_KEY)
        .dropna()
    )


def linked_customer_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group persons whose orders share review ids, directly or transitively, into connected components.

    A shared review id suggests that accounts are related. Each person is assigned their group's size and
    its lowest person id as ``group_id``.

    Each author of a review id is linked only to its lowest person id, rather than pairwise, so the edge count
    is linear in the number of reviews. A person with no links forms a singleton group.
    """
    authors = materialize(_find_duplicate_review_authors(spark, source))
    first_authors = authors.groupBy("review_id").agg(
        F.min(PERSON_KEY).alias("first_author")
    )
    components = connected_components(
        lookup(authors, first_authors, "review_id", "inner"), PERSON_KEY, "first_author"
    )

    sizes = components.groupBy("root").agg((count("*") + 1).alias("size"))
    group_members = union_all(
        [
            lookup(components, sizes, "root", "inner"),
            sizes.withColumn("node", col("root")),
        ]
    )
    persons = stg_customers(spark, source).select(PERSON_KEY).dropna().distinct()
    return persons.join(
        group_members.withColumnRenamed("node", PERSON_KEY), PERSON_KEY, "left"
    ).select(
        PERSON_KEY,
        coalesce("root", PERSON_KEY).alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )
