"""Intermediate models: enriched orders and order items.

They are written in Spark SQL because they are published as views; placeholders in braces are staging relations.
Payments and reviews are aggregated to one row per order before joining. Duplicate customer,
product, category and seller rows do cause fan-out, which the ``unique`` checks then report.
To avoid skew, duplicates are joined as a count and only exploded into rows at the end, one chunk per task.
That adds shuffles, so a full build first checks whether the fan-out is large enough to need it.
"""

from collections.abc import Mapping
from math import prod

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.delivery import DELIVERY_MEASURES_SQL
from ordermill.models.staging import STAGING_MODELS
from ordermill.operators.keys import max_key_count_bound
from ordermill.session import run_in_parallel
from ordermill.sources.tables import Source, model

# Scale by 100 before dividing: a halfway value (x.5) is exact as a double, so it rounds correctly.
REVIEW_SCORES_SQL = """
    SELECT order_id, round(100 * sum(review_score) / count(review_score)) / 100 AS avg_review_score
    FROM {stg_order_reviews}
    WHERE review_score IS NOT NULL
    GROUP BY order_id
"""

PAYMENT_TOTALS_SQL = """
    SELECT order_id,
           sum(cents) / 100 AS total_payment_value,
           max(longest_plan) AS max_installments,
           count(payment_type) AS payment_types_count
    FROM (SELECT order_id, payment_type,
                 sum(bigint(rint(payment_value * 100))) AS cents, max(payment_installments) AS longest_plan
          FROM {stg_order_payments}
          GROUP BY order_id, payment_type)
    GROUP BY order_id
"""


# A row with more copies than this is exploded across several tasks.
COPIES_PER_CHUNK = 256
# Up to this many orders, a table with a row per order is small enough to broadcast.
FEW_ORDERS = 10_000


def _join_condition_sql(key: str, left: str, right: str) -> str:
    """Build the same join condition as ``operators.keys.lookup``, which lets Spark split a hot key."""
    return f"xxhash64({left}.{key}) = xxhash64({right}.{key}) AND {left}.{key} = {right}.{key}"


def _count_copies_sql(relation: str, columns: str) -> str:
    """Build a subquery that groups a staging relation by ``columns``, with the row count as ``copies``."""
    return (
        f"(SELECT {columns}, count(*) AS copies FROM {{{relation}}} GROUP BY {columns})"
    )


def _explode_copies_sql(subquery: str) -> str:
    """Build a query that repeats each row of ``subquery`` according to its ``copies`` count."""
    return f"""
        SELECT * EXCEPT (copies, first_copy, copy)
        FROM (SELECT /*+ REBALANCE(order_id, first_copy) */ *
              FROM ({subquery})
              LATERAL VIEW explode(sequence(1, copies, {COPIES_PER_CHUNK})) AS first_copy)
        LATERAL VIEW explode(sequence(first_copy, least(copies, first_copy + {COPIES_PER_CHUNK - 1}))) AS copy
    """


_MEASURES_SQL = ", ".join(
    f"{sql} AS {name}" for name, sql in DELIVERY_MEASURES_SQL.items()
)


def _models_sql(spread_copies: bool, has_many_orders: bool = False) -> dict[str, str]:
    """Return both models' SQL by name. Without ``spread_copies``, plain joins fan out to the same rows."""

    def build_lookup_sql(relation: str, columns: str) -> str:
        return (
            _count_copies_sql(relation, columns) if spread_copies else f"{{{relation}}}"
        )

    def build_select_sql(columns: str, joins: str, *fanout_aliases: str) -> str:
        if not spread_copies:
            return f"SELECT {columns} FROM {joins}"
        copies_expr = " * ".join(
            f"coalesce({alias}.copies, 1)" for alias in fanout_aliases
        )
        return _explode_copies_sql(
            f"SELECT {columns}, {copies_expr} AS copies FROM {joins}"
        )

    review_join_condition = (
        _join_condition_sql("order_id", "placed", "rated")
        if spread_copies
        else "placed.order_id = rated.order_id"
    )
    # Avoid broadcasting customers and scores: they scale with the orders, however small their compressed files look.
    merge_hint = (
        "/*+ MERGE(buyer, rated) */" if has_many_orders and not spread_copies else ""
    )
    orders_sql = build_select_sql(
        f"""{merge_hint} placed.order_id, placed.customer_id, customer_unique_id, customer_state, customer_city,
            placed.* EXCEPT (order_id, customer_id), avg_review_score, {_MEASURES_SQL}""",
        f"""{{stg_orders}} placed
        LEFT JOIN {build_lookup_sql("stg_customers", "customer_id, customer_unique_id, customer_state, customer_city")} buyer
               ON {_join_condition_sql("customer_id", "placed", "buyer")}
        LEFT JOIN ({REVIEW_SCORES_SQL}) rated ON {review_join_condition}""",
        "buyer",
    )
    financials_sql = build_select_sql(
        """sold.order_id, order_item_id, sold.product_id, sold.seller_id, seller_state, seller_city,
           product.product_category_name,
           coalesce(product_category_name_english, product.product_category_name) AS product_category_english,
           price, freight_value, total_item_value, paid.* EXCEPT (order_id)""",
        f"""{{stg_order_items}} sold
        LEFT JOIN {build_lookup_sql("stg_products", "product_id, product_category_name")} product
               ON {_join_condition_sql("product_id", "sold", "product")}
        LEFT JOIN {build_lookup_sql("stg_sellers", "seller_id, seller_state, seller_city")} seller
               ON {_join_condition_sql("seller_id", "sold", "seller")}
        LEFT JOIN ({PAYMENT_TOTALS_SQL}) paid ON {_join_condition_sql("order_id", "sold", "paid")}
        LEFT JOIN {build_lookup_sql("stg_product_categories", "product_category_name, product_category_name_english")}
               translated ON {_join_condition_sql("product_category_name", "product", "translated")}""",
        "product",
        "seller",
        "translated",
    )
    return {"int_orders_enriched": orders_sql, "int_order_financials": financials_sql}


INTERMEDIATE_SQL = _models_sql(spread_copies=True)

# Per model, the staging relations and keys whose duplicates would fan out within one task under plain joins.
_FANOUT_KEYS = {
    "int_orders_enriched": {"stg_orders": "order_id", "stg_customers": "customer_id"},
    "int_order_financials": {
        "stg_products": "product_id",
        "stg_sellers": "seller_id",
        "stg_product_categories": "product_category_name",
    },
}


def select_intermediate_sql(spark: SparkSession, source: Source) -> dict[str, str]:
    """Return ``INTERMEDIATE_SQL``, using plain joins for models whose fan-out is at most ``COPIES_PER_CHUNK``.

    Both variants return the same rows on any data; they differ only in shuffles and task skew.
    """
    staging_models = {model_fn.__name__: model_fn for model_fn in STAGING_MODELS}
    keys = {
        relation: key
        for fanout_keys in _FANOUT_KEYS.values()
        for relation, key in fanout_keys.items()
    }
    counts = run_in_parallel(
        spark,
        lambda name: max_key_count_bound(
            staging_models[name](spark, source), keys[name]
        ),
        keys,
    )
    max_copies = {relation: max(count, 1) for relation, count in zip(keys, counts)}
    has_many_orders = staging_models["stg_orders"](spark, source).count() > FEW_ORDERS
    return {
        name: _models_sql(
            prod(map(max_copies.get, fanout_keys)) > COPIES_PER_CHUNK, has_many_orders
        )[name]
        for name, fanout_keys in _FANOUT_KEYS.items()
    }


def with_intermediate(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    sql_by_model: Mapping[str, str],
) -> dict[str, DataFrame]:
    """Return ``tables`` plus the intermediate models built from them with ``sql_by_model``."""
    return {
        **tables,
        **{
            name: query_staging(spark, tables, sql)
            for name, sql in sql_by_model.items()
        },
    }


def query_staging(spark: SparkSession, source: Source, sql: str) -> DataFrame:
    """Run ``sql``, binding its ``{name}`` placeholders to the staging relations of ``source``."""
    relations = {
        model_fn.__name__: model_fn(spark, source)
        for model_fn in STAGING_MODELS
        if f"{{{model_fn.__name__}}}" in sql
    }
    return spark.sql(sql, **relations)


@model
def int_orders_enriched(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each order row with its customer, mean review score and delivery measures.

    Orders without a customer or review are kept, with nulls. The score is rounded to two decimals here,
    and the marts average the rounded value.
    """
    return query_staging(spark, source, INTERMEDIATE_SQL["int_orders_enriched"])


@model
def int_order_financials(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each item row with its seller, category and the order's payment totals.

    The totals are repeated on every item of the order, so they must not be summed.
    """
    return query_staging(spark, source, INTERMEDIATE_SQL["int_order_financials"])


def payments_per_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's total payment, maximum installments and number of payment types."""
    return query_staging(spark, source, PAYMENT_TOTALS_SQL)


INTERMEDIATE_MODELS = (int_orders_enriched, int_order_financials)
