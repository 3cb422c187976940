"""Tests that sketch estimates stay within their documented error bounds."""

import pytest
from pyspark.sql.functions import col

from ordermill.reports import sketches
from ordermill.sources.stored_table import StoredTable
from tests.comparing import query_duckdb, collect_rows


@pytest.mark.parametrize("tables", ["large", "unruly", "empty"])
def test_unique_customer_estimates_are_within_tolerance_at_every_grouping_level(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    exact = query_duckdb(
        data_dir,
        """SELECT grouping(order_month, customer_state), order_month, customer_state,
                  count(*), count(DISTINCT customer_unique_id)
           FROM distinct_orders WHERE order_month IS NOT NULL AND customer_unique_id IS NOT NULL
           GROUP BY CUBE (order_month, customer_state) HAVING count(*) > 0""",
    )
    exact = {row[:4]: row[4] for row in exact}
    estimated = {
        row[:4]: row[4]
        for row in collect_rows(sketches.approx_unique_customers(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[group] - count) <= max(1, 0.04 * count)
        for group, count in exact.items()
    )


def test_stored_sketches_roll_up_over_subset_of_states(spark, medium, tmp_path):
    sketches.approx_unique_customers(spark, medium, str(tmp_path))
    sketches_df = (
        StoredTable(spark, tmp_path)
        .read()
        .filter(col("customer_state").isin("QB", "QD"))
    )
    estimate = (
        sketches.roll_up_customer_sketches(sketches_df)
        .filter("level = 3")
        .first()
        .unique_customers
    )
    [(exact,)] = query_duckdb(
        medium,
        """SELECT count(DISTINCT customer_unique_id) FROM distinct_orders
           WHERE order_month IS NOT NULL AND customer_state IN ('QB', 'QD')""",
    )
    assert estimate == pytest.approx(exact, rel=0.04)


@pytest.mark.parametrize("tables", ["large", "unruly", "empty"])
def test_delivery_percentiles_are_within_rank_error_bound(
    spark, request, like_a_cluster, tables
):
    data_dir = request.getfixturevalue(tables)
    duration_expr = "date_diff('second', order_purchase_at, delivered_customer_at)"
    query = f"SELECT seller_id, list({duration_expr}) FROM seller_shipments WHERE {duration_expr} NOTNULL GROUP BY 1"
    durations = dict(query_duckdb(data_dir, query))
    rows = collect_rows(sketches.approx_delivery_percentiles(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (seller, len(values)) for seller, values in durations.items()
    )
    for seller, count, *estimates in rows:
        assert estimates == sorted(estimates) and set(estimates) <= set(
            durations[seller]
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                sum(value < estimate for value in durations[seller])
                <= (quantile + 0.005) * count + 1
            )
            assert (
                sum(value <= estimate for value in durations[seller])
                >= (quantile - 0.005) * count - 1
            )


def assert_best_sellers(rows, exact_units):
    total = sum(exact_units.values())
    estimates = {product: estimate for product, estimate, _ in rows}
    assert len(estimates) == len(rows) and all(row[2] == total for row in rows)
    assert all(
        product in estimates
        for product, count in exact_units.items()
        if count > total / 1000
    )
    assert all(exact_units[product] >= total / 2000 for product in estimates)
    assert all(
        abs(estimate - exact_units[product]) <= total / 2000
        for product, estimate in estimates.items()
    )


@pytest.mark.parametrize("tables", ["large", "unruly", "empty"])
def test_finds_all_best_selling_products(spark, request, like_a_cluster, tables):
    data_dir = request.getfixturevalue(tables)
    exact_units = dict(
        query_duckdb(
            data_dir,
            "SELECT product_id, count(*) FROM stg_order_items WHERE product_id NOTNULL GROUP BY 1",
        )
    )
    assert_best_sellers(
        collect_rows(sketches.approx_best_selling_products(spark, data_dir)),
        exact_units,
    )


def test_finds_best_selling_products_when_cardinality_exceeds_sketch_capacity(
    spark, like_a_cluster
):
    product_expr = "if(rand(1) < 0.3, concat('hit', int(1 / (rand(2) + 0.003))), concat('rare', id))"
    items_df = spark.range(600_000, numPartitions=5).selectExpr(
        "'o' AS order_id", f"{product_expr} AS product_id"
    )
    exact_units = dict(collect_rows(items_df.groupBy("product_id").count()))
    assert_best_sellers(
        collect_rows(
            sketches.approx_best_selling_products(spark, {"stg_order_items": items_df})
        ),
        exact_units,
    )
